"""Mix sources to target weights in blocks of equally many words.

Each source gets whole blocks by the Sainte-Lague method: the next block goes
to the source with the highest quotient target / (2 * blocks so far + 1).  A
source's blocks are then dealt to its shards in the same way, by their words.
Inside a shard the documents stand in a seeded order, and the mix takes
the shard's first blocks, beginning again after its last document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catchrank.sources.files import cut_lineage

WORDS = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS, SHARD_WORDS, MOST_REPEATS = 32, 1_000_000, 3


def sainte_lague(votes: np.ndarray, seats: int, most: np.ndarray) -> np.ndarray:
    """Whole seats in proportion to ``votes`` by highest quotients, at most ``most`` each.

    A common divisor gives each party its rounded share; the few seats that
    still differ go by quotient, ties to the earlier party.
    """
    votes, most = np.asarray(votes, float), np.where(np.asarray(votes) > 0, most, 0)
    seats = int(min(seats, most.sum()))
    share = lambda divisor: np.minimum(np.floor(votes / divisor + 0.5), most)
    if not seats:
        return np.zeros(len(votes), np.int64)
    low, high = votes[votes > 0].min() / (2.0 * most.max() + 2), 4 * votes.max()
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if share(middle).sum() > seats else (low, middle)
    out = share(high)
    while (missing := seats - int(out.sum())) > 0:
        quotients = np.where(out < most, votes / (2 * out + 1), -1)
        out[np.argsort(-quotients, kind="stable")[:min(missing, int((quotients > 0).sum()))]] += 1
    return out.astype(np.int64)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source``, ``source_size``, ``source_docs`` and ``target``, a row for each source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    all words.  No target exceeds three times its source; the rest is shared
    again by weight.  Targets are the smaller of that limit and weight * level, with one
    level for all, found from running sums over the sources in order of limit / weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))) \
        .withColumn("limit", MOST_REPEATS * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(every) - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (weighed.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(every))
            .select("source", "source_size", F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0))).alias("target")))


def _deal(votes: str, seats: str, size: str):
    """Add ``blocks``: the group's seats, dealt by ``votes`` to rows of ``size`` words."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values([c for c in ("source", "shard") if c in rows], na_position="last")
        most = np.ceil(MOST_REPEATS * rows[size].to_numpy() / BLOCK_WORDS)
        total = rows[seats].iloc[0] if seats in rows else round(rows[votes].sum() / BLOCK_WORDS)
        return rows.assign(blocks=sainte_lague(rows[votes].to_numpy(), int(total), most))
    return run


def mix_sources(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """How many words the mix takes of each document.

    One row for each input row: ``doc_id``, ``size``, ``source_size``,
    ``target`` and ``taken``.  A document is taken whole as often as possible,
    then from its beginning; ``taken`` is at most three times ``size``.  Null and
    blank texts have size 0.  The same rows and seed give the same mix.  Repeated rows
    are documents of their own; other columns are ignored.  Only totals of
    sources and shards meet in one task, never documents of a whole source.
    """
    sizes = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("long").alias("size")))
    targets = source_targets(sizes)
    schema = "source string, source_size long, target double, blocks long"
    sources = cut_lineage(targets.groupBy().applyInPandas(_deal("target", "seats", "source_size"), schema))

    n_shards = F.ceil(F.col("source_size") / SHARD_WORDS).cast("long")
    sharded = (sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
               .select("doc_id", "d.source", "size", "source_size", "target", "blocks",
                       F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.greatest(n_shards, F.lit(1))).alias("shard")))
    shards = sharded.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("blocks").alias("seats"))
    dealt = shards.groupBy("source").applyInPandas(
        _deal("shard_size", "seats", "shard_size"), "source string, shard long, shard_size long, seats long, blocks long")
    dealt = dealt.select(F.col("source").alias("of"), F.col("shard").alias("part"), "shard_size",
                         F.least(F.col("blocks") * BLOCK_WORDS, F.col("shard_size") * MOST_REPEATS).alias("take"))

    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    before = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (sharded.withColumn("before", before)
              .join(dealt, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part"))))
    rounds = F.coalesce(F.expr("take div nullif(shard_size, 0)"), F.lit(0))
    rest = F.col("take") - rounds * F.col("shard_size") - F.col("before")
    taken = rounds * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size"))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def source_mix(spark, tables_dir: str) -> DataFrame:
    """Words taken of every document so that its source meets its target share."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))
