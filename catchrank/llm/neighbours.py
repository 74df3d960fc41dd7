"""Approximate nearest neighbours by largest inner product, with balanced posting lists.

Vectors are lifted to one length, so that the largest inner product is the
smallest distance.  Clusters of a bounded sample are split until none is
much larger than the others; their centres are the posting lists.  A vector near a border
is put in several lists.  A graph over the centres, held in memory by each
task, finds the lists near a vector, and those much further away than the nearest are pruned.

Equal vectors are indexed once, with their smallest ids, so a very common
vector costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catchrank.sources.files import cut_lineage

#: The sample has this many vectors times the root of their number, and a list at most as many of them, so lists
#: grow with the root and a query is compared with an ever smaller share of all vectors.
LIST_SAMPLE = 100
#: Vectors or queries that meet in one task.
BLOCK = 4096
#: Lists of a vector and of a query at most, and how much further than the nearest they may lie.
COPIES, COPY_RATIO = 4, 1.1
PROBES, PROBE_RATIO = 32, 1.6
LINKS, BEAM = 16, 48


@dataclass(frozen=True)
class ListIndex:
    centres: np.ndarray
    links: np.ndarray
    longest: float

    def lift(self, x: np.ndarray) -> np.ndarray:
        """Indexed vectors, scaled by the longest and given one more component that makes their length 1."""
        x = x / self.longest
        return np.hstack([x, np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1, keepdims=True)))]).astype(np.float32)

    def nearest(self, x: np.ndarray, n: int, ratio: float) -> list[np.ndarray]:
        """Up to ``n`` lists for each lifted vector, nearest first, pruned by distance ratio."""
        out = []
        for i in range(0, len(x), 256):
            part = x[i:i + 256]
            beam = np.tile(np.linspace(0, len(self.centres) - 1, min(BEAM, len(self.centres))).astype(np.int64), (len(part), 1))
            while True:
                reach = np.sort(np.hstack([beam, self.links[beam].reshape(len(part), -1)]), axis=1)
                far = 2 - 2 * np.einsum("qcd,qd->qc", self.centres[reach], part)
                far[:, 1:][reach[:, 1:] == reach[:, :-1]] = np.inf
                best = np.argsort(far, axis=1, kind="stable")[:, :beam.shape[1]]
                found = np.take_along_axis(reach, best, axis=1)
                if (np.sort(found) == np.sort(beam)).all():
                    break
                beam = found
            far = np.maximum(np.take_along_axis(far, best, axis=1), 1e-9)
            out += [row[:n][d[:n] <= ratio * ratio * d[0]] for row, d in zip(found, far)]
        return out


def _centres(x: np.ndarray) -> np.ndarray:
    """Split clusters in two until each has at most LIST_SAMPLE vectors or only equal ones."""
    todo, out = [np.arange(len(x))], []
    while todo:
        own = todo.pop()
        mean = x[own].mean(axis=0)
        if len(own) > LIST_SAMPLE:
            a = x[own[((x[own] - mean) ** 2).sum(axis=1).argmax()]]
            b = x[own[((x[own] - a) ** 2).sum(axis=1).argmax()]]
            for _ in range(8):
                side = x[own] @ (b - a)
                right = side > np.median(side)
                if right.all() or not right.any():
                    break
                a, b = x[own[~right]].mean(axis=0), x[own[right]].mean(axis=0)
            if right.any() and not right.all():
                todo += [own[~right], own[right]]
                continue
        out.append(mean / max(np.linalg.norm(mean), 1e-12))
    return np.stack(out).astype(np.float32)


def usable(vector: Column) -> Column:
    """Not null, not zero, and without null or non-finite components."""
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda v: v != 0)


def fit_index(vectors: DataFrame) -> ListIndex:
    """Fit the lists on a sample of different vectors (columns ``key`` and ``vector``), chosen by hash."""
    n, longest = vectors.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))).first()
    sample = math.ceil(LIST_SAMPLE * math.sqrt(n))
    share = min(1.0, 1.2 * sample / max(n, 1))
    some = vectors.where(F.pmod("key", F.lit(1 << 20)) < share * (1 << 20)).orderBy("key").limit(sample).select("vector").toArrow()
    x = np.stack(some.column(0).to_numpy())
    index = ListIndex(np.zeros((0, 0)), np.zeros((0, 0)), float(np.sqrt(longest)))
    centres = _centres(index.lift(x))
    links = np.argsort(-(centres @ centres.T), axis=1)[:, :LINKS]
    return ListIndex(centres, links, index.longest)


def _listed(vectors: DataFrame, index, query: bool) -> DataFrame:
    """A row for each vector and list."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value
        for batch in batches:
            if not len(batch):
                continue
            x = np.stack(batch.column(1).to_numpy(zero_copy_only=False)).astype(np.float64)
            if query:
                x = np.hstack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros((len(x), 1))]).astype(np.float32)
                lists = known.nearest(x, PROBES, PROBE_RATIO)
            else:
                lists = known.nearest(known.lift(x), COPIES, COPY_RATIO)
            rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), [len(r) for r in lists])))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.concatenate(lists).astype(np.int64))], [*rows.schema.names, "list"])
    fields = ", ".join(f"{n} {t}" for n, t in vectors.dtypes)
    return vectors.mapInArrow(run, f"{fields}, list bigint")


def _best(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        """Exact inner products of one block of queries with one block of vectors; the best of each query."""
        out = []
        if len(queries) and len(vectors):
            v, ids = np.stack(vectors["vector"]).astype(np.float64), vectors["ids"].to_numpy()
            for key, q in zip(queries["key"], queries["vector"]):
                scores = (v * np.asarray(q, np.float64)).sum(axis=1)
                top = np.flatnonzero(scores >= np.partition(scores, -min(k, len(v)))[-min(k, len(v))])
                found = sorted((-scores[j], i) for j in top for i in ids[j])[:k]
                out += [(key, i, -s) for s, i in found]
        return pd.DataFrame(out, columns=["query", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows found for each query row: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``score`` is the inner product in double precision; ties go to the smaller
    id.  Vectors that are null, zero, or hold null or non-finite components take no part, nor do those of
    another length than most.  Repeated ids count once for each different vector.  Without usable vectors the result is empty.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).where(usable(F.col("vector")))
    length = rows.agg(F.mode(F.size("vector"))).first()[0]
    if length is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = cut_lineage(rows.where(F.size("vector") == length).withColumn("key", F.xxhash64("vector")))
    smallest = Window.partitionBy("key").orderBy("vec_id")
    ids = (rows.select("key", "vec_id").withColumn("n", F.row_number().over(smallest)).where(F.col("n") <= k + 1)
           .groupBy("key").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))
    different = cut_lineage(rows.select("key", "vector").dropDuplicates(["key"]).join(ids, "key"))
    index = vectors.sparkSession.sparkContext.broadcast(fit_index(different))

    listed = cut_lineage(_listed(different, index, query=False))
    asked = cut_lineage(_listed(different.join(rows.where("is_query").select("key"), "key", "left_semi").drop("ids"), index, query=True))
    # A list's vectors and queries are dealt in blocks; each pair of blocks meets once.
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    sizes = blocks(listed, "vector_blocks").join(blocks(asked, "query_blocks"), "list")
    deal = lambda own, other: (F.pmod("key", own).cast("int"), F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
    mine, every = deal(F.col("vector_blocks"), "query_blocks")
    left = listed.join(sizes, "list").select("list", mine.alias("vb"), every.alias("qb"), "vector", "ids")
    mine, every = deal(F.col("query_blocks"), "vector_blocks")
    right = asked.join(sizes, "list").select("list", mine.alias("qb"), every.alias("vb"), "key", "vector")
    found = (right.groupBy("list", "vb", "qb").cogroup(left.groupBy("list", "vb", "qb"))
             .applyInPandas(_best(k + 1), "query long, vec_id long, score double").groupBy("query", "vec_id").agg(F.max("score").alias("score")))
    nearest = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1).groupBy("query").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id"))).alias("found"))
    others = F.slice(F.filter("found", lambda f: f["vec_id"] != F.col("query_id")), 1, k)
    return (rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("key").alias("query")).join(found, "query")
            .select("query_id", F.posexplode(others)).select(
                "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.far")).alias("score")))


def embedding_neighbours(spark, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
