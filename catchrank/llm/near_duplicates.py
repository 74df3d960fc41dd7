"""Near-duplicate documents by b-bit MinHash.

Each document is the set of its distinct word shingles.  Documents with equal
sets form one class, and only classes are compared:

1. ``BANDS * ROWS`` minima of permuted shingle hashes give band keys; classes
   that share a key are candidates.  At a similarity of 0.8 a pair misses
   every band with a probability of about 6e-5.
2. The low ``BITS`` bits of each minimum are packed into longs.  Counting the
   positions that agree, less the agreement expected by chance, estimates the
   similarity and drops candidates far below the threshold.
3. The remaining candidates are confirmed on their full shingle sets.

Inside one band bucket, classes are first compared with one of them only: the
one that shares most buckets with others.  Edited copies look more like their
original than like each other, and that one is the original or close to it.
Each class then takes the name of the best connected class that it is linked
with, or of that one's own.  Equal names mean that two classes are joined
already; the second pass compares classes outside the bucket's most frequent
name with all others.  It does so in blocks of the bucket and returns links
only, so that a large group of texts just below the threshold never becomes a
table of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchrank.llm.components import connected_components
from catchrank.llm.words import mix, shingle_hashes, word_hashes
from catchrank.operators.relational import broadcast_ids
from catchrank.sources.files import cut_lineage

BANDS, ROWS, BITS = 32, 6, 4
SLOTS = BANDS * ROWS
#: Estimates may fall this far below the threshold, five standard deviations.
MARGIN = 0.15
#: Classes of a bucket compared at once, and the most shingles each brings along.
BLOCK, SKETCH = 1024, 2048
#: Sketches that leave shingles out may fall this far below the threshold, five standard deviations.
SKETCH_MARGIN = 0.05

_RANDOM = np.random.default_rng(11)
_FACTORS = (_RANDOM.integers(0, 1 << 32, SLOTS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFTS = _RANDOM.integers(0, 1 << 32, SLOTS, dtype=np.uint64).astype(np.uint32)[:, None]
_BAND = _RANDOM.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of each permutation over the set, a few thousand shingles at a time."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SLOTS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(keys), 2048):
        np.minimum(least, (_FACTORS * keys[None, i:i + 2048] + _SHIFTS).min(axis=1), out=least)
    return least


def _signature(minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys, and the low bits of all minima packed plane by plane into longs."""
    minima = mix(minima.astype(np.uint64))
    bands = mix((minima.reshape(BANDS, ROWS) * _BAND).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))
    planes = (minima[None, :] >> np.arange(BITS, dtype=np.uint64)[:, None]) & np.uint64(1)
    return bands.view(np.int64), np.packbits(planes.astype(np.uint8), axis=1).reshape(-1).view(np.int64)


def _set_key(shingles: np.ndarray) -> int:
    """Name of a class: a hash of its set of shingles."""
    return int(mix(shingles.sum(keepdims=True) + mix(np.bitwise_xor.reduce(shingles, keepdims=True))).view(np.int64)[0])


def _describe(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows = word_hashes(batch.column(1))
            sizes, keys, bands, bits = [], [], [], []
            for i in range(len(batch)):
                found = np.unique(shingle_hashes(words[rows[i]:rows[i + 1]], shingle_words))
                sizes.append(len(found))
                if not len(found):
                    keys.append(None), bands.append(None), bits.append(None)
                    continue
                keys.append(_set_key(found))
                band, packed = _signature(_minima(found))
                bands.append(band), bits.append(packed)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "node", "bands", "bits"])
    return run


def _shingle_sets(shingle_words: int):
    """Each text's class, its distinct shingle hashes, ascending, as packed longs, and a sketch: the upper halves of the smallest."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows = word_hashes(batch.column(0))
            sets = [np.unique(shingle_hashes(words[rows[i]:rows[i + 1]], shingle_words)) for i in range(len(batch))]
            sketches = [(x[:SKETCH] >> np.uint64(32)).astype(np.uint32).tobytes() for x in sets]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_key(x) for x in sets], pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary()),
                 pa.array(sketches, pa.binary())],
                ["node", "shingles", "sketch"])
    return run


def _compare_block(percent: int):
    """Pairs of one block that may be similar enough, by their packed minima first and then by their sketches.

    Rows with ``asks`` are compared with all others of another component.
    """
    def run(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        node, component = (block.column(c).to_numpy() for c in ("node", "component"))
        bits = np.array(block.column("bits").to_pylist(), np.int64).view(np.uint64).reshape(len(node), BITS, -1)
        sketches = [np.frombuffer(x, np.uint32) for x in block.column("sketch").to_pylist()]
        others = np.flatnonzero(~asks)
        found = []
        if len(others) and asks.any():
            values = np.concatenate([sketches[i] for i in others])
            starts = np.cumsum([0] + [len(sketches[i]) for i in others])[:-1]
            names, places = np.unique(values, return_inverse=True)
            part = np.array([len(x) == SKETCH for x in sketches])
            ends = np.array([x[-1] if cut else 0xFFFFFFFF for x, cut in zip(sketches, part)], np.uint32)
        for i in np.flatnonzero(asks) if len(others) else ():
            differ = np.bitwise_count(np.bitwise_or.reduce(bits[others] ^ bits[i], axis=1)).sum(axis=1)
            likely = (1 - differ / SLOTS - 2.0 ** -BITS) / (1 - 2.0 ** -BITS) >= percent / 100 - MARGIN
            likely &= component[others] != component[i]
            if not likely.any():
                continue
            mine = np.zeros(len(names) + 1, bool)
            at = np.searchsorted(names, sketches[i])
            mine[at[names[np.minimum(at, len(names) - 1)] == sketches[i]]] = True
            shared = np.add.reduceat(mine[places], starts, dtype=np.int64)
            # Both sets count only as far as the shorter sketch reaches.
            sizes = np.add.reduceat(values <= ends[i], starts, dtype=np.int64) \
                + np.searchsorted(sketches[i], ends[others], side="right")
            least = percent / 100 - np.where(part[others] | part[i], SKETCH_MARGIN, 0.001)
            near = others[likely & (shared >= least * (sizes - shared))]
            found.append(np.stack([np.minimum(node[near], node[i]), np.maximum(node[near], node[i])]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})
    return run


def _confirm(percent: int):
    """Keep the pairs whose full sets, in the last two columns, are similar enough, in whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(batch.num_columns - 2), batch.column(batch.num_columns - 1)):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(range(batch.num_columns - 2)).filter(pa.array(keep, pa.bool_()))
    return run


def estimated_similarity(a: Column, b: Column) -> Column:
    """Share of equal packed minima, corrected for low bits that agree by chance."""
    words = SLOTS // 64
    differ = [reduce(lambda x, y: x.bitwiseOR(y), [a[p * words + w].bitwiseXOR(b[p * words + w]) for p in range(BITS)])
              for w in range(words)]
    agree = 1 - reduce(lambda x, y: x + y, [F.bit_count(d) for d in differ]) / SLOTS
    chance = 2.0 ** -BITS
    return (agree - chance) / (1 - chance)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a shingle similarity of at least ``percent``.

    One row for each input row: ``doc_id``, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable over links, its own included) and
    ``kept`` (its id is that smallest one).  Documents without words have an
    empty set and are linked with nothing.  Repeated rows share a component;
    an id that occurs twice is treated as one document.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    described = cut_lineage(texts.mapInArrow(
        _describe(shingle_words), "doc_id long, n_shingles long, node long, bands array<long>, bits array<long>"))
    classes = cut_lineage(described.where("node is not null").groupBy("node")
                          .agg(F.min("doc_id").alias("first_id"), F.first("bands").alias("bands"),
                               F.first("bits").alias("bits")))

    keyed = classes.select("node", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    keyed = cut_lineage(keyed.join(shared, "band"))
    signed = cut_lineage(keyed.groupBy("node").agg(F.sum("size").alias("company")).join(classes, "node").drop("bands"))
    members = cut_lineage(keyed.drop("size").join(signed.drop("first_id"), "node"))
    asked = broadcast_ids(cut_lineage(signed.select(F.col("first_id").alias("doc_id"))))
    bodies = cut_lineage(texts.join(asked, "doc_id", "left_semi")
                         .select("text")
                         .mapInArrow(_shingle_sets(shingle_words), "node long, shingles binary, sketch binary")
                         .dropDuplicates(["node"]))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links among the pairs ``(a, b)``, checked on their full sets."""
        sides = pairs.join(bodies.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a") \
            .join(bodies.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b")
        return cut_lineage(sides.select(*pairs.columns, "set_a", "set_b").mapInArrow(_confirm(percent), pairs.schema))

    # Written first: Spark splits a large group only where a join reads its two sides directly.
    leads = cut_lineage(members.groupBy("band").agg(F.max(F.struct("company", "node", "bits")).alias("lead"))
                        .select("band", "lead.*"))
    similar = estimated_similarity(F.col("l.bits"), F.col("r.bits")) >= percent / 100 - MARGIN
    links = confirmed(members.alias("l").join(leads.alias("r"), (F.col("l.band") == F.col("r.band")) & similar)
                      .select(F.col("l.node").alias("a"), F.col("r.node").alias("b"), "r.company")
                      .where("a <> b").distinct())
    # A lead has more company than those it leads, so these steps never run in a circle.
    above = links.groupBy(F.col("a").alias("node")).agg(F.max(F.struct("company", "b"))["b"].alias("lead"))
    named = (above.join(above.select(F.col("node").alias("lead"), F.col("lead").alias("top")), "lead", "left")
             .select("node", F.coalesce("top", "lead").alias("component")))
    links = links.select("a", "b")

    members = (members.join(named, "node", "left").withColumn("component", F.coalesce("component", "node")))
    largest = (members.groupBy("band").agg(F.mode("component").alias("largest"), F.min("component").alias("low"),
                                           F.max("component").alias("high"), F.ceil(F.count("*") / BLOCK).alias("parts"))
               .where("low < high").select("band", "largest", "parts"))
    members = cut_lineage(members.join(largest, "band").join(bodies.select("node", "sketch"), "node"))
    part, each = F.expr("pmod(node, parts)"), F.explode(F.expr("sequence(0L, parts - 1)"))
    columns = ["band", "node", "component", "bits", "sketch"]
    blocks = (members.where("component <> largest").select(*columns, F.lit(True).alias("asks"), part.alias("i"), each.alias("j"))
              .union(members.select(*columns, F.lit(False), each.alias("i"), part.alias("j"))))
    links = links.union(confirmed(blocks.groupBy("band", "i", "j")
                                  .applyInArrow(_compare_block(percent), "a long, b long").distinct()))

    # Both tables are written first, as the leads are.
    joined = connected_components(links)
    smallest = cut_lineage(joined.join(classes, "node").groupBy("component").agg(F.min("first_id").alias("component_id")))
    groups = cut_lineage(classes.select("node", "first_id").join(joined.join(smallest, "component"), "node", "left")
                         .select("node", F.coalesce("component_id", "first_id").alias("component_id")))
    return (described.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_groups(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of two words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2)
