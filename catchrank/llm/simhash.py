"""Near copies of documents by SimHash fingerprints and deletion variants.

A fingerprint has 64 bits.  Two of them that differ in at most ``DISTANCE`` = 3
bits differ in at most one bit of their upper or of their lower half.  So each half is
indexed once for every bit left out, and fingerprints linked with each other
meet in at least one bucket of equal variants, where all bits are compared.

Equal fingerprints are compared once.  A bucket with more than ``LARGE`` of
them is dealt again in the same way on the half that it leaves open, and then on the quarter
that remains.  After that a bucket leaves 11 bits open, so it can't hold more
than 2048 different fingerprints, however many copies of a text there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrank.llm.components import connected_components
from catchrank.sources.files import cut_lineage

DISTANCE, LARGE, SEED = 3, 2048, 42
_PIECE = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The text's words, in lower case, about a megabyte of text at a time."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + _PIECE)
        end = cut.start() if cut else len(text)
        yield text[at:end].lower().split()
        at = end


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Bits set in over half the hashes of a text's shingles, repeats included; 0 without words.

    A text with fewer words than a shingle is one shingle.
    """
    ones, total, words = np.zeros(64, np.int64), 0, []
    for piece in _pieces(text):
        words += piece
        runs = zip(*(words[k:] for k in range(shingle_words)))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
        words = words[-(shingle_words - 1):] if shingle_words > 1 else []
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(text.as_py() or b"", shingle_words) for text in batch.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])
    return run


def _links(bits: np.ndarray) -> np.ndarray:
    """Link each fingerprint of a bucket to the first one that it is connected with there."""
    near = np.bitwise_count(bits[:, None] ^ bits) <= DISTANCE
    first, before = near.argmax(axis=1), None
    while before is None or (first != before).any():
        before, first = first, np.where(near, first, len(bits)).min(axis=1)
    return np.stack([bits, bits[first]])[:, first < np.arange(len(bits))]


def _compare_buckets(large: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links inside the buckets of sorted rows; rows of larger buckets are passed on, without ``b``."""
        held, passing = np.zeros((3, 0), np.int64), None
        for batch in chain(batches, [None]):
            rows = held if batch is None else np.hstack([held, np.stack([c.to_numpy() for c in batch.columns])])
            wide = rows[0] == passing if passing is not None else np.zeros(rows.shape[1], bool)
            passed, rows = [rows[:, wide]], rows[:, ~wide]
            # The last bucket may go on in the next batch.
            end = rows.shape[1] if batch is None or not rows.size else np.searchsorted(rows[0], rows[0, -1])
            rows, held = rows[:, :end], rows[:, end:]
            if held.shape[1] > large:
                passing = held[0, 0]
                passed.append(held)
                held = held[:, :0]
            starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0, :1] - 1))
            sizes = np.diff(starts, append=rows.shape[1])
            links = [np.zeros((2, 0), np.uint64)]
            for start, size in zip(starts[sizes > 1], sizes[sizes > 1]):
                if size > large:
                    passed.append(rows[:, start:start + size])
                else:
                    links.append(_links(rows[1, start:start + size].view(np.uint64)))
            a, b = np.hstack(links).view(np.int64)
            bucket, bits, low = np.hstack(passed)
            nulls = lambda n: pa.nulls(n, pa.int64())
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(pair) for pair in (
                [pa.array(a), pa.array(bits)], [pa.array(b), nulls(len(bits))], [nulls(len(a)), pa.array(bucket)], [nulls(len(a)), pa.array(low)])],
                ["a", "b", "bucket", "low"])
    return run


def near_fingerprints(prints: DataFrame, large: int = LARGE) -> DataFrame:
    """Links ``(a, b)`` that connect all different values of ``bits`` at most ``DISTANCE`` bits apart, directly or over others."""
    rows = prints.select("bits", F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("low"))
    links = []
    for width in (64, 32, 16):
        # One variant for each bit of both halves of the part that is still open; `low` is where the other half begins.
        half = width // 2
        variants = rows.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(width - 1)))).selectExpr(
            f"xxhash64(bucket, bit, bits & shiftleft({(1 << half) - 1}L, cast(low + {half} * (bit div {half}) as int))"
            " & ~shiftleft(1L, cast(low + bit as int))) as bucket", "bits", f"low + {half} * (1 - bit div {half}) as low")
        found = cut_lineage(variants.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
            _compare_buckets(large if width > 16 else np.inf), "a long, b long, bucket long, low long"))
        links.append(found.where("b is not null").select("a", "b"))
        rows = found.where("b is null").select(F.col("a").alias("bits"), "bucket", "low")
        if rows.isEmpty():
            break
    return reduce(DataFrame.union, links)


def similar_documents(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint of each document and its group of near copies.

    One row for each input row: ``doc_id``, ``fingerprint`` (16 lower-case
    hexadecimal digits) and ``component_id``, the smallest id reachable over
    fingerprints that differ in at most three bits, its own included.  Texts
    that are null or have no words have the fingerprint 0 and are linked like any other.
    An empty table gives an empty one; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    prints = cut_lineage(texts.mapInArrow(_fingerprints(shingle_words), "doc_id long, bits long"))
    different = cut_lineage(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    # Joined tables are written first: Spark splits a large group only where a join reads its two sides directly.
    joined = connected_components(near_fingerprints(different)).withColumnRenamed("node", "bits")
    smallest = cut_lineage(joined.join(different, "bits").groupBy("component").agg(F.min("first_id").alias("component_id")))
    groups = cut_lineage(different.join(joined.join(smallest, "component"), "bits", "left")
                         .select("bits", F.coalesce("component_id", "first_id").alias("component_id")))
    return prints.join(groups, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprint_groups(spark, tables_dir: str) -> DataFrame:
    """SimHash fingerprints of all documents and the groups of near copies that they show."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
