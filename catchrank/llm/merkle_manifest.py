"""A hash tree over documents, and for each document the proof that it belongs to it.

Each source has a tree of its own over its documents by id, and a last tree
stands over the sources.  Every ``RUN`` = 3 neighbouring nodes have one parent: the SHA-256 of
their digests, written as lower-case hexadecimal text, one after the other.
The last run of a level may have fewer nodes.

A node's witness holds the digests of its siblings, level by level.  It is
built while nodes are appended: a subtree stays open until its siblings are complete, and
each completion adds their digests to the witnesses inside it.  Tasks do this for
blocks of consecutive nodes, ``RUN ** LEVELS`` at most.  The blocks' own roots are then appended in
the same way, as nodes of a much smaller tree, and what they collect extends the witnesses below them.  No task holds more than one block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catchrank.operators.ordering import number_rows
from catchrank.sources.files import cut_lineage

#: Nodes with one parent, and levels of the tree that one task grows at a time.
RUN, LEVELS = 3, 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class OpenSubtrees:
    """Subtrees that wait for their siblings, by level, each with its leaves' witnesses so far."""

    def __init__(self, levels: int):
        self.waiting = [[] for _ in range(levels + 1)]

    def append(self, digest: str, level: int = 0, witnesses: list[bytearray] | None = None) -> None:
        self.waiting[level].append((digest, [bytearray()] if witnesses is None else witnesses))
        if len(self.waiting[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.waiting[level] = self.waiting[level], []
        for i, (_, witnesses) in enumerate(run):
            siblings = bytes.fromhex("".join(digest for j, (digest, _) in enumerate(run) if j != i))
            for witness in witnesses:
                witness += siblings
        self.append(_digest("".join(digest for digest, _ in run)), level + 1, [w for _, witnesses in run for w in witnesses])

    def close(self, height: int) -> tuple[str, list[bytearray]]:
        """Complete what is still open, up to one node at ``height``: its digest and all witnesses."""
        for level in range(height):
            if self.waiting[level]:
                self._complete(level)
        return self.waiting[height][0]


def _grow(levels: int):
    def run(block: pa.Table) -> pa.Table:
        """Witness of each node of a block, and the block's root."""
        block = block.sort_by("place")
        total, height = block.column("total")[0].as_py(), 0
        while height < levels and RUN ** height < total:
            height += 1
        tree = OpenSubtrees(levels)
        for digest in block.column("digest").to_pylist():
            tree.append(digest)
        root, witnesses = tree.close(height)
        return block.append_column("witness", pa.array(map(bytes, witnesses), pa.binary())).append_column("root", pa.array([root] * len(block)))
    return run


def _with_witnesses(nodes: DataFrame, levels: int) -> DataFrame:
    """Add ``witness`` and ``root`` to the nodes ``(tree, place, total, digest, ...)`` of trees."""
    size = RUN ** levels
    nodes = nodes.withColumn("block", F.expr(f"place div {size}"))
    schema = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
    grown = cut_lineage(nodes.groupBy("tree", "block").applyInArrow(_grow(levels), f"{schema}, witness binary, root string"))
    if grown.where(F.col("total") > size).isEmpty():
        return grown.drop("block")
    roots = grown.groupBy("tree", F.col("block").alias("place")).agg(
        F.first("root").alias("digest"), F.expr(f"(first(total) + {size - 1}) div {size}").alias("total"))
    above = _with_witnesses(roots, levels).select("tree", F.col("place").alias("block"), F.col("witness").alias("rest"), "root")
    return (grown.drop("root").join(above, ["tree", "block"])
            .withColumn("witness", F.concat("witness", "rest")).drop("block", "rest"))


def leaf_digest(*values: Column) -> Column:
    """Digest of a document's values: each as its number of bytes, a colon and the value, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: str, place: int, total: int, witness: bytes) -> str:
    """Root of a tree with ``total`` leaves, computed from one leaf and its witness."""
    siblings = witness.hex()
    while total > 1:
        own = place % RUN
        end = 64 * (min(RUN, total - place + own) - 1)
        digest = _digest(siblings[:64 * own] + digest + siblings[64 * own:end])
        siblings, place, total = siblings[end:], place // RUN, -(-total // RUN)
    return digest


def build_manifest(docs: DataFrame, received: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """The proof of each document, one row for each input row.

    ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root`` (of all), and per tree the
    leaf's ``place``, the tree's ``total`` and the ``witness``: ``source_*`` inside the source
    and ``top_*`` for the source among all.  Documents without a source form the first tree.  Repeated rows are leaves
    of their own; rows with equal ids follow each other by digest.  An empty table has no rows and no root.  ``received`` is an optional digest
    of the document as somebody else has it; it is passed on.  ``levels`` sets the size of a
    block and changes no result.  Columns other than ``FIELDS`` don't count.
    """
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                         leaf_digest(*map(F.col, FIELDS)).alias("digest"), (F.lit(None) if received is None else received).cast("string").alias("received"))
    leaves = _with_witnesses(number_rows(leaves, ["tree"], ["doc_id", "digest"]), levels)
    sources = leaves.groupBy(F.col("tree").alias("source")).agg(F.first("root").alias("digest")).withColumn("tree", F.lit(""))
    sources = _with_witnesses(number_rows(sources, ["tree"], ["source"]), levels).select(
        F.col("source").alias("tree"), "root", *[F.col(c).alias(f"top_{c}") for c in ("place", "total", "witness")])
    return leaves.withColumnRenamed("root", "subroot").join(sources, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", "received",
        *[F.col(c).alias(f"source_{c}") for c in ("place", "total", "witness")], "top_place", "top_total", "top_witness")


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        proofs, roots = [], []
        for row in batch.to_pylist():
            levels = [(row[f"{t}_place"], row[f"{t}_total"], row[f"{t}_witness"]) for t in ("source", "top")]
            proofs.append(_digest("".join(witness.hex() for *_, witness in levels)))
            roots.append(reduce(lambda digest, level: fold(digest, *level), levels, row["received"] or row["leaf"]))
        kept = [batch.column(c) for c in ("doc_id", "leaf", "subroot", "root")]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(proofs, pa.string()), pa.array(roots, pa.string())],
                                         ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def verify(manifest: DataFrame) -> DataFrame:
    """Fold each received digest (without one, the leaf) with the document's witness and compare the outcome with the root.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (digest of the whole witness), ``folded_root`` and ``verified``.
    """
    return manifest.mapInArrow(_check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string") \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
