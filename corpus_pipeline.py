"""Prepare documents for training: known language, no near copies, mixed sources, tokens.

``run(spark, tables_dir)`` applies the stages to the documents table.  Each
stage reads what the one before it has written, so a stop costs one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from catchrank.llm.bpe import encode_texts
from catchrank.llm.language import classify, fit_languages
from catchrank.llm.mixing import mix_sources
from catchrank.llm.near_duplicates import near_duplicates
from catchrank.operators.relational import broadcast_ids
from catchrank.sources.files import cut_lineage, output_root


def _row() -> Column:
    """A whole document as one column, so that its own column names never meet those of a stage."""
    return F.struct("*").alias("row")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters, or too far from every language that the documents' labels teach."""
    return classify(docs, fit_languages(docs), _row()).where("not rejected").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once if its row is repeated."""
    found = cut_lineage(near_duplicates(docs).groupBy(F.col("doc_id").alias("id")).agg(F.max("kept").alias("kept"), F.count("*").alias("n")))
    rows, same = docs.select(_row()), F.col("row.doc_id").eqNullSafe(F.col("id"))
    # Most documents stay, so the few others are looked up, and of repeated rows one is taken.
    single = rows.join(broadcast_ids(cut_lineage(found.where("not kept or n > 1").select("id"))), same, "left_anti")
    order = Window.partitionBy("id").orderBy(F.xxhash64("row.text"))
    repeated = rows.join(broadcast_ids(cut_lineage(found.where("kept and n > 1").select("id"))), same).withColumn("place", F.row_number().over(order)).where("place = 1")
    return single.union(repeated.select("row")).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take of each source what its target asks for, in whole documents.

    A document taken more than once is repeated as often, with the same id.
    Where the mix ends inside a document, that one is taken if at least half of it was asked for.
    """
    taken = (mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("id"))
             .agg(F.max(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int").alias("times")).where("times > 0"))
    rows = docs.select(_row()).join(taken, F.col("row.doc_id").eqNullSafe(F.col("id")))
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    coded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("mixing sources", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet to the shared folder and read again."""
    folder = f"{output_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
