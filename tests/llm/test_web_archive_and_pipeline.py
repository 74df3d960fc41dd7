"""Archives read back in ranges of any size, and the corpus pipeline's stages."""

from __future__ import annotations

import glob
import gzip
import os
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from catchrank.llm.language import fit_languages, predict_languages
from catchrank.llm.web_archive import read_archive, write_archive


def test_archive_round_trip(spark, scratch):
    # Pages made up for the test: two with one large payload, one that holds the bytes a member begins with, odd ones.
    large = "x" * 1200
    pages = [(1, "http://a.example/é\r\nX: y", large), (2, None, large), (3, "u", "\x1f\x8b\x08" * 500), (4, "u", None), (5, "u", "small"), (6, "u", "small")]
    folder = f"{scratch}/archive"
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder,
                  captured_at=datetime(2024, 2, 29, 1, 2, 3, tzinfo=UTC))
    for size in (64 << 20, 97):
        found = {r["record_id"]: r for r in read_archive(spark, folder, size).collect()}
        assert len(found) == 6
        for page, _, html in pages:
            r = found[f"<urn:page:{page}>"]
            if page == 1:
                assert (r["record_type"], r["refers_to"], r["payload_size"], r["payload"]) == ("revisit", "<urn:page:2>", 1200, None)
            else:
                assert (r["record_type"], bytes(r["payload"])) == ("response", (html or "").encode())
    for path in glob.glob(f"{folder}/part-*"):
        with gzip.open(path) as f:
            data = f.read()
            assert not data or data.startswith(b"WARC/1.1") and data.count(b"\r\nWARC-Date: 2024-02-29T01:02:03Z\r\n") == data.count(b"WARC/1.1\r\n")


def test_archive_of_a_very_long_page(spark, scratch):
    """Its record is longer than what is read at a time, and most ranges begin inside it."""
    page = "".join(map(chr, np.random.default_rng(0).integers(32, 0x3000, 900_000)))
    folder = f"{scratch}/long-archive"
    write_archive(spark.createDataFrame([(1, "a"), (2, page), (3, "b")], "page_id long, html string").withColumn("url", F.lit("u")), folder)
    found = {r["record_id"]: bytes(r["payload"]).decode() for r in read_archive(spark, folder, 500_000).collect()}
    assert found == {"<urn:page:1>": "a", "<urn:page:2>": page, "<urn:page:3>": "b"}


def test_stages_keep_clean_documents_and_columns(spark, small, odd):
    for folder in (small, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet")
        kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
        assert kept.columns == docs.columns and docs.where("text rlike '[a-z]{3}'").join(kept, "doc_id", "left_anti").count() == 0
        single = corpus_pipeline.drop_near_duplicates(spark, kept, folder)
        assert 0 < single.count() < kept.count() and single.columns == docs.columns
    mixed = corpus_pipeline.mix(spark, single, odd)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert corpus_pipeline.encode(spark, mixed, odd).where("n_tokens > 0").count() > 0


def test_stages_with_repeated_rows_and_columns_named_like_their_own(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    names = ["taken", "turn", "kept_id", "row", "id", "repeated", "times", "size", "rejected"]
    docs = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    repeated = docs.union(docs.where("doc_id < 20"))
    single = corpus_pipeline.drop_near_duplicates(spark, repeated, small)
    assert single.columns == docs.columns and single.count() == single.select("doc_id").distinct().count()
    assert {r[0] for r in single.select("doc_id").collect()} == {r[0] for r in corpus_pipeline.drop_near_duplicates(spark, docs, small).select("doc_id").collect()}
    assert corpus_pipeline.keep_known_languages(spark, repeated, small).exceptAll(repeated).count() == 0
    mixed = corpus_pipeline.mix(spark, single, small)
    assert mixed.columns == docs.columns and mixed.exceptAll(mixed.distinct()).count() < mixed.count()
    assert mixed.distinct().exceptAll(docs).count() == 0  # whole texts only, all other columns unchanged
    again = mixed.groupBy("doc_id").count()
    assert again.where("count > 3").count() == 0


@pytest.mark.parametrize("unknown", ["en", "fr"])
def test_texts_in_a_language_never_learned_are_rejected(spark, odd, unknown):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("text rlike '[a-z]{3}'")
    found = predict_languages(docs, fit_languages(docs.where(F.col("lang") != unknown))).join(docs.select("doc_id", "lang"), "doc_id")
    share = {r["new"]: r["share"] for r in found.groupBy((F.col("lang") == unknown).alias("new")).agg(
        F.avg(F.col("rejected").cast("int")).alias("share")).collect()}
    assert share[True] > 0.9 and share[False] < 0.01


def test_stages_accept_an_empty_table(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(0)
    assert all(stage(spark, docs, small).count() == 0 for _, stage in corpus_pipeline.STAGES)
