"""Language identification by nearest centroid.

A text is the normalised TF-IDF vector of its byte trigrams.  Each language has
several centroids, found by clustering a sample of labelled texts.  The nearest centroid by
cosine names the language.

A text with few different trigrams is far from any centroid, in its own language too.  With ``k`` of them its
cosine is typically ``sqrt(k / (k + spread))``.  ``spread`` is fitted to labelled texts that the
centroids were not made from, and a text far below the typical cosine is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType
from pyspark.sql.window import Window

from catchrank.llm.words import text_bytes

#: Size of the hashed trigram space, labelled texts sampled of each language, and centroids of each.
DIMENSIONS, SAMPLE, CENTROIDS = 4096, 400, 3
#: Every so many texts of a language set the limits instead of the centroids, where it has at least so many texts.
HELD_OUT, LEAST_TEXTS = 4, 20
#: A cluster with a smaller share of its language's texts gives no centroid: it holds odd ones, such as quotes in another language.
LEAST_SHARE = 0.05
#: Share of the typical cosine that a text needs.  Texts in another language mostly reach 0.15 to 0.25, those with tables or quotes 0.3 and more.
LEAST_COSINE = 0.27
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32
#: Digits and most other marks tell nothing about the language.
_LOWER[33:65] = 32


@dataclass(frozen=True)
class LanguageModel:
    """A text is accepted from ``least`` times the cosine typical for its trigrams and the ``spread`` of its centroid."""

    languages: list[str]
    centroids: np.ndarray
    spread: np.ndarray
    idf: np.ndarray
    least: float = 0.0


def _counts(text: np.ndarray) -> np.ndarray:
    """Trigram counts of a whole text, a megabyte at a time."""
    out = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, max(1, len(text) - 2), 1 << 20):
        b = _LOWER[text[i:i + (1 << 20) + 2]]
        grams = ((b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)) >> np.uint32(20)
        out += np.bincount(grams, minlength=DIMENSIONS)
    return out


def _vectors(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text between two blanks, so that a text of one letter has a trigram too."""
    data, rows = text_bytes(column)
    for a, b in zip(rows, rows[1:]):
        yield np.log1p(_counts(np.concatenate([[32], data[a:b], [32]]).astype(np.uint8)))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _typical(grams, spread):
    """Cosine to the centroid that a text with so many different trigrams typically has."""
    return np.sqrt(grams / (grams + spread))


def _cluster(x: np.ndarray, k: int) -> np.ndarray:
    """Centroids by spherical k-means from spread starting points, without those of a few odd texts."""
    centers = x[:1]
    while len(centers) < min(k, len(x)):
        centers = np.vstack([centers, x[(x @ centers.T).max(axis=1).argmin()]])
    for _ in range(20):
        nearest = (x @ centers.T).argmax(axis=1)
        centers = _unit(np.stack([x[nearest == j].mean(axis=0) if (nearest == j).any() else c for j, c in enumerate(centers)]))
    size = np.bincount((x @ centers.T).argmax(axis=1), minlength=len(centers))
    return centers[size >= min(size.max(), LEAST_SHARE * len(x))]


def fit_languages(training: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE,
                  centroids: int = CENTROIDS) -> LanguageModel:
    """Fit on at most ``sample`` different texts of each language, chosen by their hash, and a third as many for the limits.

    Rows without text or language teach nothing.
    """
    labelled = training.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")) \
        .where("lang is not null and length(text) > 0").withColumn("hash", F.xxhash64("text"))
    share = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    if not share:
        return LanguageModel([], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0), np.ones(DIMENSIONS, np.float32))
    most = F.create_map(*[x for lang, n in share.items() for x in (F.lit(lang), F.lit(min(1.0, 3 * sample / n)))])
    few = labelled.where(F.pmod("hash", F.lit(1 << 20)) < F.element_at(most, F.col("lang")) * (1 << 20)) \
        .dropDuplicates(["lang", "hash"])
    few = few.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("hash"))) \
        .where(F.col("n") <= sample * HELD_OUT // (HELD_OUT - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [v.astype(np.float16).tobytes() for v in _vectors(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary()), batch.column(2)], ["lang", "vector", "held"])

    rows = few.select("lang", "text", (F.col("n") % HELD_OUT == 0).alias("held")) \
        .mapInArrow(run, "lang string, vector binary, held boolean").toArrow().sort_by(
        [("lang", "ascending"), ("vector", "ascending")])
    langs = np.array(rows.column("lang").to_pylist())
    x = np.stack([np.frombuffer(v, np.float16) for v in rows.column("vector").to_pylist()]).astype(np.float32)
    names, texts = np.unique(langs, return_counts=True)
    held = np.array(rows.column("held").to_pylist()) & np.isin(langs, names[texts >= LEAST_TEXTS])
    idf = np.log((1 + (~held).sum()) / (1 + (x[~held] > 0).sum(axis=0))).astype(np.float32) + 1
    grams = (x > 0).sum(axis=1)
    x = _unit(x * idf)
    centers = {lang: _cluster(x[(langs == lang) & ~held], centroids) for lang in names}
    languages = [str(lang) for lang in names for _ in centers[lang]]
    if not held.any():
        return LanguageModel(languages, np.vstack([*centers.values()]), np.ones(len(languages)), idf)
    near, grams, langs = np.array([(v @ centers[lang].T).max() for v, lang in zip(x[held], langs[held])]), grams[held], langs[held]
    spreads = grams * np.maximum(1 / np.maximum(near, 1e-3) ** 2 - 1, 1e-3)
    spread = {lang: np.median(spreads[langs == lang] if (langs == lang).any() else spreads) for lang in names}
    return LanguageModel(languages, np.vstack([*centers.values()]), np.array([spread[lang] for lang in languages]), idf, LEAST_COSINE)


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for each input row; see ``classify``."""
    return classify(docs, model, F.col(id_col).cast("long").alias("doc_id"), text_col)


def classify(docs: DataFrame, model: LanguageModel, kept: Column, text_col: str = "text") -> DataFrame:
    """``kept``, ``lang_pred``, ``score`` and ``rejected`` for each input row, from its whole text.

    ``kept`` is passed on unread; a struct of all columns returns whole documents from the same pass.

    ``score`` is the cosine to the nearest centroid, ties to the first language.  A text that is null or
    has no letter, and every text when nothing was learned, is ``und`` with score 0 and rejected.
    ``rejected`` is also set where the nearest centroid is much further away than from texts of its
    language with as many different trigrams.  When no language has taught at least LEAST_TEXTS texts, no
    distance is known and texts with letters are never rejected.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        weighed = known.centroids * known.idf
        for batch in batches:
            langs, scores, rejected = [], [], []
            for v, letter in zip(_vectors(batch.column(1)), batch.column(2).to_pylist()):
                if not letter or not known.languages:
                    langs.append(UNKNOWN), scores.append(0.0), rejected.append(True)
                    continue
                near = weighed @ v / max(np.linalg.norm(v * known.idf), 1e-12)
                best = int(near.argmax())
                langs.append(known.languages[best]), scores.append(float(np.clip(near[best], 0, 1)))
                rejected.append(bool(near[best] < known.least * _typical(np.count_nonzero(v), known.spread[best])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(rejected, pa.bool_())], [batch.schema.names[0], "lang_pred", "score", "rejected"])

    texts = docs.select(kept, F.col(text_col).alias("text"), F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letter"))
    found = StructType([texts.schema[0], StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("rejected", BooleanType())])
    return texts.mapInArrow(run, found)


def document_languages(spark, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = predict_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
