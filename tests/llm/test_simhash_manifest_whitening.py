"""SimHash groups, hash trees and whitening, each against a direct computation on rows made up for the test."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from catchrank.llm import merkle_manifest, simhash, whitening

PROSE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen"
TEXTS = [PROSE, PROSE, PROSE.upper(), PROSE + " twenty", None, "", " \t\n", "word", "Word", "two words", "Été\n\x0b ΣΑΣ \U0001f600 é", "long " * 300_000 + "end",
         *(" ".join(f"w{i}" for i in range(at, at + 400)) for at in range(0, 60, 4))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 4 == 3 else "en", None if i % 7 == 6 else f"s{i % 2}", i, 0, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string, n_chars long, bits long, tree string, leaf int").repartition(3)


def print_of(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(n for h, n in Counter(hashes).items() if h >> b & 1) > len(hashes))


def groups_of(prints):
    group = {p: {p} for p in prints}
    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= 3 and group[a] is not group[b]:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    return group


def test_simhash_groups(docs):
    prints = [print_of(t) for t in TEXTS]
    group = groups_of(set(prints))
    found = simhash.similar_documents(docs).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        own = prints[r["doc_id"]]
        assert r["fingerprint"] == f"{own:016x}"
        assert r["component_id"] == min(i for i, p in enumerate(prints) if p in group[own])
    assert simhash.similar_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("large", [9, simhash.LARGE])
def test_links_connect_all_near_fingerprints(spark, large):
    """Fingerprints around few centres, so that buckets fill up and are dealt again."""
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 64, 4, dtype=np.uint64)
    prints = {int(c) ^ sum(1 << int(b) for b in rng.choice(64 if i % 2 else 20, rng.integers(0, 6), replace=False)) for i in range(60) for c in centres}
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "bits long"), large).collect()
    joined = {p: {p} for p in prints}
    for a, b in ((signed[r["a"]], signed[r["b"]]) for r in links):
        if joined[a] is not joined[b]:
            joined[a] |= joined[b]
            for c in joined[b]:
                joined[c] = joined[a]
    assert joined == groups_of(prints)


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def tree_of(leaves):
    """The root, and for each leaf the siblings' digests in order."""
    level, inside, proofs = list(leaves), [[i] for i in range(len(leaves))], [""] * len(leaves)
    while len(level) > 1:
        runs = [range(i, min(i + 3, len(level))) for i in range(0, len(level), 3)]
        for run in runs:
            for i in run:
                for leaf in inside[i]:
                    proofs[leaf] += "".join(level[j] for j in run if j != i)
        inside = [[leaf for i in run for leaf in inside[i]] for run in runs]
        level = [digest(*(level[i] for i in run)) for run in runs]
    return level[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest(docs, levels):
    trees = {}
    for r in docs.collect():
        values = [None if r[c] is None else str(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")]
        trees.setdefault(r["source"] or "", []).append((r["doc_id"], digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))))
    trees = [sorted(trees[s]) for s in sorted(trees)]
    built = [tree_of([leaf for _, leaf in t]) for t in trees]
    root, above = tree_of([subroot for subroot, _ in built])
    want = Counter((i, leaf, subroot, root, digest(proof, up)) for t, (subroot, proofs), up in zip(trees, built, above) for (i, leaf), proof in zip(t, proofs))
    received = F.when(F.col("doc_id") % 2 == 0, merkle_manifest.leaf_digest(F.col("text")))
    found = merkle_manifest.verify(merkle_manifest.build_manifest(docs, received, levels)).collect()
    assert Counter(tuple(r[c] for c in ("doc_id", "leaf", "subroot", "root", "proof_sha256")) for r in found) == want
    for r in found:
        assert r["verified"] == (r["doc_id"] % 2 == 1) == (r["folded_root"] == root)


def test_manifest_of_few_documents(docs):
    assert merkle_manifest.verify(merkle_manifest.build_manifest(docs.limit(0))).count() == 0
    single = merkle_manifest.verify(merkle_manifest.build_manifest(docs.where("doc_id = 5"))).first()
    assert single["leaf"] == single["subroot"] == single["root"] == single["folded_root"] and single["proof_sha256"] == digest()


def vectors_of(spark, x, extra=()):
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    return spark.createDataFrame([*rows, *extra], "vec_id long, embedding array<double>, x int").repartition(3)


def test_whitening(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 40)) * np.linspace(1, 2, 40)
    x[200:260] = x[0]
    odd = [(900, None, 0), (901, [None] * 40, 0), (902, [float("nan")] * 40, 0), (903, [float("inf")] * 40, 0), (904, [1.0], 0), (905, [], 0), (0, x[0].tolist(), 0)]
    whole = np.floor(256 * x).astype(np.int64)
    fit = np.unique(whole, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    found = whitening.whiten(vectors_of(spark, x, odd)).toPandas()
    assert len(found) == 4 * 301 and (found.n == len(fit)).all() and (found.identity_error < 1e-9).all()
    for c, own in found.groupby("component"):
        want = (whole - fit.mean(axis=0)) @ axes[:, c - 1] / np.sqrt(values[c - 1])
        sign = np.sign(want[0] * own.whitened[own.vec_id == 0].iloc[0])
        assert np.allclose(own.whitened, sign * want[own.vec_id], atol=1e-8) and np.allclose(own.explained, values[c - 1] / values.sum())
        assert own.deviation.tolist() == ((len(fit) * whole - fit.sum(axis=0)) ** 2).sum(axis=1)[own.vec_id].tolist()


def test_whitening_of_flat_and_empty_tables(spark):
    line = np.outer(np.arange(9), [1.0, 0.0])
    found = whitening.whiten(vectors_of(spark, line)).toPandas()
    assert sorted(set(found.component)) == [1, 2] and found.whitened[found.component == 2].isna().all()
    assert found.whitened[found.component == 1].var(ddof=0) == pytest.approx(1)
    equal = whitening.whiten(vectors_of(spark, np.ones((3, 2)))).toPandas()
    assert len(equal) == 6 and equal.whitened.isna().all() and (equal.deviation == 0).all()
    assert whitening.whiten(vectors_of(spark, line).where("vec_id < 0")).count() == 0
