"""Score texts with a word bigram model that backs off by Katz's rule.

Word probabilities are ``(count + 1) / (tokens + words + 1)``, which leaves
room for one unseen word.  Bigram counts are lowered by Good-Turing discounts,
and what that frees goes to the words not seen after a context, in proportion to their word
probabilities.  The backoff weight of each context is computed from its exact
sums, so the probabilities after every context add up to one.

All words and bigrams of the training texts are counted, however rare.  A token adds

    log P(word) + log backoff(context) + gain(context, word)

where ``gain`` is 0 for a bigram never seen, and so is the log backoff of a context never seen.

Every task holds the ``FREQUENT`` most frequent words.  Bigrams of two such words are
two small numbers, and are dealt to parts in ascending order, packed.  Any other word travels with both
its neighbours to the part of that word, where its count and all its bigrams are known.
A part counts its bigrams and scores the texts' bigrams at once, so no table of bigrams is stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrank.llm.words import word_hashes
from catchrank.sources.files import cut_lineage

#: Most words, and most bigrams, that every task holds.
FREQUENT, HOT = 1 << 19, 1 << 20
#: Numbers of the beginning of a text and, in arrays, of all words that these don't hold.
START, RARE, CLASSES = FREQUENT, FREQUENT + 1, FREQUENT << 1
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Stands for the end of a text, which is a token like any word.
END = np.uint64(1)
#: Bytes of text that are packed together.
SLICE = 1 << 23
_SIGN, _REST = np.uint64(1 << 63), np.uint64((1 << 63) - 1)
_SHIFT = np.uint64(CLASSES.bit_length() - 1)
#: What a packed row holds: bigrams of frequent words or other words with their neighbours, of training
#: texts or of texts to score; these texts' own sums; what the parts add to them; what the rare followers of a rare word add up to.
_SEEN, _SEEN_RARE, _SOUGHT, _SOUGHT_RARE, _TEXTS, _ADDED, _FOLLOWERS = range(7)
_PACKED = "part long, kind int, first long, data binary"
_OF_CONTEXT = ["total", *(f"n{r}" for r in range(1, DISCOUNTED + 1)), "followers"]


@dataclass(frozen=True)
class KatzModel:
    """Arrays are bounded by FREQUENT and HOT; the training texts are read again for scoring.

    ``totals`` and ``backoff`` are those of frequent contexts and of the beginning.  ``followers`` has a row for
    each rare word before a rare word: the sum of count + 1 over the rare words that follow it.
    """

    tokens: int
    words: int
    frequent: np.ndarray
    counts: np.ndarray
    totals: np.ndarray | None = None
    backoff: np.ndarray | None = None
    factors: np.ndarray | None = None
    hot: np.ndarray | None = None
    hot_gains: np.ndarray | None = None
    texts: DataFrame | None = None
    followers: DataFrame | None = None

    def without_tables(self) -> KatzModel:
        return replace(self, texts=None, followers=None)

    def word_logs(self, counts: np.ndarray) -> np.ndarray:
        return np.log10(counts + 1) - math.log10(self.tokens + self.words + 1)

    def kept(self, n: np.ndarray) -> np.ndarray:
        """Discounted counts."""
        return self.factors[np.minimum(n, DISCOUNTED + 1)] * n

    def gains(self, keys: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Of bigrams of frequent words, each seen ``n`` times."""
        contexts, words = keys >> _SHIFT, keys & np.uint64(CLASSES - 1)
        return np.log10(self.kept(n) / self.totals[contexts]) - self.word_logs(self.counts[words]) - self.backoff[contexts]


def _sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, ends of texts included, and where each row begins."""
    words, rows = word_hashes(column)
    return np.insert(words, rows[1:], END), rows + np.arange(len(rows))


def _find(keys: np.ndarray, sought: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the ascending ``keys``, and whether each was found."""
    if not len(keys):
        return np.zeros(len(sought), np.int64), np.zeros(len(sought), bool)
    at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
    return at, keys[at] == sought


def _coded(column: pa.Array, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token and its context, and where each row begins.

    A frequent word is its place in ``frequent``; another one is its hash with the highest bit set.
    """
    tokens, rows = _sequence(column)
    at, known = _find(frequent, tokens)
    words = np.where(known, at.astype(np.uint64), tokens | _SIGN)
    contexts = np.roll(words, 1)
    contexts[rows[:-1]] = START
    return words, contexts, rows


def _pair(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """One key for both; in ascending order of context and word if both are frequent."""
    return (contexts << _SHIFT | contexts >> (np.uint64(64) - _SHIFT)) ^ words


def _sums(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The different keys, ascending, and the sums of their values."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return [keys[first], *(np.add.reduceat(v[order], first) if len(first) else v[:0] for v in values)]


def _value(keys: np.ndarray, values: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """The value of each sought key, 0 where there is none."""
    at, found = _find(keys, sought)
    return np.where(found, values[at], 0) if len(keys) else np.zeros(len(sought), values.dtype)


def _packed(kind: int, parts: np.ndarray, first: int, keys: np.ndarray, *more: np.ndarray) -> Iterator[tuple]:
    """A row for each part.  ``keys`` ascend, so their steps are small; equal bytes of all numbers lie together."""
    ends = np.append(np.flatnonzero(parts[1:] != parts[:-1]) + 1, len(parts)) if len(parts) else []
    begin = 0
    for end in ends:
        columns = [np.diff(keys[begin:end], prepend=keys.dtype.type(0)), *(x[begin:end] for x in more)]
        planes = np.concatenate([np.ascontiguousarray(x).view(np.uint8).reshape(-1, 8).T.ravel() for x in columns])
        yield int(parts[begin]), kind, first, int(end - begin).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)
        begin = end


def _unpacked(table: pa.Table, kind: int, *types: type) -> list[np.ndarray]:
    """All numbers of one kind of row, and last the ``first`` of each."""
    own = table.filter(pc.equal(table["kind"], kind))
    found = [[np.zeros(0, t)] for t in (*types, np.int64)]
    for data, first in zip(own["data"], own["first"].to_pylist()):
        data = data.as_buffer()
        n = int.from_bytes(data[:8], "little")
        planes = np.frombuffer(pa.decompress(data[8:], n * 8 * len(types), "zstd"), np.uint8).reshape(len(types), 8, n)
        for i, t in enumerate(types):
            column = np.ascontiguousarray(planes[i].T).view(t).ravel()
            found[i].append(column if i else np.cumsum(column, dtype=t))
        found[-1].append(np.full(n, first))
    return [np.concatenate(x) for x in found]


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"part": pa.int64(), "kind": pa.int32(), "first": pa.int64(), "data": pa.binary()}
    columns = zip(*rows) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types.values())], list(types))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about SLICE bytes of ``text``, the last column."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // SLICE)) + 1
        for i, j in zip([0, *cuts], [*cuts, len(batch)]):
            yield batch.slice(i, j - i)


class _Dealer:
    """Deals bigrams and rare words to ``parts`` of about equal size, in ascending order."""

    def __init__(self, model: KatzModel, parts: int):
        self.parts = parts
        size = np.ones(FREQUENT + 1)
        size[:len(model.counts)] += model.counts
        size[START] += _value(model.frequent, model.counts, np.array([END]))[0]
        self.share = size / size.sum()
        self.begin = np.cumsum(self.share) - self.share

    def of_pairs(self, keys: np.ndarray) -> np.ndarray:
        """A very common context is split by its words."""
        contexts = keys >> _SHIFT
        at = self.begin[contexts] + self.share[contexts] * (keys & np.uint64(CLASSES - 1)) / CLASSES
        return np.minimum(at * self.parts, self.parts - 1).astype(np.int64)

    def of_words(self, words: np.ndarray) -> np.ndarray:
        return ((words & _REST) >> np.uint64(31)) * np.uint64(self.parts) >> np.uint64(32)


def _dealt_training(texts: DataFrame, shared, parts: int) -> DataFrame:
    """Bigrams of frequent words, added up inside each slice, and all other words with their neighbours."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = _Dealer(shared.value, parts)
        for batch in _slices(batches):
            words, contexts, _ = _coded(batch.column(0), shared.value.frequent)
            both = (words | contexts) < _SIGN
            keys = _pair(contexts[both], words[both])
            keys, n = _sums(keys, np.ones(len(keys), np.int64))
            at = np.flatnonzero(words >= _SIGN)
            at = at[np.argsort(words[at])]
            yield _record_batch([*_packed(_SEEN, dealer.of_pairs(keys), 0, keys, n),
                                 *_packed(_SEEN_RARE, dealer.of_words(words[at]), 0, words[at], contexts[at], words[(at + 1) % len(words)])])
    return texts.mapInArrow(run, _PACKED)


def _counted(table: pa.Table) -> tuple:
    """Bigrams of frequent words; rare words; bigrams ending in them; bigrams beginning with them: keys and counts of each."""
    pairs = _sums(*_unpacked(table, _SEEN, np.uint64, np.int64)[:2])
    words, before, after, _ = _unpacked(table, _SEEN_RARE, np.uint64, np.uint64, np.uint64)
    one = np.ones(len(words), np.int64)
    return pairs, _sums(words, one), _different(before, words), _different(words, after)


def _different(contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the different bigrams, their counts, contexts and words."""
    keys, first, n = np.unique(_pair(contexts, words), return_index=True, return_counts=True)
    return keys, n, contexts[first], words[first]


def discounts(of_count: dict[int, int]) -> list[float]:
    """Good-Turing discount factors of the counts 1 to DISCOUNTED.

    Where too few bigrams have a count for a sound estimate, half an occurrence is taken off.
    """
    n = [of_count.get(r, 0) for r in range(DISCOUNTED + 2)]
    beyond = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    out = []
    for r in range(1, DISCOUNTED + 1):
        good = ((r + 1) * n[r + 1] / n[r] / r - beyond) / (1 - beyond) if n[r] and beyond < 1 else 0.0
        out.append(good if 0 < good < 1 else (r - 0.5) / r)
    return out


def fit_katz(training: DataFrame, text_col: str = "text") -> KatzModel:
    """Count all training texts.  Null texts are empty ones and have an end only."""
    texts = training.select(F.col(text_col).alias("text"))
    spark = training.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            tokens, _ = _sequence(batch.column(0))
            keys, n = _sums(tokens, np.ones(len(tokens), np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

    words = cut_lineage(texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    n_tokens, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = words.orderBy((F.col("key") == int(END)).desc(), F.desc("n"), "key").limit(FREQUENT).toArrow()
    frequent = top.column("key").to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    model = KatzModel(n_tokens, n_words, frequent[order], top.column("n").to_numpy()[order])
    shared = spark.sparkContext.broadcast(model)
    often = 1 + n_tokens // HOT  # no more than HOT bigrams can be seen so often

    def add_up(table: pa.Table) -> pa.Table:
        """Sums of contexts (kind 0), numbers of bigrams by count (1) and counts of the hot bigrams (2)."""
        (keys, n), rare, (_, n_in, before, word), (_, n_out, _, after) = _counted(table)
        contexts = np.concatenate([keys >> _SHIFT, before])
        of_word = np.concatenate([shared.value.counts[keys & np.uint64(CLASSES - 1)], _value(*rare, word)])
        ns = np.concatenate([n, n_in])
        sums = _sums(contexts, ns, *((ns == r).astype(np.int64) for r in range(1, DISCOUNTED + 1)), of_word + 1)
        by_count = np.unique(np.concatenate([ns, n_out[after < _SIGN]]), return_counts=True)
        hot = n >= often
        out = []
        for kind, (key, *values) in enumerate((sums, by_count, (keys[hot], n[hot]))):
            values += [np.zeros(len(key), np.int64)] * (len(_OF_CONTEXT) - len(values))
            out.append(pa.table([np.full(len(key), kind, np.int32), key.view(np.int64), *values], names=["kind", "key", *_OF_CONTEXT]))
        return pa.concat_tables(out)

    found = cut_lineage(_dealt_training(texts, shared, 1 + (n_tokens >> 21)).groupBy("part").applyInArrow(
        add_up, "kind int, key long, " + ", ".join(f"{c} long" for c in _OF_CONTEXT)).groupBy("kind", "key").agg(*(F.sum(c).alias(c) for c in _OF_CONTEXT)))
    few = {r["key"]: r["total"] for r in found.where((F.col("kind") == 1) & (F.col("key") <= DISCOUNTED + 1)).collect()}
    factors = np.array([1.0, *discounts(few), 1.0])
    held = found.where("kind = 0 and key >= 0").toArrow()
    key, total, *n, followers = (held.column(c).to_numpy() for c in ["key", *_OF_CONTEXT])
    totals, backoff = np.ones(RARE + 1), np.zeros(RARE + 1)
    totals[key] = total
    freed = sum((1 - factors[r]) * r * x for r, x in enumerate(n, 1)) / total
    backoff[key] = _backoff(freed, followers / (n_tokens + n_words + 1))
    hot = found.where("kind = 2").select("key", "total").toArrow().sort_by("key")
    model = replace(model, totals=totals, backoff=backoff, factors=factors, hot=hot.column("key").to_numpy())
    return replace(model, hot_gains=model.gains(model.hot.view(np.uint64), hot.column("total").to_numpy()), texts=texts,
                   followers=found.where("kind = 0 and key < 0").select("key", "followers"))


def _backoff(freed: np.ndarray, followers: np.ndarray) -> np.ndarray:
    """Log10 weight of contexts, from the share that discounts free and the word probabilities of all words seen after them."""
    return np.log10(np.maximum(freed / np.maximum(1 - followers, 1e-12), 1e-12))


def score_texts(docs: DataFrame, model: KatzModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of each whole text under the model and under word probabilities alone.

    One row for each input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.
    A null text is empty and has one token, its end.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.without_tables())
    size = docs.agg(F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))).first()[0]
    parts = 1 + (size >> 24) + (model.tokens >> 22)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums over what the model's arrays hold, and all that they leave open.  Rows of a batch are numbered in turn."""
        known, dealer = shared.value, _Dealer(shared.value, parts)
        for batch in _slices(batches):
            if not len(batch):
                continue
            words, contexts, rows = _coded(batch.column(2), known.frequent)
            first, of = batch.column(0)[0].as_py(), np.repeat(np.arange(len(batch)), np.diff(rows))
            frequent, both = words < _SIGN, np.flatnonzero((words | contexts) < _SIGN)
            keys = _pair(contexts[both], words[both])
            at, hot = _find(known.hot.view(np.uint64), keys)
            base = np.full(len(words), -math.log10(known.tokens + known.words + 1))
            base[frequent] += np.log10(known.counts[words[frequent]] + 1)
            more = known.backoff[np.minimum(contexts, RARE)]
            more[both[hot]] += known.hot_gains[at[hot]]
            ids = batch.column(1)
            own = [ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False).astype(np.int64), np.diff(rows),
                   *(np.add.reduceat(x, rows[:-1]) for x in (frequent.astype(np.int64), base, more))]
            order = np.argsort(keys[~hot], kind="stable")
            keys, of_keys = keys[~hot][order], of[both[~hot]][order]
            rare = np.flatnonzero(~frequent)
            rare = rare[np.argsort(words[rare], kind="stable")]
            yield _record_batch([*_packed(_TEXTS, np.full(len(batch), first % parts), first, *own),
                                 *_packed(_SOUGHT, dealer.of_pairs(keys), first, keys, of_keys),
                                 *_packed(_SOUGHT_RARE, dealer.of_words(words[rare]), first, words[rare], contexts[rare],
                                          words[(rare + 1) % len(words)], of[rare])])

    def deal_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = _Dealer(shared.value, parts)
        for batch in batches:
            keys, n = _sums(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy())
            yield _record_batch([*_packed(_FOLLOWERS, dealer.of_words(keys), 0, keys, n)])

    def score(table: pa.Table) -> pa.Table:
        known = shared.value
        pairs, rare, (in_keys, n_in, *_), (out_keys, n_out, context, after) = _counted(table)

        # Backoff of the rare words as contexts.
        of_after = np.zeros(len(after), np.int64)
        of_after[after < _SIGN] = known.counts[after[after < _SIGN]] + 1
        own, freed, followers = _sums(context, n_out - known.kept(n_out), of_after)
        followers = followers + _value(*_sums(*_unpacked(table, _FOLLOWERS, np.uint64, np.int64)[:2]), own)
        backoff = _backoff(freed / _value(*rare, own), followers / (known.tokens + known.words + 1))

        keys, of_pairs, first_of_pairs = _unpacked(table, _SOUGHT, np.uint64, np.int64)
        n = _value(*pairs, keys)
        seen = n > 0
        of_pairs, of_pairs_gain = (first_of_pairs + of_pairs)[seen], known.gains(keys[seen], n[seen])

        words, before, after, of, first = _unpacked(table, _SOUGHT_RARE, np.uint64, np.uint64, np.uint64, np.int64)
        count = _value(*rare, words)
        gain = _value(own, backoff, words)
        n = _value(out_keys, n_out, _pair(words, after))
        seen = n > 0
        gain[seen] = np.log10(known.kept(n[seen]) / count[seen])
        seen &= after < _SIGN  # the part of a rare word takes off that word's probability itself
        gain[seen] -= known.word_logs(known.counts[after[seen]])
        seen = (n := _value(in_keys, n_in, _pair(before, words))) > 0
        gain[seen] -= known.word_logs(count[seen])
        seen &= before < _SIGN  # the part of a rare context adds the rest
        gain[seen] += np.log10(known.kept(n[seen]) / known.totals[before[seen]]) - known.backoff[before[seen]]

        # Each slice of texts gets back one packed row of sums.
        none = np.zeros(len(of_pairs))
        rows, *sums = _sums(np.concatenate([of_pairs, first + of]), np.concatenate([none.astype(np.int64), (count > 0).astype(np.int64)]),
                            np.concatenate([none, np.log10(count + 1)]), np.concatenate([of_pairs_gain, gain]))
        slices = np.unique(np.concatenate([first_of_pairs, first]))
        begin = slices[np.searchsorted(slices, rows, "right") - 1] if len(rows) else rows
        own = table.filter(pc.equal(table["kind"], _TEXTS))
        return pa.concat_tables([pa.table([own["first"], *own.columns[1:]], names=own.column_names),
                                 pa.Table.from_batches([_record_batch([*_packed(_ADDED, begin, 0, rows - begin, *sums)])])])

    def add_up(table: pa.Table) -> pa.Table:
        doc_id, valid, n_tokens, n_known, base, more, _ = _unpacked(table, _TEXTS, *4 * [np.int64], float, float)
        of, *added, _ = _unpacked(table, _ADDED, np.int64, np.int64, float, float)
        n_known_too, base_too, more_too = (np.bincount(of, x, len(doc_id)) for x in added)
        base = base + base_too
        return pa.table([pa.array(doc_id, mask=valid == 0), n_tokens, n_known + n_known_too.astype(np.int64), base, base + more + more_too],
                        names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    dealt = texts.mapInArrow(seek, _PACKED).union(_dealt_training(model.texts, shared, parts)).union(
        model.followers.mapInArrow(deal_followers, _PACKED))
    return dealt.groupBy("part").applyInArrow(score, _PACKED).groupBy("part").applyInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark, tables_dir: str) -> DataFrame:
    """Score every document with a model learned from six sevenths of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = fit_katz(docs.where(~held_out))
    return score_texts(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                           F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
