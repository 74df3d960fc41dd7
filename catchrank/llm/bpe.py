"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word, byte-pair encoding has exactly one last token.  It
is the one vocabulary entry that ends there and stands next to the last token of
the shorter prefix without either of them being merged across their border.
An automaton finds all entries that end at each position, a pair test
checks the border, and following the last tokens back gives the ids.

Reads tokenizer files of the ``tokenizers`` library with a byte-level alphabet and
word ends.  That library normalises the text; it doesn't encode it.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Pieces of text, of less than 100 letters each, that a task remembers before it starts anew: about 60 MB.
MEMORY = 250_000


#: Control characters that Python takes for white space and the tokenizer doesn't.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: printable ones for themselves, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b if b in printable else next(others)) for b in range(256)}


class WordEncoder:
    """Encodes whole texts; ids and tokens equal those of byte-pair merging by rank."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            text = f.read()
        config = json.loads(text)
        model, self.end = config["model"], config["model"]["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = {i: t for t, i in self.ids.items()} | {t["id"]: t["content"] for t in config["added_tokens"]}
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.parts = {a + b: (a, b) for a, b in self.ranks}
        self.born = {a + b: rank for (a, b), rank in self.ranks.items()}
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.normalise = Tokenizer.from_str(text).normalizer.normalize_str
        self.words = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.translation = _byte_letters()
        # A word ends with a line feed, which stands for the word-end mark.
        self.endings = ahocorasick.Automaton()
        for token in self.ids:
            letters = token.removesuffix(self.end) + "\n" if token.endswith(self.end) else token
            self.endings.add_word(letters, (token, len(letters)))
        self.endings.make_automaton()
        self.borders: dict[tuple[str, str], bool] = {}
        self.memory: dict[str, bytes] = {}

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging by rank leaves the border between two tokens.

        Goes back in time over the pieces that touched at the border.  They would
        have merged if their own rank came before the merge that took one of them elsewhere.
        """
        pair = left, right
        if pair in self.borders:
            return self.borders[pair]
        if len(self.borders) >= MEMORY:
            self.borders.clear()
        self.borders[pair] = apart = self._compare(left, right)
        return apart

    def _compare(self, left: str, right: str) -> bool:
        left_until = right_until = len(self.ranks)
        while True:
            rank = self.ranks.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            left_born, right_born = self.born.get(left, -1), self.born.get(right, -1)
            if left_born == right_born == -1:
                return True
            if left_born > right_born:
                left_until, left = left_born, self.parts[left][1]
            else:
                right_until, right = right_born, self.parts[right][0]

    def encode_word(self, word: str) -> list[str]:
        """The tokens of one word."""
        letters = word.encode().decode("latin-1").translate(self.translation) + "\n"
        last: list[tuple[str, int] | None] = [None] * (len(letters) + 1)
        for at, (token, length) in self.endings.iter(letters):  # at each position the longest first
            if last[at + 1] is None:
                start = at + 1 - length
                if not start or last[start] and self._stay_apart(last[start][0], token):
                    last[at + 1] = token, start
        out, at = [], len(letters)
        while at:
            token, at = last[at]
            out.append(token)
        return out[::-1]

    def _remember(self, piece: str) -> bytes:
        words = self.words.findall(piece)
        if words == [piece]:
            packed = array("I", [self.ids[token] for token in self.encode_word(piece)]).tobytes()
        else:
            packed = b"".join([self._remember(w) if (ids := self.memory.get(w)) is None else ids for w in words])
        if len(piece) < 100:
            if len(self.memory) >= MEMORY:
                self.memory.clear()
            self.memory[piece] = packed
        return packed

    def _lower(self, text: str) -> str:
        """The file's normal form but for white space.  Python lowers a final sigma in another way."""
        return self.normalise(text) if "\u03a3" in text else unicodedata.normalize("NFC", text).lower()

    def encode(self, text: str) -> bytes:
        """Ids as packed little-endian 32-bit numbers.

        Words never reach over white space, so text is looked up by the pieces between it.
        """
        known, out = self.memory.get, []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            part = self._lower(part)
            pieces = [part] if _SEPARATORS.search(part) else part.split()
            out += [self._remember(p) if (ids := known(p)) is None else ids for p in pieces]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Tokens joined by blanks, as the library does for files without a decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def _encoder(name: str) -> WordEncoder:
    return WordEncoder(SparkFiles.get(name))


def _shipped(spark, path: str) -> str:
    """Send the tokenizer file to all executors; its name there."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (packed little-endian 32-bit numbers) and ``decoded`` for each input row.

    ``tokenizer`` is the path of a tokenizer file on the driver.  Null and
    blank texts have no ids and decode to the empty string.  Special tokens written in a text
    get their own ids.  Whole texts are encoded; other columns are ignored.
    """
    name = _shipped(docs.sparkSession, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                ids = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())],
                    ["doc_id", "ids", "decoded"])
        # Spark keeps its Python workers for later stages, so nothing stays behind in them.
        del encoder
        _encoder.cache_clear()
        pa.default_memory_pool().release_unused()

    return (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(run, "doc_id long, ids binary, decoded string"))


def token_digests(spark, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of the text decoded from them."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
