"""Byte-pair encoding of words by dynamic programming over their prefixes.

For a vocabulary with word ends, lower case and white space dropped, stored as
the ``tokenizers`` library does. The token sequence of a prefix is the one of a
shorter prefix with one more token, and that last token is unique: it is the
only vocabulary entry that ends the prefix and stays apart from the last token
before it. So one pass over a word finds the last token of every prefix, and
following them back from the end gives the ids, without trying any merges.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookdepth.llm.common import once_per_worker, read_table

MODEL = "word_bpe_49k.json"
WORD_END, MARK = "</w>", "\n"
CACHED, LONGEST_CACHED = 300_000, 64
ENCODED = "doc_id long, ids array<int>, n_tokens long, decoded string"


def byte_letters() -> str:
    """The letter that stands for each byte in the vocabulary: itself if it is printable, else one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in shown else next(hidden)) for b in range(256))


class WordModel(dict):
    """Packed ids of a word, remembered for the words seen lately."""

    def __init__(self, data: bytes):
        spec = json.loads(data)
        vocabulary, pattern = spec["model"]["vocab"], spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of = {i: t for t, i in (vocabulary | special).items()}
        self.special = {t: np.array([i], np.int32).tobytes() for t, i in special.items()}
        self.between = regex.compile("(" + "|".join(map(regex.escape, special)) + ")")
        self.words, self.letters = regex.compile(pattern), byte_letters()
        self.turn, halves = {}, {}
        for turn, (left, right) in enumerate(spec["model"]["merges"]):
            pair = vocabulary[left], vocabulary[right]
            self.turn[pair] = turn
            halves.setdefault(vocabulary[left + right], (turn, *pair))
        if any(turn <= max(halves.get(p, (-1,))[0] for p in pair) for pair, turn in self.turn.items()):
            raise ValueError("a merge comes before one that it needs")
        #: What borders on the next (last) token while a token forms, each with the turn that ends it.
        self.right_edge = {i: self._edge(i, halves, 2) for i in vocabulary.values()}
        self.left_edge = {i: self._edge(i, halves, 1) for i in vocabulary.values()}
        self.apart: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            entry = token.removesuffix(WORD_END) + MARK if token.endswith(WORD_END) else token
            self.automaton.add_word(entry, (i, len(entry)))
        self.automaton.make_automaton()

    @staticmethod
    def _edge(token: int, halves: dict, side: int) -> list[tuple[int, int]]:
        edge, until = [], len(halves) + 1
        while True:
            edge.append((token, until))
            if token not in halves:
                return edge
            until, token = halves[token][0], halves[token][side]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens would both form, rather than parts at their border merging first.

        Of two equal merges the left one goes first.
        """
        if (known := self.apart.get((left, right))) is None:
            never = len(self.turn) + 1
            known = not any(
                (turn := self.turn.get((a, b), never)) < a_until and turn <= b_until and turn < never
                for a, a_until in self.right_edge[left] for b, b_until in self.left_edge[right]
            )
            forget_oldest(self.apart)
            self.apart[left, right] = known
        return known

    def last_tokens(self, word: str) -> list[tuple[int, int] | None]:
        """The last token, with its length, of each prefix of a word."""
        last: list[tuple[int, int] | None] = [None] * len(word)
        for end, entry in self.automaton.iter(word):
            if last[end] is None:
                before = end - entry[1]
                if before < 0 or (last[before] and self.stay_apart(last[before][0], entry[0])):
                    last[end] = entry
        return last

    def __missing__(self, word: str) -> bytes:
        letters = word if word.isascii() and word.isprintable() else word.encode("utf-8", "replace").decode("latin-1").translate(self.letters)
        last, ids = self.last_tokens(letters + MARK), []
        at = len(letters)
        while at >= 0:
            token, size = last[at]
            ids.append(token)
            at -= size
        packed = np.array(ids[::-1], np.int32).tobytes()
        if len(word) <= LONGEST_CACHED:
            forget_oldest(self)
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. Special tokens written out in it count as such."""
        found = []
        for part in self.between.split(text):
            if part in self.special:
                found.append(self.special[part])
            else:
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                found += map(self.__getitem__, self.words.findall(plain))
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of some ids, with a space between them, as the vocabulary has no decoder of its own."""
        return " ".join(map(self.text_of.__getitem__, ids.tolist()))


def forget_oldest(cache: dict) -> None:
    """Makes room in a full cache by dropping the quarter that entered first."""
    if len(cache) >= CACHED:
        for key in list(islice(cache, CACHED // 4)):
            del cache[key]


def model_file(folder: str | None = None) -> bytes:
    """The vocabulary, read here and sent to the executors; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Ids of every whole text, and the text that decoding them gives.

    Returns doc_id, ids, n_tokens and decoded, one row for each row given.
    Null, empty and blank texts have no ids. Other columns are unused.
    """
    name = f"words-{xxhash.xxh64_hexdigest(model)}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = once_per_worker(name, lambda: WordModel(model))
        for batch in batches:
            for i in range(0, len(batch), 256):
                part = batch.slice(i, 256)
                ids = [words.encode(t) for t in part.column("text").fill_null("").to_pylist()]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                columns = [part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(sizes), pa.array(map(words.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "decoded"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, ENCODED)


def word_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    encoded = encode_documents(read_table(spark, folder, "documents"), model_file())
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
