"""Word BPE against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from bookdepth.llm import word_pieces

TEXTS = [
    None, "", "   \n\t", "a", "It's  the DOG'S, isn't it?", "ΣΑΣ İstanbul Straße é é ﬁ", "日本語のテキスト 한국어 😀😀👩‍👩‍👧",
    "<|startoftext|>A<|endoftext|> <|END|> <|endoftext|", "1234 ½ Ⅷ x²", "a" * 3000, "ab" * 700 + "!" * 500, "\x00\x01\x7f\x85\xa0 x",
    "</w> the</w> \\n </", "they'll we've I'd I'M o'sRE",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.MODEL))


def made_up_texts() -> list[str | None]:
    rnd = random.Random(4)
    parts = ["th", "in", "er", "an", "ss", "aa", "é", "ß", "'", "s", "!", "!!", "?", "0", " ", " ", "-", "T"]
    return TEXTS + ["".join(rnd.choices(parts, k=rnd.randint(1, 300))) for _ in range(400)]


def test_ids_and_decoded_texts_equal_the_librarys(spark, library):
    texts = made_up_texts()
    rows = [(i, t, 7, "x") for i, t in enumerate(texts)] + [(3, "a", 1, "y"), (None, "null id", 1, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, decoded string")
    found = word_pieces.encode_documents(docs, word_pieces.model_file()).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (by_id[i].ids, by_id[i].n_tokens) == (ids, len(ids)), text
        assert by_id[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert word_pieces.encode_documents(docs.limit(0), word_pieces.model_file()).count() == 0


def test_digests(spark, library, tmp_path):
    spark.createDataFrame(enumerate(TEXTS), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for row in word_pieces.word_piece_ids(spark, str(tmp_path)).collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids_sha256 == digest(" ".join(map(str, ids)))
        assert row.decoded_sha256 == digest(library.decode(ids, skip_special_tokens=False))


def test_full_caches_change_nothing(library, monkeypatch):
    monkeypatch.setattr(word_pieces, "CACHED", 40)
    words = word_pieces.WordModel(word_pieces.model_file())
    for text in filter(None, made_up_texts()):
        assert words.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(words) <= 40 and len(words.apart) <= 40
