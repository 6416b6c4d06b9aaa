"""Document operators against plain Python, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash

from bookdepth.llm import language, mixing, phrases, pieces, repeats, simhash, tokens, toxicity
from bookdepth.llm.common import LAST_ID

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, size int, id int"


def frame(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, 1, "x", 2, 3) for i, t, s in rows], SCHEMA)


def texts(seed: int = 0) -> list[tuple]:
    """Random words with copied passages, exact copies, nulls, blanks and repeated ids."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abcdeé", k=rnd.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rnd.choices(words, k=60))
    rows = []
    for i in range(60):
        text = " ".join(rnd.choices(words, k=rnd.choice([0, 1, 2, 40, 120])))
        if i % 3 == 0:
            text = f"{text[: i * 3]}{passage[i % 7 :]} {text[i * 3 :]}"
        rows.append((i, text, f"s{i % 4}"))
    long = " ".join(rnd.choices(words, k=30_000))
    return [*rows, rows[3], rows[9], (100, rows[6][1], None), (101, rows[6][1], "s1"), (None, rows[6][1], "s1"), (102, None, "s2"), (103, "", None), (104, " \n\t", "s0"), (9, "another text", "s0"), (105, long, "s3"), (106, "a" * 500, "s3")]


def sorted_rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_near_duplicate_groups(spark):
    rows = texts()
    near = rows[3][1].replace(" ", "  ", 1).upper().replace("É", "é")
    rows += [(200, near, "s1")]
    prints = [simhash.fingerprint(t) for _, t, _ in rows]

    def by_definition(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    assert prints == [by_definition(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(a ^ b).count("1") <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = sorted(((r[0], f"{p:016x}", least[g]) for r, p, g in zip(rows, prints, group)), key=repr)
    assert sorted_rows(simhash.near_duplicate_groups(frame(spark, rows))) == want
    kept = simhash.first_of_each_group(frame(spark, rows))
    assert kept.columns == frame(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(least.values())


def test_texts_that_share_a_doc_id_are_all_kept(spark):
    copied, other = "one two three four five six", "seven eight nine ten eleven twelve"
    kept = simhash.first_of_each_group(frame(spark, [(1, copied, "s"), (2, copied, "s"), (2, other, "s"), (2, other, "s"), (3, other, "s"), (2, "a b c", "s")]))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, copied), (2, "a b c"), (2, other)]


def test_compared_tiles_connect_all_links():
    rnd = np.random.default_rng(1)
    base = rnd.integers(0, 2**63, 3, dtype=np.uint64)
    prints = np.unique(base[rnd.integers(0, 3, 200)] ^ (np.uint64(1) << rnd.integers(0, 63, 200).astype(np.uint64)))
    a, b = simhash.compare_tiles(prints, prints, 2)
    assert len(set(a.tolist())) == 3 and set(b.tolist()) == set(prints.tolist())


def test_repeated_passages(spark):
    rows = texts()
    raw = [(LAST_ID if i is None else i, (t or "").encode()) for i, t, _ in rows]
    first: dict[bytes, int] = {}
    for i, t in raw:
        for k in range(len(t) - 49):
            first[t[k : k + 50]] = min(i, first.get(t[k : k + 50], LAST_ID))
    want = []
    for i, t in raw:
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 49):
            if first[t[k : k + 50]] < i:
                gone[k : k + 50] = True
        spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(t) else 0
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want.append((None if i == LAST_ID else i, len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    docs = frame(spark, rows)
    assert sorted_rows(repeats.passage_summaries(docs)) == sorted(want, key=repr)
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert cut.where("doc_id = 101").first().text == "" and cut.where("doc_id = 102").first().text is None


def test_a_passage_of_many_documents_is_merged_in_parts(spark, monkeypatch):
    rnd = random.Random(3)
    passage = "".join(rnd.choices("abcdefgh ", k=90))
    rows = [(i, "".join(rnd.choices("ijklmnop ", k=60)) + passage[i % 5 :] + "".join(rnd.choices("ijklmnop ", k=60)), "s") for i in range(400)]
    found = lambda: sorted_rows(repeats.passage_summaries(frame(spark, rows)))
    whole, merge = found(), repeats.owned_strings
    monkeypatch.setattr(repeats, "PART", 16)

    def bounded(pieces, *rest):
        assert len(pieces) <= 16
        return merge(pieces, *rest)

    monkeypatch.setattr(repeats, "owned_strings", bounded)
    assert found() == whole and sum(r[2] for r in whole) >= 399 * 86
    lane = np.repeat([4, 9], [40, 10])
    assert np.bincount(repeats._parts(lane, np.ones(50, bool))).tolist() == [10, 14, 13, 13]


def test_merged_transforms_find_all_earlier_strings():
    rnd = np.random.default_rng(0)
    for _ in range(40):
        length = int(rnd.integers(2, 6))
        parts = [bytes(rnd.integers(97, 99, int(rnd.integers(1, 14))).astype(np.uint8)) for _ in range(int(rnd.integers(1, 25)))]
        owner = rnd.integers(0, 6, len(parts))
        first: dict[bytes, int] = defaultdict(lambda: 99)
        strings = [(i, k, p[k : k + length]) for i, p in enumerate(parts) for k in range(len(p) - length + 1)]
        for i, _, s in strings:
            first[s] = min(first[s], owner[i])
        found = repeats.earlier_strings(parts, owner, length, int(rnd.integers(8, 40)))
        assert sorted((i, k + j) for i, k, n in found for j in range(n)) == [(i, k) for i, k, s in strings if first[s] < owner[i]]


def test_repeated_phrases(spark):
    rows = texts(1)
    words = [(i, (t or "").encode().split()) for i, t, _ in rows]
    seen = Counter(tuple(w[k : k + 35]) for _, w in words for k in range(len(w) - 34))
    want, left = [], []
    for i, w in words:
        gone = [False] * len(w)
        for k in range(len(w) - 34):
            if seen[tuple(w[k : k + 35])] > 1:
                gone[k : k + 35] = [True] * 35
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        want.append((i, len(w), sum(gone), hashlib.sha256(kept).hexdigest()))
        left.append((i, kept.decode()))
    docs = frame(spark, rows)
    assert sorted_rows(phrases.phrase_summaries(docs)) == sorted(want, key=repr)
    cut = phrases.without_repeats(docs)
    assert cut.columns == docs.columns and cut.where("doc_id = 102").first().text is None
    assert sorted_rows(cut.selectExpr("doc_id", "coalesce(text, '')")) == sorted(left, key=repr)


def test_phrases_that_differ_in_order_only_are_kept(spark):
    """Texts made up so that sums over letters or words can't tell them apart."""
    start, end = ([f"{c}{i}" for i in range(20)] for c in "ab")
    swapped = [" ".join([first, *pair, *start, *end]) for first, pair in (("c", ["x", "y"]), ("d", ["y", "x"]))]
    word = "a"
    while len(word) < 4096:
        word += word.translate(str.maketrans("ab", "ba"))
    long = [" ".join([*end[:17], w, *start[:17]]) for w in (word, word.translate(str.maketrans("ab", "ba")))]
    docs = frame(spark, [(i, t, "s") for i, t in enumerate([*swapped, *long])])
    assert {r.doc_id: r.n_removed for r in phrases.phrase_summaries(docs).collect()} == {0: 40, 1: 40, 2: 0, 3: 0}


def test_places_of_a_common_phrase_do_not_meet_by_key(spark):
    phrase = " ".join(f"w{i}" for i in range(60))
    docs = frame(spark, [(i, f"a{i} b{i} {phrase} c{i}", "s") for i in range(500)]).coalesce(1)
    keyed = phrases.postings.keyed(docs)

    def most(packed, *values):
        """Places of the key that has most of them; those settled before have key 0 and are spread by text."""
        names = dict(zip(("place", "key", "number"), values))
        p = phrases.postings.unpack(iter(packed.toArrow().to_batches()), **names)
        return np.unique(p["key"][p["key"] > 0], return_counts=True)[1].max()

    assert most(phrases._probes(keyed, 8), np.uint32, np.uint32) <= 2
    every = keyed.selectExpr("*", "array(0L, 18L, 36L) spans")
    assert most(phrases._windows(every, 8), np.uint32, np.uint64, np.uint32) <= 2
    assert {r.n_removed for r in phrases.phrase_summaries(docs.repartition(7)).collect()} == {60}


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 7 % 23), f"s{i % 5}" if i % 5 else None) for i in range(3000)] + texts()
    docs = frame(spark, rows)
    drawn = mixing.with_draws(docs).selectExpr("doc.source s", "size", "source_size", "target", "size(draws) times", "draws").collect()
    assert len(drawn) == len(rows) and max(r.times for r in drawn) <= 3
    sizes = Counter()
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    order = sorted((s for s in sizes if s is not None), key=str.encode) + [None]
    target, free = dict.fromkeys(order, 0.0), set(order)
    while free:  # share by weight, cap at three times the size, share the excess again
        left = sum(sizes.values()) - sum(v for s, v in target.items() if s not in free)
        weight = {s: order.index(s) % 3 + 1 for s in free}
        share = {s: left * w / sum(weight.values()) for s, w in weight.items()}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in over} if over else share
        free = free - over if over else set()
    taken = Counter()
    for r in drawn:
        assert r.source_size == sizes[r.s] and r.target == pytest.approx(target[r.s])
        taken[r.s] += r.times * r.size
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in order)
    shards = Counter(d.shard for r in drawn for d in r.draws)
    assert len(shards) == 16
    assert sorted_rows(mixing.mixture(docs).select("doc_id", "text")) == sorted_rows(mixing.mixture(docs.repartition(5)).select("doc_id", "text"))
    assert mixing.mixture(docs.limit(0)).count() == 0
    joined = mixing.with_draws(docs, keep="doc_id", broadcast_blocks=0)
    assert sorted_rows(joined) == sorted_rows(mixing.with_draws(docs, keep="doc_id"))


def test_tokens_match_the_library(spark):
    data = tokens.model_file()
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    rnd = random.Random(4)
    odd = ["".join(rnd.choices("abcdethoni      \n\t.é梦<s>▁0", k=rnd.randint(0, 80))) for _ in range(300)]
    rows = texts() + [(1000 + i, t, "s") for i, t in enumerate(odd + [" " * 300 + "x", "the" * 40_000])]
    docs = frame(spark, rows)
    want = sorted(((i, library.encode(t or "")) for i, t, _ in rows), key=repr)
    encoded = tokens.encode_documents(docs, data)
    assert sorted(((r.doc_id, r.ids) for r in encoded.collect()), key=repr) == want
    assert all(r.restored or "▁" in dict((i, t) for i, t, _ in rows)[r.doc_id] for r in encoded.collect())
    counts = sorted(((r.doc_id, r.n_tokens) for r in tokens.count_tokens(docs, data).collect()), key=repr)
    assert counts == sorted(((i, len(ids)) for i, ids in want), key=repr)


def test_chunks_compose_in_any_grouping():
    counter = pieces.Counter(pieces.PieceModel(tokens.model_file()))
    rnd = random.Random(5)
    for _ in range(300):
        text = pieces.marked("".join(rnd.choices("abthe   \n", k=rnd.randint(1, 60))))
        maps = [tokens.chunk_map(counter, text[i : i + 4]) for i in range(0, len(text), 4)]
        while len(maps) > 1:
            i = rnd.randrange(len(maps) - 1)
            maps[i : i + 2] = [tokens.compose(counter, *maps[i : i + 2])]
        assert tokens.total(counter, maps[0]) == counter.count(pieces.UNITS.findall(text))


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_language_of_held_out_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = language.document_languages(spark, tables).join(docs, "doc_id").where("held_out and lang is not null")
    right = found.selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.98
    model = language.LanguageModel(["en"], np.zeros((language.BUCKETS, 1), np.float32), np.zeros(1))
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(frame(spark, [(1, None, "s"), (2, "12 !", "s"), (3, "a", "s"), (4, "", "s")]), model).collect()}
    assert odd == {1: ("und", 0.0), 2: ("und", 0.0), 3: ("en", 1.0), 4: ("und", 0.0)}


def test_toxicity_of_held_out_documents(spark, tables):
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = toxicity.document_toxicity(spark, tables).join(labels, "doc_id").where("held_out")
    rates = {r.toxic: r.rate for r in found.groupBy("toxic").agg({"predicted": "avg"}).toDF("toxic", "rate").collect()}
    assert rates[1] > 0.9 and rates[0] < 0.06
    docs = frame(spark, texts())
    none = labels.limit(0)
    assert toxicity.without_toxic(docs, none).count() == docs.count()


def test_texts_to_learn_from_stay_in_the_tasks(spark, monkeypatch):
    driver, split = os.getpid(), toxicity.windows

    def in_a_task(text):
        assert os.getpid() != driver
        return split(text)

    monkeypatch.setattr(toxicity, "windows", in_a_task)
    docs = frame(spark, [(i, "good words " + "bad thing" * (i % 2), "s") for i in range(60)])
    model = toxicity.train(docs, docs.selectExpr("doc_id", "doc_id % 2 toxic"))
    assert toxicity.spread(["thing"])[4:-4] in model.toxic and toxicity.spread(["good"])[4:-4] in model.ordinary
