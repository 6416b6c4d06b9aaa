"""All stages of the corpus pipeline on a small table made up for the tests, nulls, blanks and repeated rows included."""

from __future__ import annotations

import random

import corpus_pipeline
from bookdepth.session import run_folder


def test_pipeline_keeps_texts_whatever_the_rows_hold(spark):
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 7))) for _ in range(400)]
    rows = [(i, " ".join(rnd.choices(words, k=60)), "en", f"s{i % 2}", 1) for i in range(40)]
    odd = [rows[3], (100, rows[5][1], None, None, None), (101, None, "en", "s0", None), (102, "", None, "s1", 0), (103, " \n", "en", None, 2)]
    labels = [(i, 1, int(i >= 30)) for i in range(40)]
    folder = run_folder(spark, "made-up-documents")
    spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = corpus_pipeline.run(spark, folder)
    kept = {r.doc_id for r in found.collect() if r.n_tokens}
    assert len(kept) > 20 and kept <= set(range(40)) and found.where("not restored").count() == 0
