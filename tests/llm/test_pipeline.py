"""Stages of the corpus pipeline on rows with missing and repeated ids."""

import random

import corpus_pipeline
from ledgerlens.llm.quality_rules import COMMON_WORDS
from ledgerlens.session import stored


def test_each_row_is_decided_by_itself(spark, out_dir):
    rng = random.Random(6)
    common = COMMON_WORDS["en"].split()
    text = lambda: " ".join(rng.choice(common) if rng.random() < 0.5 else "".join(rng.choice("aeiourstln") for _ in range(6)) for _ in range(150))
    item, twice, shared = text(), text(), text()
    rows = [(k, text()) for k in range(20)]
    rows += [(30, twice), (30, twice), (None, shared), (31, shared), (32, "too short"), (32, text()), (None, "too short"), (None, text()),
             (None, item), (33, item), (33, text())]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t in rows], "doc_id long, text string, lang string, source string")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, out_dir), name)
    order = lambda pairs: sorted(pairs, key=str)
    assert order((r.doc_id, r.text) for r in docs.collect()) == order([*rows[:21], rows[23], rows[25], rows[27], rows[30]])


def test_empty_tables_and_clashing_columns(spark, out_dir):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{out_dir}/benchmark.parquet")
    columns = "doc_id long, text string, lang string, source string, score string, ambiguous int, row_key string"
    for rows in ([], [(1, "A small clean text, with a few more words than ten in it.", "en", "s", "high", 7, "k")]):
        docs = spark.createDataFrame(rows, columns)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            docs = stored(stage(spark, docs, out_dir), name)
        assert [tuple(r)[:7] for r in docs.collect()] == rows
        assert corpus_pipeline.encode_documents(spark, docs, out_dir).count() == len(rows)
