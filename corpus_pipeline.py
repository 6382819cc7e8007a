"""Corpus preparation: from raw documents to token ids, in five stages.

Each stage works on all documents its predecessor kept and returns them with
the same columns; the last one returns token ids.  The first stage gives each
row a key of its own, by which the others decide, as ids may be missing or
repeated.  ``run`` writes every
stage's result to the shared checkpoint folder and reads it again, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.bpe import encode_texts
from ledgerlens.llm.decontamination import benchmark_passages
from ledgerlens.llm.jaccard_join import jaccard_components
from ledgerlens.llm.language_id import UNKNOWN, identify_language, train_languages
from ledgerlens.llm.quality_rules import judge_quality
from ledgerlens.llm.queries import WORD_BPE, tokenizer_file
from ledgerlens.session import stored

KEY = "_row_key"


def _by_key(docs: DataFrame) -> DataFrame:
    """The documents with their row keys as ids."""
    return docs.withColumn("doc_id", F.col(KEY))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose key is not among the ids of the rejected rows, with the columns of ``docs``."""
    return docs.join(rejected.selectExpr(f"doc_id AS {KEY}").distinct(), KEY, "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without an identifiable language (no text, or no letters), and give the others their keys."""
    model = train_languages(docs)
    # Columns of the documents named like the prediction's own step aside.
    names = {c: f"_own_{c}" for c in ("lang_pred", "score", "ambiguous") if c in docs.columns}
    known = identify_language(docs.withColumnsRenamed(names), model).where(f"lang_pred <> '{UNKNOWN}'")
    return known.select(*[F.col(names.get(c, c)).alias(c) for c in docs.columns], F.monotonically_increasing_id().alias(KEY))


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, judge_quality(_by_key(docs)).where("NOT kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates; one without id only if none has one."""
    groups = jaccard_components(_by_key(docs)).selectExpr(f"doc_id AS {KEY}", "component_id")
    first = (docs.select("doc_id", KEY).join(groups, KEY).groupBy("component_id")
             .agg(F.expr(f"min(struct(doc_id IS NULL AS missing, doc_id, {KEY}))").alias("first")))
    return docs.join(first.select(f"first.{KEY}"), KEY, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, benchmark_passages(_by_key(docs), spark.read.parquet(f"{folder}/benchmark.parquet")))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document left."""
    return encode_texts(docs, tokenizer_file(WORD_BPE)).selectExpr("doc_id", "lang", "source", "CAST(size(ids) AS BIGINT) AS n_tokens", "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_texts),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
