"""Ready-made corpus queries over a folder of tables.

Each takes (spark, folder) and returns one row per document unless it says
otherwise.  Tokenizer files are looked up in the folder named by the
environment variable TOKENIZER_DIR, or in ``tokenizers``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.bpe import decode_ids, encode_texts
from ledgerlens.llm.chat_format import format_chats, read_chats, text_parts
from ledgerlens.llm.collocations import collocations
from ledgerlens.llm.decontamination import benchmark_passages
from ledgerlens.llm.jaccard_join import jaccard_components
from ledgerlens.llm.language_id import identify_language, train_languages
from ledgerlens.llm.ppm import score_texts
from ledgerlens.llm.quality_classifier import score_quality
from ledgerlens.llm.quality_rules import judge_quality
from ledgerlens.llm.simhash import simhash_components
from ledgerlens.llm.token_attribution import section_token_counts
from ledgerlens.llm.token_files import read_token_files, write_token_files
from ledgerlens.llm.whitening import whiten
from ledgerlens.session import scratch_path

WORD_BPE, BYTE_RANKS = "word_bpe_49k.json", "byte_bpe_50k.tiktoken"
END_ID = 2
GOOD_FROM = 0.3


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _fold(parts: int) -> str:
    """SQL for the fold of a document: a checksum of its id, which does not depend on the table's order."""
    return f"crc32(CAST(doc_id AS STRING)) % {parts}"


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each text, and whether it passes the base test and looks like its language."""
    return judge_quality(_documents(spark, folder))


def token_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of each text's token ids, and digest of the text decoded from them."""
    path = tokenizer_file(WORD_BPE, tokenizers)
    ids = encode_texts(_documents(spark, folder).select("doc_id", "text"), path).select("doc_id", "ids")
    return decode_ids(ids, path).selectExpr(
        "doc_id", "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ' '), 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each text is good; a fifth of the documents is held out of training."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{_fold(5)} <> 0")
    return score_quality(_documents(spark, folder), labels).selectExpr(
        "doc_id", f"{_fold(5)} = 0 AS held_out", "score", f"CAST(score >= {GOOD_FROM} AS INT) AS predicted")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each text; a quarter of the documents is held out of training."""
    docs = _documents(spark, folder)
    model = train_languages(docs.where(f"{_fold(4)} <> 2").select("text", "lang"))
    return identify_language(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id", f"{_fold(4)} = 2 AS held_out", "lang_pred", "score", "ambiguous")


def line_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every line of every document, one row per line; lines add up to the document."""
    return section_token_counts(_documents(spark, folder), tokenizer_file(BYTE_RANKS, tokenizers))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found inside documents, one row per document and item."""
    return benchmark_passages(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def token_file_index(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all texts as token files, read them back, and list each document's position, length and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(_documents(spark, folder), tokenizer_file(WORD_BPE, tokenizers), path, END_ID)
    return read_token_files(spark, path, with_ids=False).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document under shingle similarity of 0.8 or more, followed transitively."""
    return jaccard_components(_documents(spark, folder))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and digest their turns and the text under the loss mask."""
    chats = format_chats(text_parts(conversations))
    turns = r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    return read_chats(chats.selectExpr("struct(conv_id, length(formatted) AS size) AS conv_id", "formatted", "loss_spans")).selectExpr(
        "conv_id.conv_id AS conv_id", "CAST(size(turns) AS BIGINT) AS n_turns", f"sha2({turns}, 256) AS turns_sha256",
        "CAST(length(loss_text) AS BIGINT) AS loss_chars", "sha2(loss_text, 256) AS loss_sha256", "CAST(conv_id.size AS BIGINT) AS formatted_chars")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each text under a byte model and a word model; a tenth of the documents is held out."""
    docs = _documents(spark, folder)
    return score_texts(docs, docs.where(f"{_fold(10)} <> 0")).selectExpr(
        "doc_id", f"{_fold(10)} = 0 AS held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(_documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of each embedding, one row per component."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return whiten(vectors).selectExpr(
        "row.vec_id AS vec_id", "n", "TRY_CAST(deviation AS BIGINT) AS deviation", "identity_error",
        "posexplode(arrays_zip(whitened, explained)) AS (at, component)").selectExpr(
        "vec_id", "at + 1 AS component", "n", "deviation", "component.whitened AS whitened", "component.explained AS explained", "identity_error")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of each document whose fingerprints differ in at most three bits, followed transitively."""
    return simhash_components(_documents(spark, folder))
