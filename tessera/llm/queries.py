"""The corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import automaton, divergence, katz, line_dedup, minhash, packing, projections, quality, suffixes, tokenfiles, toxicity, url_filter
from tessera.session import scratch_path
from tessera.sources.tables import read_table

SEQUENCE_TOKENS = 2048
TOKEN_FILE_END = 2  # the id that ends each document in token files
HOST_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of three lines that an earlier one has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select("row.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict; combinations are learnt from labelled pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    labels = read_table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    labelled = pages.join(labels, F.col("page_id") == F.col("doc_id")).select("url", "bad")
    return url_filter.judge_urls(pages, labelled, HOST_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces packed into sequences of at most 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over each whole text and whether the voting rules keep the document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.quality_posterior(docs, keep=["doc_id"]).select(
        "row.doc_id", *[f"measures.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", "kept", "quality")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes that an earlier one has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffixes.remove_repeated_passages(docs).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return minhash.near_copies(read_table(spark, data_dir, "documents").select("doc_id", "text"), percent=85)


def automaton_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return automaton.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text's log10 probability by word counts and by the backoff model; a seventh of the documents is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return katz.score_texts(docs, ~held_out).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is toxic; a fifth of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    return toxicity.score_toxicity(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links and the group of every vector at a cosine of 0.95."""
    return projections.near_vectors(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"), cosine=0.95)


def token_file_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back where each lies and what its ids add up to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = scratch_path(spark, "token-files")
    width = tokenfiles.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), TOKEN_FILE_END, path)
    return tokenfiles.read_token_files(spark, path, width).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each uses more than its language."""
    return divergence.audit_sources(read_table(spark, data_dir, "documents").select("text", "lang", "source"))
