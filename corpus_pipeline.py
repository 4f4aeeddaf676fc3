"""From raw documents to packed training sequences, in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that its
predecessor kept. Between stages the documents are written as Parquet to the
shared checkpoint folder and read again, so a stage can be rerun alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import line_dedup, minhash, packing, quality, queries, suffixes
from tessera.llm.common import saved
from tessera.sources.tables import read_table


def _with_text(docs: DataFrame, row: str, text: str) -> DataFrame:
    """The documents' columns from ``row``, with a new text and its length; documents left without text go."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")}
    return docs.where(F.length(text) > 0).select(*[new.get(c, F.col(f"{row}.`{c}`")).alias(c) for c in docs.schema[row].dataType.names])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the voting quality rules keep."""
    return quality.quality_posterior(docs).where("kept").select("row.*")


def remove_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of three lines that an earlier one has."""
    return _with_text(line_dedup.remove_repeated_lines(docs), "row", "kept_text")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    kept = minhash.near_copies(docs, percent=80).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def remove_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 bytes or more that an earlier one has."""
    left = suffixes.remove_repeated_passages(docs, whole_characters=True)
    return _with_text(left.withColumn("kept_text", F.col("kept").cast("string")), "row", "kept_text")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents' tokens in sequences of 2048."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), queries.SEQUENCE_TOKENS)


STAGES = [("quality rules", keep_good), ("line dedup", remove_lines), ("near dedup", keep_one_of_near_copies),
          ("passage dedup", remove_passages), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if k < len(STAGES) - 1:
            docs = saved(docs, f"stage{k}")
    return docs
