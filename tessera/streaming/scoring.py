"""Scoring rows as they arrive, with a model that was fitted and saved before."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tessera.streaming.feeds import read_stream, run_available


def score_stream(spark: SparkSession, source: str, schema, key: str, wanted: Column, score: Callable[[DataFrame], DataFrame],
                 out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Score each ``key`` of the ``wanted`` rows once, over all batches, and append the result to the table ``out``.

    Keys seen so far are kept in the stream's state. All files available now
    are read, then the job stops; a rerun with the same checkpoint goes on
    behind the last complete batch, and the table holds each batch once.
    """
    rows = score(read_stream(spark, schema, source, max_files).where(wanted).dropDuplicates([key]))
    run_available(rows.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                  .outputMode("append").trigger(availableNow=True).start())
    return spark.read.schema(rows.schema).parquet(out)
