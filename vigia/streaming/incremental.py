"""Incremental aggregation over arriving files with exactly-once results.

Each micro-batch is reduced to mergeable partial aggregates and written to
a partials table under its batch id, replacing that batch's partition.  If
a run stops after writing a batch but before the stream records it as done,
the restarted stream replays the same batch id and overwrites the same
partition, so nothing is counted twice.  The current result is the merge of
all partials, which is small (one row per key per batch).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def run_to_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame],
                    partials_path: str, checkpoint_path: str) -> None:
    """Process every file available now, batch by batch, into partials."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (partial(batch).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(partials_path))

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame],
                  partials_path: str) -> DataFrame:
    """All partial rows written so far (batch id dropped); empty, with the
    partials' schema, before the first non-empty batch."""
    spark = stream.sparkSession
    schema = partial(stream).schema
    try:
        return spark.read.schema(schema).parquet(partials_path).select(*schema.fieldNames())
    except AnalysisException:
        return spark.createDataFrame([], schema)
