"""Downloaded files: a size-and-format check before they feed a job.

Files under 200 bytes or without the format's magic bytes are reported and
skipped.  The check is a ``binaryFile`` scan (one row per file, spread over
tasks); the job then reads only files that passed.  Damage that the magic
bytes cannot show stops the job, so that no rows go missing unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_BYTES = 200
# Leading and trailing magic bytes per file format.
MAGIC = {"parquet": (b"PAR1", b"PAR1")}


def file_report(spark: SparkSession, folder: str, file_format: str = "parquet",
                pattern: str = "*.parquet") -> DataFrame:
    """One row per file under ``folder``: path, length, readable, reason."""
    head, tail = MAGIC[file_format]
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(folder))
    content = F.col("content")
    starts = F.substring(content, 1, len(head)) == F.lit(bytearray(head))
    ends = F.substring(content, F.greatest(F.length(content) - len(tail) + 1, F.lit(1)),
                       len(tail)) == F.lit(bytearray(tail))
    reason = (F.when(F.col("length") < MIN_BYTES, f"under {MIN_BYTES} bytes")
              .when(~(starts & ends), f"not a {file_format} file"))
    return files.select("path", "length", reason.isNull().alias("readable"), reason.alias("reason"))


def read_checked(spark: SparkSession, schema: T.StructType, report: DataFrame) -> DataFrame:
    """Rows of the Parquet files that passed ``report``.

    Only their paths go to the reader, which keeps every file's path on the driver anyway.
    """
    passing = [row["path"] for row in report.where("readable").select("path").toLocalIterator()]
    if not passing:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*passing)
