"""Request bodies and targets outside Parquet tables.

Order messages may arrive as one file per request under
``{root}/{tenant_key}/{msg_id}.{ext}``; ``read_message_files`` turns such a
folder into the message table (msg_id from the file name, tenant from the
folder, start time from the file's modification time).  Spark's
``binaryFile`` source skips zero-byte files, so an empty request body must
come through a payload table instead.

``append_jdbc`` appends a DataFrame to a database table in batches.  Each
partition commits on its own, so a repeated append after a failure can
write rows twice; run partitions in Parquet (``orderweave.sources.run_tables``)
are the replay-safe target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

FILE_PATTERN = r"([^/]+)/([^/]+?)(\.[^./]*)?$"
# the columns of Spark's binaryFile source
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modificationTime", TimestampType()),
        StructField("length", LongType()),
        StructField("content", BinaryType()),
    ]
)


def _as_messages(files: DataFrame) -> DataFrame:
    return files.select(
        F.regexp_extract("path", FILE_PATTERN, 2).alias("msg_id"),
        F.regexp_extract("path", FILE_PATTERN, 1).alias("tenant_key"),
        F.col("modificationTime").cast("timestamp_ntz").alias("occurred_at"),
        F.col("content").alias("payload"),
    )


def read_message_files(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """The message table of the request files under ``root`` (one folder per tenant)."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    return _as_messages(files)


def message_file_stream(spark: SparkSession, root: str, glob: str = "*", max_files_per_trigger: int | None = None):
    """A streaming message table of request files as they land under ``root``."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("pathGlobFilter", glob).option(
        "recursiveFileLookup", "true"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_messages(reader.load(root))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 500) -> None:
    """Append ``df`` to ``table`` over JDBC in batches of ``batch_size`` rows (not replay-safe)."""
    props = {**properties, "batchsize": str(batch_size)}
    df.write.jdbc(url, table, mode="append", properties=props)
