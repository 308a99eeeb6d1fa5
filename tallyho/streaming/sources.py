"""Stream readers: log lines from files or Kafka, and JSON post records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampType)

LOG_LINE_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("arrival_ts", TimestampType()),
    StructField("value", StringType()),
])

POST_SCHEMA = StructType([
    StructField("post_id", LongType()),
    StructField("created_at", TimestampType()),
    StructField("received_at", TimestampType()),
    StructField("author_id", LongType()),
    StructField("author_handle", StringType()),
    StructField("lang", StringType()),
    StructField("text", StringType()),
])

# JSON timestamps carry microseconds and an explicit offset, so records round-trip exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT_COLUMN = "_corrupt_record"


def read_log_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                   max_files_per_trigger: int | None = None,
                   glob: str | None = None) -> DataFrame:
    """Stream of ``seq, arrival_ts, value`` rows from files landing under ``path``."""
    reader = spark.readStream.schema(LOG_LINE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: str,
               starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Stream of Kafka messages as the connector gives them. Needs the Kafka connector on the
    classpath; credentials and security settings are passed as options."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def read_kafka_lines(spark: SparkSession, bootstrap_servers: str, topics: str,
                     starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Stream of log lines carried as Kafka message values (UTF-8), with the broker's
    timestamp as ``arrival_ts`` and the offset as ``seq``."""
    return kafka_records_to_lines(read_kafka(spark, bootstrap_servers, topics, starting_offsets, **options))


def kafka_records_to_lines(records: DataFrame) -> DataFrame:
    """Kafka records (``key, value`` binary, ``timestamp``, ``offset``) as log lines: the
    value decoded as UTF-8 text, the key dropped."""
    return records.select(F.col("offset").alias("seq"), F.col("timestamp").alias("arrival_ts"),
                          F.decode(F.col("value"), "UTF-8").alias("value"))


def read_post_json(spark: SparkSession, path: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of JSON post records with the fixed post schema. Records that do not fit keep
    their text in ``_corrupt_record`` (NULL for good records)."""
    schema = StructType(POST_SCHEMA.fields + [StructField(CORRUPT_COLUMN, StringType())])
    reader = (spark.readStream.schema(schema)
              .option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
              .option("timestampFormat", JSON_TIMESTAMP_FORMAT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def write_post_json(posts: DataFrame, path: str) -> None:
    """Write post rows as JSON lines in the format :func:`read_post_json` expects."""
    (posts.write.mode("append").option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .option("ignoreNullFields", "false").json(path))


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Development-only stream of newline-delimited lines from a TCP socket, with the
    receive time as ``arrival_ts``. The socket source is not replayable; production
    pipelines read landed files or Kafka instead."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .select(F.lit(None).cast("bigint").alias("seq"),
                    F.col("timestamp").alias("arrival_ts"), "value"))
