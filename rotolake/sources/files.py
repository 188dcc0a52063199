"""Scans of landed files: CSV exports, keeper JSON snapshots, source-partitioned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolake.sources.documents import keeper_records, parse_keeper_files

NULL_TOKEN = "#N/A"


def read_csv_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headed CSV files (UTF-8, optional byte-order mark, CRLF) under a declared schema.

    ``#N/A`` and empty cells are null; IDs declared as text stay text.
    """
    # The declared schema names the columns, so the header line (and any
    # byte-order mark in front of it) is skipped rather than parsed.
    return (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("nullValue", NULL_TOKEN).option("mode", "PERMISSIVE").csv(path))


def read_keeper_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Keeper JSON files named ``<season>_keepers(l<league>).json`` as keeper rows.

    Each file is read whole (one document per file); the season and league
    come from the file name.
    """
    files = spark.read.option("wholetext", True).text(path).select(
        F.col("_metadata.file_name").alias("path"), F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"))
    return keeper_records(parse_keeper_files(files))


def read_sources(spark: SparkSession, table_dir: str, wanted: DataFrame) -> DataFrame:
    """The sources that ``wanted`` asks for, of a table with a folder per source.

    The columns of ``wanted`` are partition columns of the table.  What it holds is
    known only when the query runs; Spark then reads no other folders.
    """
    # One row for each folder of the table at most matters, so the names fit every task.
    return spark.read.parquet(table_dir).join(F.broadcast(wanted.distinct()), wanted.columns, "left_semi")
