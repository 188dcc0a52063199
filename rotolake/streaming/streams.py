"""Streaming versions of the forecast, auction and keeper ingests.

* ``forecast_stream``: forecast pulls arrive out of order; each batch is merged
  into the current-forecast table, where the pull with the latest
  ``pulled_at`` stays (a late older pull never replaces it).
* ``auction_stream``: purchases arrive with repeats and late salary
  corrections and are merged into the roster table in the same way, rewriting
  only the (season, bucket) folders a batch touches; ``max_files_per_trigger``
  bounds each batch.  The tables hold all that a merge needs, so these two
  streams keep no state of their own.
* ``keeper_stream``: landed keeper documents are de-duplicated by path (a
  path seen twice is processed once, also across restarts), valid documents
  are flattened into the keeper table by season and invalid ones quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rotolake.functions.expressions import collapse_outfield, trimmed
from rotolake.plans.forecasts import FORECAST_KEYS
from rotolake.sources import sinks
from rotolake.sources.documents import keeper_quarantine, keeper_records, parse_keeper_files
from rotolake.sources.tables import declared_schema


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` as they land, under its declared schema.

    Files land either in a folder ``<tables_dir>/<name>/`` or
    ``<tables_dir>/<name>.parquet/``, or directly in ``tables_dir`` as ``<name>*.parquet``.
    """
    reader = spark.readStream.schema(declared_schema(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for folder in (f"{tables_dir.rstrip('/')}/{name}", f"{tables_dir.rstrip('/')}/{name}.parquet"):
        if sinks.is_folder(spark, folder):
            return reader.parquet(folder)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(tables_dir)


def _start(updates: DataFrame, checkpoint: str, sink, available_now: bool,
           output_mode: str = "update", state_partitions: int | None = None) -> StreamingQuery:
    """Start the query; ``state_partitions`` sets how many state partitions a new
    checkpoint gets (Structured Streaming keeps that number for the
    checkpoint's lifetime, taken from the shuffle-partition setting at the
    first start)."""
    writer = updates.writeStream.outputMode(output_mode) \
        .option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    if state_partitions is None:
        return writer.start()
    spark = updates.sparkSession
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def forecast_stream(spark: SparkSession, pulls: DataFrame, table_dir: str, checkpoint: str,
                    columns: Sequence[str] = ("player_name", "PA", "R", "HR", "RBI", "SB",
                                              "OBP"),
                    available_now: bool = True) -> StreamingQuery:
    """Maintain the current forecast per (source, player) from streamed pulls."""
    picked = pulls.select(*FORECAST_KEYS, "pulled_at", *columns)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        sinks.merge_into_partitions(spark, table_dir, batch, FORECAST_KEYS, ["pulled_at"],
                                    partition_by=["projection_source"])

    return _start(picked, checkpoint, upsert, available_now)


AUCTION_KEYS = ["league_id", "season", "cbs_id"]


def auction_stream(spark: SparkSession, purchases: DataFrame, table_dir: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Merge streamed purchases into the roster table: repeats once, corrections applied."""
    cleaned = purchases.select(
        "league_id", "season", "cbs_id", "recorded_at",
        F.initcap(trimmed("draft_type")).alias("draft_type"),
        trimmed("cbs_team_name").alias("cbs_team_name"),
        collapse_outfield("primary_position").alias("primary_position"),
        "cbs_player_name", "salary", "contract_year")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("league_bucket", sinks.roster_bucket())
        sinks.merge_into_partitions(spark, table_dir, rows, [*AUCTION_KEYS, "league_bucket"],
                                    ["recorded_at"], partition_by=["season", "league_bucket"])

    return _start(cleaned, checkpoint, upsert, available_now)


def keeper_stream(spark: SparkSession, keeper_files: DataFrame, table_dir: str,
                  quarantine_dir: str, checkpoint: str,
                  available_now: bool = True,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Flatten keeper documents as they land; each path once; invalid ones quarantined."""
    unique = keeper_files.dropDuplicates(["path"])

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_keeper_files(batch).cache()
        try:
            rows = keeper_records(parsed).withColumn(
                "primary_position", collapse_outfield("primary_position"))
            # One folder per batch: a replayed batch overwrites its own output.
            rows.write.mode("overwrite").partitionBy("season") \
                .parquet(f"{table_dir}/batch={batch_id}")
            keeper_quarantine(parsed).write.mode("overwrite") \
                .parquet(f"{quarantine_dir}/batch={batch_id}")
        finally:
            parsed.unpersist()

    return _start(unique, checkpoint, land, available_now, output_mode="append",
                  state_partitions=state_partitions)


def read_keeper_stream_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keeper rows landed by ``keeper_stream`` (all batches)."""
    return spark.read.parquet(table_dir).drop("batch")
