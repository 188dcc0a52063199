"""Landing jobs: build the league's stored tables from landed inputs.

Each job writes under an output folder it is given and can be rerun:

* keeper table (partitioned by season), keeper quarantine and a once-per-path
  archive of the raw documents; later loads add the documents that are new;
* roster table (partitioned by season and league bucket), merged by league,
  season and player so late corrections replace earlier rows (only touched
  partitions are rewritten), plus a repair report;
* current forecasts upserted by source and player, one CSV folder per source
  and a snapshot named by its season range;
* valuations partitioned by source, with failed responses quarantined; of all
  loads' responses to one setting the latest counts;
* standings long (by season) and wide;
* projected standings tables per league, and the consensus rank tables;
* the resolved expert ranks as a sorted CSV export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rotolake.functions.expressions import trimmed
from rotolake.plans import boards, forecasts, history, quality, rosters, standings, valuation
from rotolake.session import checkpoint_root
from rotolake.sources import sinks
from rotolake.sources.documents import CATEGORY_COLUMNS, keeper_quarantine, parse_keeper_files
from rotolake.sources.sheets import parse_sheets
from rotolake.sources.tables import ddl_schema

SEASON = "season"


def land_keepers(spark: SparkSession, keeper_files: DataFrame, legacy: DataFrame,
                 out_dir: str) -> dict[str, str]:
    """Keeper table by season, quarantine of invalid documents, raw-document archive."""
    table, archive = f"{out_dir}/keepers", f"{out_dir}/keeper_archive"
    # The archive has every document of every load; the table always follows all of it.
    sinks.archive_once(spark, keeper_files.select("path", "landed_at", "content"), archive, key="path")
    files = keeper_files
    if sinks.is_complete(spark, archive):
        files = spark.read.schema("path string, landed_at timestamp_ntz, content string").json(archive)
    rosters.keeper_history(files, legacy).write.mode("overwrite").partitionBy(SEASON).parquet(table)
    keeper_quarantine(parse_keeper_files(files)).write.mode("overwrite").parquet(f"{out_dir}/keeper_quarantine")
    return {"keepers": table, "quarantine": f"{out_dir}/keeper_quarantine",
            "archive": f"{out_dir}/keeper_archive"}


def _typed(df: DataFrame, columns: list[str], ddl: str) -> DataFrame:
    """Columns in declared order and types (partition folders lose their types)."""
    types = {f.name: f.dataType for f in ddl_schema(ddl).fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


def read_keepers(spark: SparkSession, table: str) -> DataFrame:
    return _typed(spark.read.parquet(table), rosters.KEEPER_COLUMNS, rosters.KEEPER_SCHEMA)


def land_rosters(spark: SparkSession, auctions: DataFrame, keeper_files: DataFrame,
                 legacy: DataFrame, out_dir: str) -> dict[str, str]:
    """Roster table merged by (league, season, player, acquisition), by season and league bucket.

    Purchases are merged with the stored rows so a late correction (newer
    ``recorded_at``) replaces the stored row; the repair counts per league and
    season go to ``roster_build_report``.
    """
    bought = rosters.clean_auction_results(auctions) \
        .select(*rosters.ROSTER_COLUMNS, "recorded_at", F.lit(0).cast("bigint").alias("_row"))
    kept = rosters.keeper_history(keeper_files, legacy) \
        .withColumn("cbs_team_name", trimmed("cbs_team_name")) \
        .select(*rosters.ROSTER_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("recorded_at"))
    # A league can list a player twice, so each distinct keeper row has a key of its own;
    # what arrives about a player's keeping in a season replaces what was stored about it.
    kept = kept.withColumn("_row", F.xxhash64(*rosters.ROSTER_COLUMNS))
    table = f"{out_dir}/rosters"
    rows = bought.unionByName(kept).withColumn("league_bucket", sinks.roster_bucket())
    sinks.merge_into_partitions(
        spark, table, rows,
        keys=["league_id", "season", "cbs_id", "draft_type", "_row", "league_bucket"],
        order_by=["recorded_at"], partition_by=[SEASON, "league_bucket"],
        replaced=kept.select("league_id", SEASON, "cbs_id", "draft_type"))
    quality.auction_quality_report(auctions).write.mode("overwrite") \
        .parquet(f"{out_dir}/roster_build_report")
    return {"rosters": table, "report": f"{out_dir}/roster_build_report"}


def read_rosters(spark: SparkSession, table: str) -> DataFrame:
    return _typed(spark.read.parquet(table), rosters.ROSTER_COLUMNS, rosters.KEEPER_SCHEMA)


FORECAST_FILE_COLUMNS = ("fangraphs_id string, player_name string, team string, "
                         "pulled_at timestamp_ntz, " + ", ".join(
                             f"{c} double" for c in forecasts.INGEST_STATS))


def land_forecasts(spark: SparkSession, bat_pulls: DataFrame, pit_pulls: DataFrame,
                   out_dir: str) -> dict[str, str]:
    """Current forecasts upserted by source and player, exported and snapshotted."""
    current = forecasts.forecast_ingest(bat_pulls, pit_pulls, also=(SEASON,))
    table = f"{out_dir}/forecasts"
    sinks.merge_into_partitions(spark, table, current,
                                keys=["stats_type", *forecasts.FORECAST_KEYS],
                                order_by=["pulled_at"], partition_by=["stats_type", "projection_source"])
    stored = spark.read.parquet(table)
    sinks.write_partitioned_csv(stored.drop(SEASON), f"{out_dir}/forecast_csv",
                                ["stats_type", "projection_source"])
    snapshot = sinks.write_snapshot(stored, f"{out_dir}/forecast_snapshots", "forecasts", SEASON)
    return {"forecasts": table, "csv": f"{out_dir}/forecast_csv", "snapshot": snapshot}


def read_forecast_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-source CSV folders back; source and stats type come from folder names."""
    schema = FORECAST_FILE_COLUMNS + ", stats_type string, projection_source string"
    return sinks.read_partitioned_csv(spark, path, schema)


def land_valuations(spark: SparkSession, payloads: DataFrame, out_dir: str) -> dict[str, str]:
    """Valuation rows by source, from the latest response of each setting; failed ones quarantined."""
    table = f"{out_dir}/valuations"
    archive = f"{out_dir}/valuation_payloads"
    fresh = payloads
    if sinks.is_complete(spark, archive):
        fresh = payloads.join(spark.read.parquet(archive).select("request_id"), "request_id", "left_anti")
    # One append lands the new responses; what follows is made from all of them and can be repeated.
    fresh.write.mode("append").parquet(archive)
    landed = spark.read.parquet(archive)
    checkpoint_root(spark)
    rows = valuation.valuation_ingest(landed, with_categories=True).checkpoint()
    # Few names: the scoring categories of all leagues.
    found = {r[0] for r in rows.select(F.explode(F.map_keys("categories"))).distinct().collect()}
    names = [*CATEGORY_COLUMNS, *sorted(found.difference(CATEGORY_COLUMNS))]
    rows.select(*valuation.VALUE_COLUMNS, *[F.col("categories")[name].alias(name) for name in names]) \
        .write.mode("overwrite").partitionBy("projection_source").parquet(table)
    valuation.valuation_quarantine(landed).write.mode("overwrite") \
        .parquet(f"{out_dir}/valuation_quarantine")
    return {"valuations": table, "quarantine": f"{out_dir}/valuation_quarantine"}


def land_standings(spark: SparkSession, scraped: DataFrame, out_dir: str) -> dict[str, str]:
    """Standings long (partitioned by season) and wide; a doubled wide cell fails the job."""
    long = history.standings_history(scraped)
    long.write.mode("overwrite").partitionBy(SEASON).parquet(f"{out_dir}/standings")
    stored = spark.read.parquet(f"{out_dir}/standings")
    history.standings_wide(stored).write.mode("overwrite").parquet(f"{out_dir}/standings_wide")
    return {"standings": f"{out_dir}/standings", "wide": f"{out_dir}/standings_wide"}


def publish_projected_standings(spark: SparkSession, roster: DataFrame, bat_current: DataFrame,
                                pit_current: DataFrame, out_dir: str) -> dict[str, str]:
    """Batting, pitching and overall standings tables, and the consensus rank tables.

    Batting and pitching standings are written first and re-read, so the
    overall table and the three consensus tables build on stored results
    instead of recomputing the scoring.
    """
    standings.batting_standings(roster, bat_current).write.mode("overwrite") \
        .parquet(f"{out_dir}/batting_standings")
    standings.pitching_standings(roster, pit_current).write.mode("overwrite") \
        .parquet(f"{out_dir}/pitching_standings")
    bat = spark.read.parquet(f"{out_dir}/batting_standings")
    pit = spark.read.parquet(f"{out_dir}/pitching_standings")
    sinks.write_by_key(standings.overall_standings(bat, pit), f"{out_dir}/standings",
                       ["league_id"], ["projection_source", "cbs_team_name"])
    overall = spark.read.parquet(f"{out_dir}/standings")
    standings.consensus_ranks(bat, "bat_rank", standings.BAT_SOURCES).write.mode("overwrite") \
        .parquet(f"{out_dir}/consensus_bat_ranks")
    standings.consensus_ranks(overall, "pitch_rank", standings.PIT_SOURCES) \
        .write.mode("overwrite").parquet(f"{out_dir}/consensus_pitch_ranks")
    standings.consensus_ranks(overall, "rank", standings.PIT_SOURCES).write.mode("overwrite") \
        .parquet(f"{out_dir}/consensus_overall_ranks")
    return {"standings": f"{out_dir}/standings"}


def export_expert_ranks(spark: SparkSession, sheets: DataFrame, player_ids: DataFrame,
                        out_dir: str) -> dict[str, str]:
    """Resolved expert ranks as CSV sorted by sheet and rank, with the sheet quarantine."""
    boards.resolve_player_ids(sheets, player_ids).write.mode("overwrite").parquet(f"{out_dir}/expert_ranks")
    resolved = spark.read.parquet(f"{out_dir}/expert_ranks")
    sinks.write_sorted_csv(resolved.drop("injury_risk"), f"{out_dir}/expert_ranks_csv",
                           ["sheet_id", "expert_rank", "player_name"])
    quarantined = parse_sheets(sheets, "ranks")[1].unionByName(parse_sheets(sheets, "stuff")[1])
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/sheet_quarantine")
    return {"expert_ranks": f"{out_dir}/expert_ranks", "csv": f"{out_dir}/expert_ranks_csv"}


def land_rank_sheets(sheets: DataFrame, out_dir: str) -> DataFrame:
    """Typed rows of every ranking sheet; the lines that do not fit are written to ``sheet_quarantine``."""
    rows, quarantined = parse_sheets(sheets, "ranks")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/sheet_quarantine")
    return rows


def land_auction_quarantine(auctions: DataFrame, out_dir: str) -> str:
    quality.auction_quarantine(auctions).write.mode("overwrite") \
        .parquet(f"{out_dir}/auction_quarantine")
    return f"{out_dir}/auction_quarantine"

