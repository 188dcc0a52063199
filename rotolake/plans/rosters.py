"""League roster history: keepers, cleaned auction purchases and their union.

The keeper table spans two schemas: legacy keeper rows (2014-2019) and landed
keeper documents (2020 on).  Auction purchases arrive with repeats, late
salary corrections and untidy text.  ``historical_rosters`` gives one
row per league, season, player and acquisition type, which the spending
reports read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.functions.expressions import collapse_outfield, in_list, trimmed
from rotolake.operators.aggregates import latest_per_key
from rotolake.sources.documents import keeper_records, parse_keeper_files

ROSTER_KEYS = ["league_id", "season", "cbs_id"]
KEEPER_COLUMNS = ["league_id", "season", "draft_type", "cbs_id", "cbs_player_name",
                  "cbs_team_name", "cbs_team_id", "primary_position", "salary",
                  "contract_year"]
KEEPER_SCHEMA = (
    "league_id bigint, season int, draft_type string, cbs_id string, cbs_player_name string, "
    "cbs_team_name string, cbs_team_id string, primary_position string, salary int, "
    "contract_year int")
ROSTER_COLUMNS = ["league_id", "season", "draft_type", "cbs_id", "cbs_player_name",
                  "cbs_team_name", "primary_position", "salary", "contract_year"]
CURRENT_SEASON = 2024


def legacy_keeper_rows(legacy: DataFrame) -> DataFrame:
    """Legacy keeper rows renamed into the keeper schema; exact repeats kept once."""
    return legacy.select(
        F.col("idLeague").alias("league_id"),
        F.col("yearSeason").alias("season"),
        F.col("typeTransaction").alias("draft_type"),
        F.col("idPlayerCBS").alias("cbs_id"),
        F.col("namePlayerCBS").alias("cbs_player_name"),
        F.col("nameTeamCBS").alias("cbs_team_name"),
        F.lit(None).cast("string").alias("cbs_team_id"),
        F.col("slugPositionCBS").alias("primary_position"),
        F.col("salaryPlayer").alias("salary"),
        F.col("contractPlayer").alias("contract_year"),
    ).dropDuplicates()


def keeper_history(keeper_files: DataFrame, legacy: DataFrame,
                   dropped: Sequence[str] = (), current_season: int = CURRENT_SEASON) -> DataFrame:
    """All keepers 2014 on in one schema, outfield positions collapsed to OF.

    Text is copied as it arrives (no trimming); invalid documents add nothing
    (see ``rotolake.sources.documents.keeper_quarantine``).  ``dropped`` names
    players released after the current season's keeper deadline; their
    current-season keeper rows are left out.
    """
    docs = keeper_records(parse_keeper_files(keeper_files))
    if dropped:
        docs = docs.where(~((F.col("season") == current_season)
                            & in_list("cbs_player_name", dropped)))
    both = docs.select(*KEEPER_COLUMNS).unionByName(legacy_keeper_rows(legacy))
    return both.withColumn("primary_position", collapse_outfield("primary_position"))


def clean_auction_results(auctions: DataFrame) -> DataFrame:
    """Auction purchases with repeats removed and late corrections applied.

    One row per (league, season, player): the row with the latest
    ``recorded_at``.  ``draft_type`` is trimmed and title-cased, team names
    trimmed, and LF/CF/RF become OF.  ``recorded_at`` is kept; ``bought_at`` is
    the purchase's first ``recorded_at``, which corrections do not move.
    """
    latest = latest_per_key(auctions, ROSTER_KEYS, ["recorded_at"], also={"bought_at": F.min("recorded_at")})
    return latest.withColumns({
        "draft_type": F.initcap(trimmed("draft_type")),
        "cbs_team_name": trimmed("cbs_team_name"),
        "primary_position": collapse_outfield("primary_position"),
    })


def historical_rosters(auctions: DataFrame, keeper_files: DataFrame,
                       legacy: DataFrame) -> DataFrame:
    """Keepers and cleaned purchases in one roster table, every season included.

    A player kept and bought in one league-season gives two rows.  Reports on
    past seasons filter ``season < 2024`` themselves.
    """
    bought = clean_auction_results(auctions).select(*ROSTER_COLUMNS)
    kept = keeper_history(keeper_files, legacy) \
        .withColumn("cbs_team_name", trimmed("cbs_team_name")).select(*ROSTER_COLUMNS)
    return bought.unionByName(kept)


def team_identity_history(keeper_files: DataFrame) -> DataFrame:
    """Team names used by each league team ID per season, exposing renames.

    ``n_names`` counts the distinct names a team ID has carried over all
    seasons, so a renamed team shows ``n_names > 1`` on every row.
    """
    recs = keeper_records(parse_keeper_files(keeper_files))
    names = recs.select("league_id", "cbs_team_id", "season",
                        F.col("cbs_team_name").alias("team_name")).distinct()
    counts = names.groupBy("league_id", "cbs_team_id").agg(
        F.count_distinct("team_name").alias("n_names"))
    return names.join(counts, ["league_id", "cbs_team_id"], "left")


def keeper_rollover(rosters: DataFrame, raise_by: int = 5, final_year: int = 3) -> DataFrame:
    """Next season's salary, owner and contract year under the keeper rules.

    Applied in order: salary resets to 0 for an unowned player or one in the
    final contract year, else rises by ``raise_by``; the owner becomes
    ``Free Agent`` in year ``final_year`` or 0; the contract year resets to 0
    after the final year, to 1 for an unowned player, else advances by one.
    """
    year = F.col("contract_year")
    step1 = rosters.select("league_id", "cbs_id", "cbs_team_name", "salary", "contract_year") \
        .withColumn("next_salary", F.when(
            F.col("cbs_team_name").isNull() | (year == final_year), F.lit(0))
            .otherwise(F.col("salary") + raise_by))
    step2 = step1.withColumn("next_owner", F.when(
        year.isin(final_year, 0), F.lit("Free Agent")).otherwise(F.col("cbs_team_name")))
    return step2.withColumn("next_contract_year", F.when(year == final_year, F.lit(0))
                            .when(F.col("next_owner").isNull(), F.lit(1))
                            .otherwise(year + 1))
