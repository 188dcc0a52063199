"""Auction valuations: landed calculator responses to labelled player dollars.

The valuation service answers one request setting (projection code, stats
type, team count, budget, batting split) with a list of players and their
modelled dollars.  Responses are landed as text; some failed (HTTP 500 with
an HTML body), some are empty, and settings are re-requested over time.  The
latest usable response of each setting is the current valuation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rotolake.functions.expressions import HISTORY_SEASONS, source_label
from rotolake.operators.aggregates import latest_per_key
from rotolake.operators.joins import lookup_join, null_safe_left_join
from rotolake.operators.ranking import global_average_rank, with_average_rank, with_average_ranks
from rotolake.sources.documents import parse_valuation_payloads

SETTING = ["source_code", "stats_type", "teams", "budget", "bat_split"]
VALUE_COLUMNS = ["request_id", "projection_source", "stats_type", "teams", "budget",
                 "bat_split", "playerid", "team", "player_name", "pos", "adp", "dollars",
                 "adjusted", "cost"]
DEFAULT_SETTINGS = {"teams": 12, "budget": 270, "bat_split": 60}


def _status(payloads: DataFrame) -> DataFrame:
    """Setting, time and usability of each response, without its body."""
    p = parse_valuation_payloads(payloads)
    return p.select("request_id", "fetched_at", *SETTING, "failed", "empty",
                    (~F.col("failed") & ~F.col("empty")).alias("usable"))


def valuation_ingest(payloads: DataFrame, with_categories: bool = False) -> DataFrame:
    """One row per player of the latest usable response of each request setting.

    The winning response per setting is chosen on a narrow projection (no
    bodies), and only winners are exploded into player rows.  With
    ``with_categories`` all per-category values (``m…``) that the service
    returned are kept in the map ``categories``.
    """
    usable = _status(payloads).where("usable").select("request_id", "fetched_at", *SETTING)
    winners = latest_per_key(usable, SETTING, ["fetched_at", "request_id"]).select("request_id")
    chosen = parse_valuation_payloads(payloads.join(winners, "request_id", "left_semi"))
    rows = chosen.select("request_id", *SETTING, F.explode("resp.data").alias("d"))
    categories = F.transform_values(F.map_filter("d", lambda name, _: name.rlike("^m[A-Z]")),
                                    lambda _, value: value.try_cast("double"))
    extra = [categories.alias("categories")] if with_categories else []

    def number(name: str):
        return F.col("d")[name].try_cast("double")

    return rows.select(
        "request_id", source_label("source_code").alias("projection_source"), "stats_type",
        "teams", "budget", "bat_split",
        F.col("d")["playerid"].alias("playerid"), F.col("d")["Team"].alias("team"),
        F.col("d")["PlayerName"].alias("player_name"), F.col("d")["POS"].alias("pos"),
        number("ADP").alias("adp"), number("Dollars").alias("dollars"),
        number("Adjusted").alias("adjusted"), number("Cost").alias("cost"), *extra)


def valuation_quarantine(payloads: DataFrame) -> DataFrame:
    """Failed or unparsable responses, kept with their request ID and body."""
    p = parse_valuation_payloads(payloads)
    return p.where("failed").select("request_id", "fetched_at", *SETTING, "status_code", "body")


def valuation_fetch_audit(payloads: DataFrame) -> DataFrame:
    """Per request setting: responses, failures, empties and whether the latest is usable."""
    s = _status(payloads)
    return s.groupBy(*SETTING).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if("failed").alias("failures"),
        F.count_if("empty").alias("empty"),
        F.max(F.struct("fetched_at", "request_id", "usable")).alias("_latest"),
    ).select(*SETTING, "responses", "failures", "empty",
             F.col("_latest.usable").alias("latest_ok"),
             source_label("source_code").alias("label"))


def settings_filter(values: DataFrame, teams: int = 12, budget: int = 270,
                    bat_split: int | None = 60) -> DataFrame:
    cond = (F.col("teams") == teams) & (F.col("budget") == budget)
    if bat_split is not None:
        cond = cond & (F.col("bat_split") == bat_split)
    return values.where(cond)


def value_summary_with_history(values: DataFrame, teams: int = 12, budget: int = 270,
                               bat_split: int = 60,
                               seasons: Sequence[int] = HISTORY_SEASONS,
                               shortlist: Sequence[str] | None = None) -> DataFrame:
    """Per player: dollars summarised over forecast sources, beside past seasons' dollars.

    One aggregate per (stats_type, playerid): the forecast-source summary and
    one conditional cell per past season (two rows for one cell is an error).
    ``shortlist`` keeps only the named players.
    """
    v = settings_filter(values, teams, budget, bat_split)
    if shortlist is not None:
        v = v.where(F.col("player_name").isin(list(shortlist)))
    label = F.col("projection_source")
    forecast = label.isNotNull() & ~label.endswith(" YTD")
    d = F.when(forecast, F.col("dollars"))
    cells = []
    for year in seasons:
        mine = label == f"{year} YTD"
        cells.append(F.when(F.count_if(mine) > 1, F.raise_error(F.lit(
            f"two {year} YTD valuations for one player"))).otherwise(
            F.max(F.when(mine, F.col("dollars")))).cast("double").alias(f"x{year}_ytd"))
    return v.groupBy("stats_type", "playerid").agg(
        F.min("player_name").alias("player_name"),
        F.count_if(forecast).alias("dollars_n"),
        F.avg(d).alias("dollars_mean"),
        F.stddev_samp(d).alias("dollars_sd"),
        F.min(d).alias("dollars_min"),
        F.max(d).alias("dollars_max"),
        *cells)


def value_vs_market(values: DataFrame) -> DataFrame:
    """Within each response: rank by dollars (desc) and by ADP (asc), and the gap."""
    v = values.where(F.col("projection_source").isNotNull())
    v = with_average_ranks(v, [("dollars_rank", "dollars", True), ("adp_rank", "adp", False)],
                           ["request_id"], ["playerid"])
    return v.select("request_id", "projection_source", "stats_type", "playerid", "player_name",
                    "dollars", "adp", "dollars_rank", "adp_rank",
                    (F.col("adp_rank") - F.col("dollars_rank")).alias("diff"))


def split_sensitivity(values: DataFrame, split_a: int = 61, split_b: int = 64,
                      teams: int = 12, budget: int = 270,
                      ranks: Sequence[int] = (1, 25, 50, 100),
                      keys: Sequence[str] = ("projection_source", "playerid")) -> DataFrame:
    """How batter dollars move between two batting splits, at chosen global ranks.

    The two splits' rows are paired on ``keys`` (by default the same source
    and player, so the change is due to the split alone).  Ranks are global
    over every paired row, computed without a single-task window (see
    ``global_average_rank``).
    """
    bat = settings_filter(values.where(F.col("stats_type") == "bat"), teams, budget, None)
    keys = list(keys)
    a = bat.where(F.col("bat_split") == split_a).select(
        *keys, "player_name", F.col("dollars").alias(f"dollars_{split_a}"))
    b = bat.where(F.col("bat_split") == split_b).select(
        *keys, F.col("dollars").alias(f"dollars_{split_b}"))
    # Parsed responses feed both sides and the ranking reads the pairs twice:
    # materialise the pairs once.
    both = lookup_join(a, b, keys, "inner").checkpoint()
    ranked = global_average_rank(both, f"dollars_{split_a}", keys, descending=True)
    picked = ranked.where(F.col("value_rank").isin([float(r) for r in ranks]))
    return picked.select(*keys, "player_name", f"dollars_{split_a}", f"dollars_{split_b}",
                         (F.col(f"dollars_{split_b}") - F.col(f"dollars_{split_a}")).alias("change"),
                         "value_rank")


def _linked_values(values: DataFrame, player_ids: DataFrame, teams: int, budget: int,
                   bat_split: int) -> DataFrame:
    v = settings_filter(values, teams, budget, bat_split) \
        .where(F.col("projection_source").isNotNull())
    ids = player_ids.select(F.col("fangraphs_id").alias("playerid"), "cbs_id") \
        .where(F.col("cbs_id").isNotNull())
    return lookup_join(v, ids, ["playerid"], "inner")


def auction_surplus(values: DataFrame, player_ids: DataFrame, purchases: DataFrame,
                    season: int = 2024, teams: int = 12, budget: int = 270,
                    bat_split: int = 60) -> DataFrame:
    """This season's auction buys with positive modelled dollars: dollars minus price.

    ``surplus_rank`` ranks the surplus within each league and valuation
    response, largest first.
    """
    linked = _linked_values(values, player_ids, teams, budget, bat_split) \
        .where(F.col("dollars") > 0) \
        .select("cbs_id", "request_id", "projection_source", "stats_type", "player_name",
                "dollars")
    bought = purchases.where((F.col("season") == season) & (F.col("draft_type") == "Auction")) \
        .select("league_id", "cbs_id", "cbs_team_name", "salary")
    joined = bought.join(linked, "cbs_id") \
        .withColumn("diff", F.col("dollars") - F.col("salary"))
    ranked = with_average_rank(joined, "surplus_rank", "diff", ["league_id", "request_id"],
                               ["cbs_id"], descending=True)
    return ranked.select("league_id", "request_id", "projection_source", "stats_type", "cbs_id",
                         "cbs_team_name", "player_name", "salary", "dollars", "diff",
                         "surplus_rank")


def keeper_surplus(values: DataFrame, player_ids: DataFrame, keepers: DataFrame,
                   season: int = 2024, teams: int = 12, budget: int = 270,
                   bat_split: int = 60) -> DataFrame:
    """This season's keepers valued against their salary, per valuation response."""
    linked = _linked_values(values, player_ids, teams, budget, bat_split) \
        .select("cbs_id", "request_id", "projection_source", "dollars")
    kept = keepers.where(F.col("season") == season) \
        .select("league_id", "cbs_id", "cbs_team_name", "salary")
    return kept.join(linked, "cbs_id").select(
        "league_id", "cbs_id", "cbs_team_name", "request_id", "projection_source", "salary",
        "dollars", (F.col("dollars") - F.col("salary")).alias("diff"))


REST_OF_SEASON = " (RoS)"


def rest_of_season_changes(values: DataFrame) -> DataFrame:
    """Each player's dollars in a rest-of-season response beside the same source's preseason dollars.

    A player found in only one of the two responses has a row too, with a null
    on the other side.  Preseason responses without a counterpart give no rows.
    """
    setting = ["projection_source", "stats_type", "teams", "budget", "bat_split"]
    player = ["playerid", "player_name", "dollars"]
    later = values.where(F.col("projection_source").endswith(REST_OF_SEASON)).withColumn(
        "projection_source", F.regexp_replace("projection_source", r" \(RoS\)$", ""))
    responses = later.select("request_id", *setting).distinct()
    earlier = null_safe_left_join(responses, values.select(*setting, *player, F.lit(True).alias("_found")), setting) \
        .where("_found")
    both = later.select("request_id", *setting, *player, F.lit(True).alias("_later")).unionByName(
        earlier.select("request_id", *setting, *player, F.lit(False).alias("_later")))
    now, before = F.col("_later"), ~F.col("_later")
    return both.groupBy("request_id", *setting, "playerid").agg(
        F.coalesce(F.max(F.when(now, F.col("player_name"))), F.max("player_name")).alias("player_name"),
        F.max(F.when(before, F.col("dollars"))).alias("preseason_dollars"),
        F.max(F.when(now, F.col("dollars"))).alias("dollars")) \
        .withColumn("change", F.col("dollars") - F.col("preseason_dollars"))
