"""Declared schemas of the league tables and a checked Parquet reader.

Each input table has one declared schema.  ``read_table`` loads a table, checks
that every declared column is present with the declared type, and returns the
columns in declared order, so a provider changing a column's type fails at
load time instead of producing wrong standings later.
"""

from __future__ import annotations

import contextlib
import functools
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "player_ids": (
        "mlb_id string, cbs_id string, fangraphs_id string, name string, "
        "birthdate date, season int"),
    "auction_results": (
        "league_id bigint, season int, draft_type string, cbs_id string, "
        "cbs_player_name string, cbs_team_name string, primary_position string, "
        "salary int, contract_year int, recorded_at timestamp_ntz"),
    "legacy_keepers": (
        "idLeague bigint, yearSeason int, typeTransaction string, idPlayerCBS string, "
        "namePlayerCBS string, nameTeamCBS string, slugPositionCBS string, "
        "salaryPlayer int, contractPlayer int"),
    "keeper_files": "path string, content string, landed_at timestamp_ntz",
    "rosters": (
        "league_id bigint, cbs_team_name string, cbs_logo_url string, cbs_id string, "
        "name string, position string, eligible_position string, roster_status string, "
        "salary int, contract_year int"),
    "bat_projections": (
        "projection_source string, fangraphs_id string, player_name string, team string, "
        "season int, G double, PA double, AB double, H double, BB double, HBP double, "
        "SF double, R double, HR double, RBI double, SB double, OBP double, "
        "wRC_plus double, pulled_at timestamp_ntz"),
    "pit_projections": (
        "projection_source string, fangraphs_id string, player_name string, team string, "
        "season int, IP double, GS double, G double, W double, H double, BB double, "
        "ER double, SO double, SV double, HLD double, ERA double, WHIP double, "
        "pulled_at timestamp_ntz"),
    "valuation_payloads": (
        "request_id bigint, fetched_at timestamp_ntz, source_code string, "
        "stats_type string, teams int, budget int, bat_split int, status_code int, "
        "body string"),
    "team_standings": (
        "league_id bigint, season int, cbs_team_name string, stat_type string, "
        "value double, stat_rank double, scraped_at timestamp_ntz"),
    "pitching_actuals": (
        "mlb_id bigint, season int, name string, team string, ip double, gs int, "
        "k_pct double, era double, whip double, sv int, hld int"),
    "rank_sheets": (
        "sheet_id bigint, expert string, edition int, sheet_kind string, content string"),
    "historical_teams": (
        "listing_no bigint, league_id bigint, season int, cbs_team_name string, owner_name string"),
    "prospects": (
        "minormasterid string, season int, playerid string, mlbamid string, "
        "player_name string, last_name string, position string, org string, "
        "risk string, overall_rank int, org_rank int, position_rank int, eta int, "
        "fv int"),
}


class SchemaMismatch(ValueError):
    """A table on disk does not match its declared schema."""


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(),
    "double": T.DoubleType(), "date": T.DateType(), "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(), "timestamp": T.TimestampType(),
}


def ddl_schema(ddl: str) -> T.StructType:
    """Turn a flat ``"name type, ..."`` column list into a ``StructType``."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


def declared_schema(name: str) -> T.StructType:
    return ddl_schema(SCHEMAS[name])


def check_schema(df: DataFrame, expected: T.StructType, what: str) -> DataFrame:
    """Return ``df`` restricted to ``expected``'s columns, or raise on mismatch."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load one league table from ``tables_dir`` and check its declared schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return check_schema(df, declared_schema(name), name)


_SHARED: ContextVar[dict | None] = ContextVar("rotolake_shared_tables", default=None)


@contextlib.contextmanager
def shared_tables() -> Iterator[None]:
    """Within this block, ``Tables`` of one folder share their loaded tables.

    A job that combines several sub-plans then lists and checks each input
    once; the next job starts afresh and sees files landed since.
    """
    if _SHARED.get() is not None:
        yield
        return
    token = _SHARED.set({})
    try:
        yield
    finally:
        _SHARED.reset(token)


def job(fn: Callable) -> Callable:
    """Run ``fn`` with its inputs shared across its sub-plans (see ``shared_tables``)."""
    @functools.wraps(fn)
    def run(*args, **kwargs):
        with shared_tables():
            return fn(*args, **kwargs)
    return run


class Tables:
    """Lazy, checked access to the tables of one folder: ``Tables(spark, d).rosters``."""

    def __new__(cls, spark: SparkSession, tables_dir: str):
        shared = _SHARED.get()
        key = (id(spark), tables_dir)
        if shared is not None and key in shared:
            return shared[key]
        obj = super().__new__(cls)
        if shared is not None:
            shared[key] = obj
        return obj

    def __init__(self, spark: SparkSession, tables_dir: str):
        if getattr(self, "_ready", False):
            return
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}
        self._ready = True

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]
