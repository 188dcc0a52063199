"""Landed JSON documents: keeper snapshots and valuation responses.

Documents are stored as text in a column (one landed file or response per
row).  Parsing uses declared schemas with ``from_json``; a document that is
not valid JSON, or has text after it, is routed to quarantine
with its path or request ID instead of failing the job or vanishing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()

KEEPER_RECORD = T.StructType([
    T.StructField(name, _S) for name in (
        "player_id", "name", "team_id", "team_name", "pri_pos", "pro_team", "salary",
        "icons.headline", "icons.injury", "icons.suspension")])

KEEPER_DOCUMENT = T.StructType([
    T.StructField("statusCode", T.ArrayType(T.LongType())),
    T.StructField("statusMessage", T.ArrayType(_S)),
    T.StructField("uri", T.ArrayType(_S)),
    T.StructField("uriAlias", T.ArrayType(_S)),
    T.StructField("body", T.StructType([
        T.StructField("keepers", T.ArrayType(KEEPER_RECORD))])),
])

# Landed keeper files are named ``<season>_keepers(l<league_id>).json``.
KEEPER_PATH = r"(\d{4})_keepers\(l(\d+)\)\.json$"


def is_json(text: Column) -> Column:
    """True when the whole of ``text`` is one JSON value, with nothing after it.

    Parsers stop after the first value.  Inside an array and inside an object,
    text after it is an error in at least one of the two.
    """
    wrapped = [F.concat(F.lit(before), text, F.lit(after)) for before, after in (("[", "]"), ('{"":', "}"))]
    return F.get_json_object(wrapped[0], "$").isNotNull() & F.get_json_object(wrapped[1], "$").isNotNull()


def parse_keeper_files(files: DataFrame) -> DataFrame:
    """Parse landed keeper files; season and league come from the file name.

    Output: ``path, landed_at, season, league_id, valid, reason, doc``.  A file
    is valid when its content parses as JSON and its name carries a season
    and league; ``reason`` says why not otherwise.
    """
    season = F.regexp_extract("path", KEEPER_PATH, 1)
    league = F.regexp_extract("path", KEEPER_PATH, 2)
    named = F.col("path").rlike(KEEPER_PATH)
    parsed = is_json(F.col("content"))
    return files.select(
        "path", "landed_at",
        F.when(named, season.cast("int")).alias("season"),
        F.when(named, league.cast("bigint")).alias("league_id"),
        (named & parsed).alias("valid"),
        F.when(~parsed, F.lit("invalid json"))
        .when(~named, F.lit("unrecognised file name")).alias("reason"),
        F.from_json("content", KEEPER_DOCUMENT).alias("doc"))


def keeper_records(parsed: DataFrame) -> DataFrame:
    """One row per keeper of each valid document, in the keeper table's schema."""
    rows = parsed.where("valid").select(
        "league_id", "season", F.explode("doc.body.keepers").alias("k"))
    return rows.select(
        "league_id", "season",
        F.lit("Keeper").alias("draft_type"),
        F.col("k.player_id").alias("cbs_id"),
        F.col("k.name").alias("cbs_player_name"),
        F.col("k.team_name").alias("cbs_team_name"),
        F.col("k.team_id").alias("cbs_team_id"),
        F.col("k.pri_pos").alias("primary_position"),
        F.col("k.salary").try_cast("int").alias("salary"),
        F.lit(None).cast("int").alias("contract_year"))


def keeper_quarantine(parsed: DataFrame) -> DataFrame:
    """Documents that cannot be flattened, with their path and the reason."""
    return parsed.where(~F.col("valid")).select("path", "landed_at", "reason")


#: Players are read as maps: which category columns (``m...``) arrive depends on the league's scoring.
VALUATION_RESPONSE = T.StructType([T.StructField("data", T.ArrayType(T.MapType(_S, _S)))])
#: The usual scoring categories, whose columns the valuation table always has.
CATEGORY_COLUMNS = ("mRBI", "mR", "mSB", "mHR", "mOBP", "mW", "mSO", "mSV", "mERA", "mWHIP")


def parse_valuation_payloads(payloads: DataFrame) -> DataFrame:
    """Classify each landed valuation response and parse its body.

    Adds ``failed`` (status not 200, body not JSON, or no ``data`` array),
    ``empty`` (a ``data`` array with no players) and ``resp`` (the parsed body).
    """
    parsed = payloads.withColumn("resp", F.from_json("body", VALUATION_RESPONSE))
    failed = ((F.col("status_code") != 200) | ~is_json(F.col("body"))
              | F.col("resp.data").isNull())
    return parsed.withColumns({
        "failed": failed,
        "empty": ~failed & (F.size("resp.data") == 0),
    })
