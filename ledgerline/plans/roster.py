"""Roster jobs and reports over a data folder.

Input: ``inmate_offenses`` (people now in custody, one row per offense) and
``report_requests`` (stored report parameters).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import in_list, normalize_code, split_list
from ledgerline.operators import roster as ro
from ledgerline.operators.groups import keep_groups_with
from ledgerline.operators.history import record_extract
from ledgerline.operators.ordering import with_positions
from ledgerline.operators.tokens import request_tokens, split_to_rows as split_column
from ledgerline.schemas import INMATE_OFFENSE_COLUMNS
from ledgerline.session import new_table_path
from ledgerline.settings import AS_OF, COURTS, LATER_AS_OF, LOCATIONS
from ledgerline.sources import sinks
from ledgerline.sources.tables import load

# Field lengths of the two parameter lists' tokens.
COURT_CODE_LENGTH = 5
LOCATION_LENGTH = 17


def _offenses(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "inmate_offenses")


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "report_requests")


def exclusive_roster(
    spark: SparkSession, data_dir: str, courts: str = COURTS, locations: str = LOCATIONS, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """The roster job: offense rows of inmates held only by the chosen courts,
    in the chosen facilities, in roster order."""
    return ro.exclusive_roster(_offenses(spark, data_dir), split_list(courts), split_list(locations), as_of)


def roster_by_request(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The roster of every stored request, each with its own lists."""
    requests = _requests(spark, data_dir)
    return ro.roster_for_requests(
        _offenses(spark, data_dir), request_tokens(requests, "courts"), request_tokens(requests, "locations"), as_of
    )


def split_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both parameter lists of every request as numbered tokens."""
    requests = _requests(spark, data_dir)
    parts = [
        split_column(requests, name, ",", ("request_id",)).select("request_id", F.lit(name).alias("list"), "id", "data")
        for name in ("courts", "locations")
    ]
    return parts[0].unionByName(parts[1])


def active_sentence_semi(spark: SparkSession, data_dir: str, courts: str = COURTS, as_of: dt.datetime = AS_OF) -> DataFrame:
    """All rows of inmates with an active sentence from a chosen court."""
    chosen = split_list(courts)
    hit = ro.is_active_sentence(as_of) & F.coalesce(in_list("court", chosen), F.lit(False))
    return keep_groups_with(_offenses(spark, data_dir), "inmate_number", hit)


def is_active_sentence(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Offense rows flagged when the sentence is still being served."""
    return _offenses(spark, data_dir).select(
        "inmate_number", "offense", "court", "disposition", "scheduled_cmp_dt", ro.is_active_sentence(as_of).alias("is_active")
    )


def is_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense rows flagged when no disposition has been recorded."""
    return _offenses(spark, data_dir).select("inmate_number", "offense", "court", "disposition", ro.is_pending().alias("is_pending"))


def location_filter(spark: SparkSession, data_dir: str, locations: str = LOCATIONS) -> DataFrame:
    """Offense rows of inmates housed in the chosen facilities."""
    return _offenses(spark, data_dir).where(F.coalesce(in_list("category1", split_list(locations)), F.lit(False)))


def sort_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offense rows numbered in roster order (name, then inmate number)."""
    rows = _offenses(spark, data_dir).select("inmate_number", "last_nm", "first_nm", "mid_nm", "offense")
    placed = with_positions(rows, ro.roster_order(rows.columns))
    return placed.select("position", "inmate_number", "last_nm", "first_nm", "mid_nm", "offense")


def roster_counts_by_location(
    spark: SparkSession, data_dir: str, courts: str = COURTS, locations: str = LOCATIONS, as_of: dt.datetime = AS_OF
) -> DataFrame:
    """Inmates and offense rows on the exclusive roster per chosen facility."""
    rows = ro.exclusive_roster(_offenses(spark, data_dir), split_list(courts), split_list(locations), as_of, sort=False)
    return rows.groupBy(normalize_code("category1").alias("category1")).agg(
        F.count_distinct("inmate_number").alias("inmates"), F.count("*").alias("offense_rows")
    )


def blocked_inmates(spark: SparkSession, data_dir: str, courts: str = COURTS, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Inmates with an active chosen-court sentence whom another court holds or may hold."""
    chosen = split_list(courts)
    offenses = _offenses(spark, data_dir).where(F.col("inmate_number").isNotNull())
    active_here = offenses.where(ro.is_active_sentence(as_of) & F.coalesce(in_list("court", chosen), F.lit(False)))
    candidates = active_here.select("inmate_number").distinct()
    blocking = offenses.where(ro.holds_elsewhere(chosen, as_of)).select("inmate_number", normalize_code("court").alias("court")).distinct()
    joined = blocking.join(candidates, "inmate_number", "left_semi")
    return joined.groupBy("inmate_number").agg(F.array_sort(F.collect_list("court")).alias("blocking_courts"))


def inmate_court_summary(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Active, pending and closed offense rows per inmate and court."""
    active = ro.is_active_sentence(as_of)
    pending = ro.is_pending() & ~active
    rows = _offenses(spark, data_dir)
    return rows.groupBy("inmate_number", normalize_code("court").alias("court")).agg(
        F.sum(F.when(active, 1).otherwise(0)).cast("long").alias("active"),
        F.sum(F.when(pending, 1).otherwise(0)).cast("long").alias("pending"),
        F.sum(F.when(~active & ~pending, 1).otherwise(0)).cast("long").alias("closed"),
    )


def request_token_validation(spark: SparkSession, data_dir: str, side_table: str | None = None) -> DataFrame:
    """Stored parameter tokens that are null, empty, padded, too long or
    repeated; the flagged tokens are also written to a side table."""
    tokens = split_to_rows(spark, data_dir).withColumn("norm", normalize_code("data"))
    first_seen = Window.partitionBy("request_id", "list", "norm").orderBy("id")
    limit = F.when(F.col("list") == "courts", F.lit(COURT_CODE_LENGTH)).otherwise(F.lit(LOCATION_LENGTH))
    data = F.col("data")
    problem = (
        F.when(data.isNull(), F.lit("null"))
        .when(F.rtrim(data) == F.lit(""), F.lit("empty"))
        .when(data.startswith(" ") | data.endswith(" "), F.lit("spaces"))
        .when(F.length(data) > limit, F.lit("too_long"))
        .when(F.row_number().over(first_seen) > 1, F.lit("repeated"))
    )
    flagged = tokens.select("request_id", "list", "id", "data", problem.alias("problem")).where(F.col("problem").isNotNull())
    target = side_table or new_table_path(spark, "flagged_tokens")
    sinks.write_snapshot(flagged, target)
    return spark.read.parquet(target)


def court_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spellings of court codes in both extracts, with their normal form."""
    booking = load(spark, data_dir, "booking_offenses").select(F.lit("booking_offenses").alias("source"), F.col("court_code").alias("raw_code"))
    inmate = _offenses(spark, data_dir).select(F.lit("inmate_offenses").alias("source"), F.col("court").alias("raw_code"))
    counts = booking.unionByName(inmate).groupBy("source", "raw_code").agg(F.count("*").alias("rows"))
    return counts.select("source", "raw_code", normalize_code("raw_code").alias("normalized"), "rows")


def current_population_by_location(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Current inmates per facility and how many serve an active sentence."""
    rows = _offenses(spark, data_dir).withColumn("category1", normalize_code("category1"))
    any_active = rows.where(F.col("inmate_number").isNotNull()).groupBy("inmate_number").agg(
        F.max(ro.is_active_sentence(as_of)).alias("active")
    )
    pairs = rows.where(F.col("inmate_number").isNotNull()).select("category1", "inmate_number").distinct()
    counts = pairs.join(any_active, "inmate_number").groupBy("category1").agg(
        F.count("*").alias("inmates"), F.sum(F.col("active").cast("long")).alias("active_inmates")
    )
    places = rows.select("category1").distinct()
    out = places.join(counts, places["category1"].eqNullSafe(counts["category1"]), "left").select(
        places["category1"],
        F.coalesce(counts["inmates"], F.lit(0)).cast("long").alias("inmates"),
        F.coalesce(counts["active_inmates"], F.lit(0)).cast("long").alias("active_inmates"),
    )
    return out


__all__ = [
    "INMATE_OFFENSE_COLUMNS",
    "active_sentence_semi",
    "blocked_inmates",
    "court_code_variants",
    "current_population_by_location",
    "exclusive_roster",
    "inmate_court_summary",
    "is_active_sentence",
    "is_pending",
    "location_filter",
    "request_token_validation",
    "roster_by_request",
    "roster_counts_by_location",
    "sort_roster",
    "split_to_rows",
]


def roster_changes(
    spark: SparkSession,
    data_dir: str,
    courts: str = COURTS,
    locations: str = LOCATIONS,
    as_of: dt.datetime = AS_OF,
    later_as_of: dt.datetime = LATER_AS_OF,
) -> DataFrame:
    """Inmates who entered or left the exclusive roster between two extracts, each
    judged at its own clock time."""

    def on_roster(name: str, clock: dt.datetime) -> DataFrame:
        rows = ro.exclusive_roster(load(spark, data_dir, name), split_list(courts), split_list(locations), clock)
        return rows.select("inmate_number").distinct()

    earlier, later = on_roster("inmate_offenses", as_of), on_roster("inmate_offenses_later", later_as_of)
    left = earlier.join(later, "inmate_number", "left_anti").withColumn("change", F.lit("left"))
    return left.union(later.join(earlier, "inmate_number", "left_anti").withColumn("change", F.lit("entered")))


def movable_by_court_set(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """How many current inmates could be moved under an agreement with each combination of courts
    that now holds someone, whatever the facility."""
    return ro.movable_inmates(ro.court_sets(_offenses(spark, data_dir), as_of))


def offense_history(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, later_as_of: dt.datetime = LATER_AS_OF, history: str | None = None
) -> DataFrame:
    """The history of current inmates' offenses after both extracts, for explaining past rosters. It is kept
    as a table at ``history``."""
    path = history or new_table_path(spark, "offense_history")
    record_extract(_offenses(spark, data_dir), path, as_of)
    record_extract(load(spark, data_dir, "inmate_offenses_later"), path, later_as_of)
    return sinks.read_table(spark, path)
