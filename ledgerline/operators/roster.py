"""The exclusive roster: people now in custody held only for chosen courts.

An inmate qualifies when some offense row is an active sentence from a chosen
court and no row from another (known) court is active or pending. All rows of
a qualifying inmate are returned, closed offenses of other courts included,
then limited to the chosen facilities (``category1``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import in_list, normalize_code
from ledgerline.operators.groups import drop_groups_with, keep_groups_with
from ledgerline.operators.intervals import timestamp_literal
from ledgerline.schemas import INMATE_OFFENSE_COLUMNS

SENTENCED = "SENTENCED"


def is_active_sentence(as_of: dt.datetime) -> Column:
    """A sentence still being served: 'Sentenced' (any case, trailing spaces
    ignored) with a completion at or after ``as_of``. NULLs are not active."""
    active = (normalize_code("disposition") == F.lit(SENTENCED)) & (F.col("scheduled_cmp_dt") >= timestamp_literal(as_of))
    return F.coalesce(active, F.lit(False))


def is_pending() -> Column:
    """No disposition yet: NULL or blank, so it may still become a sentence."""
    return F.coalesce(F.rtrim(F.col("disposition")), F.lit("")) == F.lit("")


def holds_elsewhere(courts: Sequence[str | None], as_of: dt.datetime) -> Column:
    """A row that keeps its inmate off the roster: a known court that is not
    chosen, with an active or pending offense."""
    other = F.coalesce(~in_list("court", courts), F.lit(False))
    return other & (is_active_sentence(as_of) | is_pending())


def exclusive_inmates(offenses: DataFrame, courts: Sequence[str | None], as_of: dt.datetime) -> DataFrame:
    """All rows of inmates held by the chosen courts alone (any facility)."""
    held = keep_groups_with(offenses, "inmate_number", is_active_sentence(as_of) & F.coalesce(in_list("court", courts), F.lit(False)))
    return drop_groups_with(held, "inmate_number", holds_elsewhere(courts, as_of))


def sort_key(c: str) -> Column:
    return normalize_code(c).asc_nulls_first()


def roster_order(tiebreak: Sequence[str] = ()) -> list[Column]:
    """Roster order: last, first and middle name (upper case, trailing spaces
    removed, code point order), then inmate number; NULLs first at each level.

    Rows equal in those keys may come in any order; a hash of the ``tiebreak``
    columns orders them, so that the range partitioning of the sort can split
    a name or inmate holding a large share of the rows over several tasks.
    """
    order = [sort_key("last_nm"), sort_key("first_nm"), sort_key("mid_nm"), F.col("inmate_number").asc_nulls_first()]
    if tiebreak:
        order.append(F.xxhash64(*[F.col(c) for c in tiebreak]).asc())
    return order


def exclusive_roster(
    offenses: DataFrame,
    courts: Sequence[str | None],
    locations: Sequence[str | None],
    as_of: dt.datetime,
    sort: bool = True,
) -> DataFrame:
    """Roster rows: offense rows of exclusive inmates in the chosen facilities.

    The facility filter applies after qualification, which looks at all of an
    inmate's rows. With ``sort`` the rows come in roster order (a range
    shuffle); leave it off when the order does not matter.
    """
    rows = exclusive_inmates(offenses, courts, as_of).where(F.coalesce(in_list("category1", locations), F.lit(False)))
    rows = rows.select(*INMATE_OFFENSE_COLUMNS)
    return rows.orderBy(*roster_order(INMATE_OFFENSE_COLUMNS)) if sort else rows


def roster_for_requests(offenses: DataFrame, court_tokens: DataFrame, location_tokens: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The roster of every request at once.

    ``court_tokens`` and ``location_tokens`` hold (request_id, norm). Offense
    rows are first reduced to one row per inmate and court with its active
    and blocking flags; an inmate qualifies for a request when one of its
    active courts is requested and every court that could hold it is among
    the request's courts, which is a join and a count per (request, inmate)
    instead of one anti join per request.
    """
    flagged = offenses.where(F.col("inmate_number").isNotNull()).select(
        "inmate_number",
        normalize_code("court").alias("norm"),
        is_active_sentence(as_of).alias("active"),
        (is_active_sentence(as_of) | is_pending()).alias("holding"),
    )
    per_court = flagged.where(F.col("norm").isNotNull()).groupBy("inmate_number", "norm").agg(
        F.max("active").alias("active"), F.max("holding").alias("holding")
    )
    holding = per_court.where("holding")
    blockers = holding.groupBy("inmate_number").agg(F.count("*").alias("n_holding"))
    courts = court_tokens.where(F.col("norm").isNotNull()).select("request_id", "norm").distinct()
    matched = courts.join(per_court, "norm")
    per_pair = matched.groupBy("request_id", "inmate_number").agg(
        F.max("active").alias("has_active"), F.sum(F.col("holding").cast("int")).alias("n_matched")
    )
    qualified = per_pair.where("has_active").join(blockers, "inmate_number", "left").where(
        F.coalesce(F.col("n_holding"), F.lit(0)) == F.col("n_matched")
    ).select("request_id", "inmate_number")
    places = location_tokens.where(F.col("norm").isNotNull()).select("request_id", F.col("norm").alias("place")).distinct()
    rows = offenses.withColumn("place", normalize_code("category1")).join(qualified, "inmate_number")
    return rows.join(places, ["request_id", "place"]).select("request_id", *INMATE_OFFENSE_COLUMNS)


def court_sets(offenses: DataFrame, as_of: dt.datetime) -> DataFrame:
    """How many ``inmates`` are held by each set of ``courts`` (sorted) and no other. Only inmates with
    an active sentence from a known court count."""
    active = is_active_sentence(as_of)
    holding = offenses.where(F.col("inmate_number").isNotNull() & F.col("court").isNotNull() & (active | is_pending()))
    courts = F.array_sort(F.collect_set(normalize_code("court"))).alias("courts")
    held = holding.groupBy("inmate_number").agg(courts, F.max(active).alias("active")).where("active")
    return held.groupBy("courts").agg(F.count("*").alias("inmates"))


def movable_inmates(sets: DataFrame) -> DataFrame:
    """``exact_inmates`` and ``movable_inmates`` per row of ``sets`` (see ``court_sets``): those held by just these
    courts, and those held by no court outside them.

    A set can only lie within sets that have its rarest court, so it is compared with those alone.
    """
    members = sets.select("courts", F.explode("courts").alias("court"))
    spread = members.groupBy("court").agg(F.count("*").alias("sets"))
    rarest = members.join(spread, "court").groupBy("courts").agg(F.min(F.struct("sets", "court")).alias("rarest"))
    inner = sets.join(rarest, "courts").select(F.col("rarest.court").alias("court"), F.col("courts").alias("inner"), "inmates")
    within = members.join(inner, "court").where(F.size(F.array_except("inner", "courts")) == 0)
    exact = F.sum(F.when(F.col("inner") == F.col("courts"), F.col("inmates")))
    return within.groupBy("courts").agg(exact.alias("exact_inmates"), F.sum("inmates").alias("movable_inmates"))
