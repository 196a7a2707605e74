"""Schemas of the input extracts and of the job outputs.

Inputs are read with these schemas so that column types never depend on
inference and so that Spark reads only the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


VIEW_LIST = _struct(("line", S))

NODE = _struct(("nodeValue", S))
CELL = _struct(("conversionPathValue", T.ArrayType(NODE)), ("primitiveValue", S))
MCF_PAGES = _struct(
    ("nextLink", S),
    ("totalResults", L),
    ("rows", T.ArrayType(T.ArrayType(CELL))),
    ("view_id", S),
    ("ga_date", D),
    ("page", I),
    ("fetched_at", TS),
)

CONVERSION_PATHS = _struct(
    ("source_path", S),
    ("medium_path", S),
    ("campaign_path", S),
    ("transaction_id", S),
    ("website", S),
    ("ga_date", D),
    ("row_seq", L),
)

CHANNEL_CREDITS = _struct(
    ("ga_date", D),
    ("website", S),
    ("transaction_id", S),
    ("source", S),
    ("medium", S),
    ("campaign", S),
    ("revenue_proportion", T.DecimalType(6, 5)),
)

BOOKING_OFFENSES = _struct(
    ("inmate_number", L),
    ("last_nm", S),
    ("first_nm", S),
    ("mid_nm", S),
    ("booking_number", L),
    ("in_date", TS),
    ("out_date", TS),
    ("offense_number", I),
    ("offense_date", TS),
    ("court_code", S),
    ("court_name", S),
    ("disposition", S),
    ("date_of_dispo", TS),
    ("offense_notes", S),
    ("sentence_start_date", TS),
    ("sent_prj_cmp_dt", TS),
    ("sentence_end_date", TS),
    ("billing_start_date", TS),
    ("billing_end_date", TS),
)

CUSTODY_SEGMENTS = _struct(
    ("booking_number", L),
    ("credit_arrive_dt", TS),
    ("credit_release_dt", TS),
    ("release_type", S),
)

INMATE_OFFENSES = _struct(
    ("inmate_number", L),
    ("last_nm", S),
    ("first_nm", S),
    ("mid_nm", S),
    ("bdate", D),
    ("gender", S),
    ("location", S),
    ("category1", S),
    ("offense", S),
    ("court", S),
    ("disposition", S),
    ("date_of_dispo", TS),
    ("scheduled_cmp_dt", TS),
)

REPORT_REQUESTS = _struct(
    ("request_id", L),
    ("courts", S),
    ("locations", S),
    ("range_start", D),
    ("range_end", D),
    ("requested_at", TS),
)

TABLES = {
    "view_list": VIEW_LIST,
    "mcf_pages": MCF_PAGES,
    "conversion_paths": CONVERSION_PATHS,
    "booking_offenses": BOOKING_OFFENSES,
    "custody_segments": CUSTODY_SEGMENTS,
    "inmate_offenses": INMATE_OFFENSES,
    "inmate_offenses_later": INMATE_OFFENSES,
    "report_requests": REPORT_REQUESTS,
}

# Columns of an offense row that identify its custody days: every booking_offenses
# column except in_date (rows that differ only in booking time share their days).
OFFENSE_DAY_KEYS = [f.name for f in BOOKING_OFFENSES.fields if f.name != "in_date"]

# Column order of the day-level hold tables.
HOLD_DAY_COLUMNS = [
    "inmate_number", "last_nm", "first_nm", "mid_nm", "booking_number", "booking_day", "out_date",
    "offense_number", "offense_date", "court_code", "court_name", "disposition", "date_of_dispo",
    "offense_notes", "sentence_start_date", "sent_prj_cmp_dt", "sentence_end_date",
    "billing_start_date", "billing_end_date",
]

# Offense timestamps the hold-day table keeps as calendar dates.
HOLD_DATE_COLUMNS = [
    "offense_date", "sentence_start_date", "sent_prj_cmp_dt", "sentence_end_date",
    "billing_start_date", "billing_end_date",
]

INMATE_OFFENSE_COLUMNS = [f.name for f in INMATE_OFFENSES.fields]
