"""Reference SQL for the queries whose result SQL can state.

Each constant computes, in DuckDB over the input tables registered as views
under their own names, the rows the query of the same name returns. They are
written in a different shape from the Spark plans (a numbers join instead of
generated day sequences, per-touch numerators instead of per-channel flags,
EXISTS instead of semi joins) so that one mistake cannot pass both.
"""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMP '2026-01-15 12:00:00'"
DIRECT_SQL = "'(direct)/(none)/(unavailable)'"

# ------------------------------------------------------------------ attribution

_CREDITED_TOUCHES = """
kept AS (
  SELECT * FROM {table} WHERE transaction_id IS DISTINCT FROM '(not set)'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY website, ga_date, transaction_id ORDER BY row_seq) AS rn FROM kept
),
firsts AS (
  SELECT website, ga_date, transaction_id AS tx_key,
    CASE WHEN transaction_id = '/' THEN '' ELSE transaction_id END AS transaction_id,
    string_split({src}, ' > ') AS s, string_split({med}, ' > ') AS m, string_split({cmp}, ' > ') AS c
  FROM ranked WHERE rn = 1
),
touches AS (
  SELECT website, ga_date, tx_key, transaction_id, i, s[i] || '/' || m[i] || '/' || c[i] AS channel
  FROM (SELECT *, unnest(generate_series(1, least(len(s), len(m), len(c)))) AS i FROM firsts)
),
flagged AS (
  SELECT *, bool_or(channel <> {direct}) OVER (PARTITION BY website, ga_date, tx_key) AS has_other FROM touches
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY website, ga_date, tx_key ORDER BY i) AS pos,
    count(*) OVER (PARTITION BY website, ga_date, tx_key) AS n
  FROM flagged WHERE NOT has_other OR channel <> {direct}
)"""

_BLANKED = {
    "src": "CASE WHEN source_path = '/' THEN '' ELSE source_path END",
    "med": "CASE WHEN medium_path = '/' THEN '' ELSE medium_path END",
    "cmp": "CASE WHEN campaign_path = '/' THEN '' ELSE campaign_path END",
    "direct": DIRECT_SQL,
    "table": "conversion_paths",
}
_STRIPPED = {
    "src": "replace(source_path, '/', '')",
    "med": "replace(medium_path, '/', '')",
    "cmp": "replace(campaign_path, '/', '')",
    "direct": DIRECT_SQL,
    "table": "conversion_paths",
}

# Each touch's weight as a numerator over a per-path denominator, in units of 0.00001.
_CHANNEL_UNITS = """
weighted AS (
  SELECT *,
    CASE WHEN n = 1 THEN 100000
         WHEN n = 2 THEN (CASE WHEN pos = 1 THEN 3 ELSE 4 END) * 100000
         WHEN pos = 1 THEN 30000 * (n - 2)
         WHEN pos = n THEN 40000 * (n - 2)
         ELSE 30000 END AS w_num,
    CASE WHEN n = 1 THEN 1 WHEN n = 2 THEN 7 ELSE n - 2 END AS w_den
  FROM numbered
),
per_channel AS (
  SELECT website, ga_date, tx_key, transaction_id, channel,
    CAST(sum(w_num) AS BIGINT) AS num, max(w_den) AS den, bool_or(pos = n) AS has_last
  FROM weighted GROUP BY ALL
),
units AS (
  SELECT *, num // den + CASE WHEN 2 * (num % den) > den OR (2 * (num % den) = den AND has_last) THEN 1 ELSE 0 END AS units
  FROM per_channel
)"""

_CREDIT_SELECT = """
SELECT ga_date, website, transaction_id,
  split_part(channel, '/', 1) AS source, split_part(channel, '/', 2) AS medium, split_part(channel, '/', 3) AS campaign,
  CAST(CAST(units AS DECIMAL(18, 0)) / 100000 AS DECIMAL(6, 5)) AS revenue_proportion
FROM units"""

POSITION_ATTRIBUTION = "WITH " + _CREDITED_TOUCHES.format(**_BLANKED) + "," + _CHANNEL_UNITS + _CREDIT_SELECT

POSITION_ATTRIBUTION_STRIPPED = "WITH " + _CREDITED_TOUCHES.format(**_STRIPPED) + "," + _CHANNEL_UNITS + _CREDIT_SELECT

ROUND_CREDIT = (
    "WITH " + _CREDITED_TOUCHES.format(**_BLANKED) + "," + _CHANNEL_UNITS
    + "\nSELECT website, ga_date, transaction_id, channel,"
    " CAST(CAST(units AS DECIMAL(18, 0)) / 100000 AS DECIMAL(6, 5)) AS revenue_proportion FROM units"
)

SUM_CHANNEL_CREDIT = (
    "WITH " + _CREDITED_TOUCHES.format(**_BLANKED) + "," + _CHANNEL_UNITS
    + "\nSELECT website, ga_date, transaction_id, channel, CAST(num AS DOUBLE) / den / 100000 AS share FROM units"
)

POSITION_WEIGHTS = (
    "WITH " + _CREDITED_TOUCHES.format(**_BLANKED) + "," + _CHANNEL_UNITS
    + "\nSELECT website, ga_date, transaction_id, CAST(pos AS INTEGER) AS position, CAST(n AS INTEGER) AS n, channel,"
    " CAST(w_num AS DOUBLE) / w_den / 100000 AS weight FROM weighted"
)

CHANNEL_CREDIT_TOTALS = (
    "WITH credits AS (" + POSITION_ATTRIBUTION + ")\n"
    "SELECT website, source, medium, campaign, CAST(sum(revenue_proportion) AS DECIMAL(18, 5)) AS credited,"
    " CAST(count(*) AS BIGINT) AS transactions FROM credits GROUP BY ALL"
)

DAILY_CHANNEL_CREDITS = (
    "WITH credits AS (" + POSITION_ATTRIBUTION + ")\n"
    "SELECT ga_date, website, source, medium, campaign, CAST(sum(revenue_proportion) AS DECIMAL(18, 5)) AS credited,"
    " CAST(count(*) AS BIGINT) AS credit_rows FROM credits GROUP BY ALL"
)

FIRST_PER_TRANSACTION = """
SELECT website, ga_date, transaction_id, row_seq, source_path, medium_path, campaign_path
FROM (
  SELECT *, row_number() OVER (PARTITION BY website, ga_date, transaction_id ORDER BY row_seq) AS rn
  FROM conversion_paths WHERE transaction_id IS DISTINCT FROM '(not set)'
) WHERE rn = 1"""

DUPLICATE_TRANSACTIONS = """
SELECT website, ga_date, transaction_id, CAST(count(*) AS BIGINT) AS reports,
  CAST(count(DISTINCT (source_path, medium_path, campaign_path)) AS BIGINT) AS distinct_paths,
  min(row_seq) AS first_seq
FROM conversion_paths WHERE transaction_id IS DISTINCT FROM '(not set)'
GROUP BY ALL HAVING count(*) >= 2"""

CROSS_DAY_TRANSACTIONS = """
SELECT website, transaction_id, CAST(count(DISTINCT ga_date) AS BIGINT) AS days, min(ga_date) AS first_date, max(ga_date) AS last_date
FROM conversion_paths WHERE transaction_id IS NOT NULL AND transaction_id <> '(not set)'
GROUP BY ALL HAVING count(DISTINCT ga_date) >= 2"""

MISMATCHED_PATH_LENGTHS = """
SELECT website, ga_date, row_seq, transaction_id, s AS source_nodes, m AS medium_nodes, c AS campaign_nodes
FROM (
  SELECT DISTINCT ON (website, ga_date, row_seq) website, ga_date, row_seq, transaction_id,
    CAST(len(string_split(source_path, ' > ')) AS INTEGER) AS s,
    CAST(len(string_split(medium_path, ' > ')) AS INTEGER) AS m,
    CAST(len(string_split(campaign_path, ' > ')) AS INTEGER) AS c
  FROM conversion_paths
) WHERE NOT (s = m AND m = c)"""

LATE_PAGES = """
SELECT view_id, ga_date, page, fetched_at, CAST(date_diff('day', ga_date, CAST(fetched_at AS DATE)) AS INTEGER) AS days_late
FROM (SELECT view_id, ga_date, page, min(fetched_at) AS fetched_at FROM mcf_pages GROUP BY ALL)
WHERE date_diff('day', ga_date, CAST(fetched_at AS DATE)) > 1"""

DROP_EMPTY_PAGES = """
SELECT DISTINCT view_id, ga_date, page, CAST(len(rows) AS INTEGER) AS n_rows, totalResults AS total_results
FROM mcf_pages WHERE rows IS NOT NULL AND len(rows) > 0"""

_SITES = """
sites AS (
  SELECT split_part(line, ';', 1) AS website, split_part(line, ';', 2) AS view_id
  FROM view_list WHERE line <> '' AND contains(line, ';')
)"""

READ_SITES = "WITH " + _SITES + "\nSELECT website, view_id FROM sites"

SITE_DAY_GRID = (
    "WITH " + _SITES + "\nSELECT website, view_id, CAST(d AS DATE) AS ga_date FROM sites,"
    " generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS g(d)"
)

MISSING_SITE_DAYS = (
    "WITH " + _SITES + "\nSELECT DISTINCT website, view_id, CAST(d AS DATE) AS ga_date FROM sites,"
    " generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS g(d)"
    " WHERE NOT EXISTS (SELECT 1 FROM mcf_pages p WHERE p.view_id = sites.view_id AND p.ga_date = CAST(d AS DATE))"
)

INCOMPLETE_SITE_DAYS = """
SELECT view_id, ga_date, max(totalResults) AS total_results, CAST(count(*) AS INTEGER) AS pages_saved,
  CAST(sum(coalesce(len(rows), 0)) AS BIGINT) AS rows_saved
FROM (SELECT DISTINCT ON (view_id, ga_date, page) * FROM mcf_pages)
GROUP BY ALL HAVING sum(coalesce(len(rows), 0)) < max(totalResults)"""

# ------------------------------------------------------------------ hold days

_OFFENSE_COLS = (
    "inmate_number, last_nm, first_nm, mid_nm, booking_number, booking_day, out_date, offense_number, offense_date,"
    " court_code, court_name, disposition, date_of_dispo, offense_notes, sentence_start_date, sent_prj_cmp_dt,"
    " sentence_end_date, billing_start_date, billing_end_date"
)

_DAYS = f"""
filled AS (
  SELECT * REPLACE (coalesce(out_date, {AS_OF_SQL}) AS out_date, coalesce(billing_end_date, {AS_OF_SQL}) AS billing_end_date)
  FROM booking_offenses
),
expanded AS (
  SELECT f.*, CAST(f.in_date AS DATE) + CAST(n.i AS INTEGER) AS booking_day
  FROM filled f JOIN range(0, 10000) n(i)
    ON CAST(f.in_date AS DATE) + CAST(n.i AS INTEGER) <= CAST(f.out_date AS DATE)
),
days AS (SELECT DISTINCT {_OFFENSE_COLS} FROM expanded)"""

_GAPS = f"""
segs AS (SELECT *, coalesce(credit_release_dt, {AS_OF_SQL}) AS rel FROM custody_segments),
neighbours AS (
  SELECT *,
    CASE WHEN booking_number IS NOT NULL THEN lag(rel) OVER w END AS prev_rel,
    CASE WHEN booking_number IS NOT NULL THEN lead(credit_arrive_dt) OVER w END AS nxt
  FROM segs
  WINDOW w AS (PARTITION BY booking_number ORDER BY credit_arrive_dt NULLS FIRST, rel NULLS FIRST, release_type NULLS FIRST)
),
gaps AS (
  SELECT CAST(prev_rel AS DATE) AS previous_credit_released, booking_number, CAST(credit_arrive_dt AS DATE) AS credit_arrive_dt,
    CAST(rel AS DATE) AS credit_release_dt, release_type, CAST(nxt AS DATE) AS next_credit_arrived
  FROM neighbours WHERE upper(rtrim(release_type)) = 'TEMPORARY RELEASE'
)"""

_EXCLUDED = """
excluded AS (
  SELECT d.* FROM days d LEFT JOIN gaps g ON d.booking_number = g.booking_number
  WHERE g.booking_number IS NULL OR d.booking_day <= g.credit_release_dt
     OR (g.next_credit_arrived IS NOT NULL AND d.booking_day >= g.next_credit_arrived)
)"""

_EXCLUDED_MERGED = """
excluded AS (
  SELECT d.* FROM days d
  WHERE NOT EXISTS (
    SELECT 1 FROM gaps g WHERE g.booking_number = d.booking_number AND d.booking_day > g.credit_release_dt
      AND (g.next_credit_arrived IS NULL OR d.booking_day < g.next_credit_arrived)
  )
)"""

_PR = "'[^A-Za-z][Pp]/?[Rr]([^A-Za-z]|$)|^[Pp]/?[Rr][^A-Za-z]'"
_PR_BARE = "'(^|[^A-Za-z])[Pp]/?[Rr]([^A-Za-z]|$)'"


def _eligibility(pr_pattern: str | None, guarded: bool) -> str:
    case_2b = "upper(rtrim(disposition)) = 'SEN' AND " if guarded else ""
    notes = "replace(replace(offense_notes, chr(13), ' '), chr(10), ' ')" if pr_pattern else "offense_notes"
    pr_test = (
        f"""(NOT coalesce(regexp_matches(offense_notes, {pr_pattern}), false)
         OR booking_day BETWEEN CAST(billing_start_date AS DATE) AND CAST(billing_end_date AS DATE))"""
        if pr_pattern
        else "TRUE"
    )
    return f"""
cleaned AS (SELECT * REPLACE ({notes} AS offense_notes) FROM excluded),
eligible AS (
  SELECT * FROM cleaned
  WHERE {pr_test}
    AND ((disposition IS NOT NULL AND rtrim(disposition) = ''
          AND booking_day BETWEEN CAST(coalesce(offense_date, billing_start_date) AS DATE) AND CAST(billing_end_date AS DATE))
      OR (upper(rtrim(disposition)) = 'SEN'
          AND booking_day BETWEEN CAST(sentence_start_date AS DATE) AND CAST(coalesce(sent_prj_cmp_dt, billing_end_date) AS DATE))
      OR ({case_2b}booking_day BETWEEN CAST(offense_date AS DATE) AND CAST(coalesce(date_of_dispo, sentence_start_date) AS DATE))
      OR (disposition IS NOT NULL AND rtrim(disposition) <> '' AND upper(rtrim(disposition)) <> 'SEN'
          AND booking_day BETWEEN CAST(offense_date AS DATE) AND CAST(date_of_dispo AS DATE)))
)"""


_HOLD_SELECT = """
SELECT inmate_number, last_nm, first_nm, mid_nm, booking_number, booking_day, out_date, offense_number,
  CAST(offense_date AS DATE) AS offense_date, court_code, court_name, disposition, date_of_dispo, offense_notes,
  CAST(sentence_start_date AS DATE) AS sentence_start_date, CAST(sent_prj_cmp_dt AS DATE) AS sent_prj_cmp_dt,
  CAST(sentence_end_date AS DATE) AS sentence_end_date, CAST(billing_start_date AS DATE) AS billing_start_date,
  CAST(billing_end_date AS DATE) AS billing_end_date
FROM eligible"""

DISTINCT_DAYS = "WITH " + _DAYS + "\nSELECT * FROM days"

RELEASE_GAPS = "WITH " + _GAPS + "\nSELECT * FROM gaps"

EXCLUDE_GAPS = "WITH " + _DAYS + "," + _GAPS + "," + _EXCLUDED + "\nSELECT * FROM excluded"

EXCLUDE_GAPS_MERGED = "WITH " + _DAYS + "," + _GAPS + "," + _EXCLUDED_MERGED + "\nSELECT * FROM excluded"

HOLD_DAYS = "WITH " + _DAYS + "," + _GAPS + "," + _EXCLUDED + "," + _eligibility(_PR, False) + _HOLD_SELECT

HOLD_DAYS_CORRECTED = (
    "WITH " + _DAYS + "," + _GAPS + "," + _EXCLUDED_MERGED + "," + _eligibility(_PR_BARE, True) + _HOLD_SELECT
)

FILTER_DISPOSITION = "WITH " + _DAYS + ", excluded AS (SELECT * FROM days)," + _eligibility(None, False) + "\nSELECT * FROM eligible"

FILTER_DISPOSITION_GUARDED = "WITH " + _DAYS + ", excluded AS (SELECT * FROM days)," + _eligibility(None, True) + "\nSELECT * FROM eligible"

FILTER_HOLDS = (
    "WITH holds AS (" + HOLD_DAYS + ")\nSELECT * FROM holds WHERE upper(rtrim(court_code)) IN ('SUPR', 'DIST')"
    " AND booking_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"
)

COUNT_HOLDS = (
    "WITH holds AS (" + HOLD_DAYS + ")\nSELECT upper(rtrim(court_code)) AS court_code, CAST(count(*) AS BIGINT) AS hold_rows,"
    " CAST(count(DISTINCT (inmate_number, booking_day)) AS BIGINT) AS inmate_days,"
    " CAST(count(DISTINCT inmate_number) AS BIGINT) AS inmates FROM holds GROUP BY 1"
)

DAILY_POPULATION_BY_COURT = (
    "WITH holds AS (" + HOLD_DAYS + ")\nSELECT upper(rtrim(court_code)) AS court_code, booking_day,"
    " CAST(count(DISTINCT inmate_number) AS BIGINT) AS inmates FROM holds"
    " WHERE court_code IS NOT NULL AND booking_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY 1, 2"
)

MENTIONS_RECOGNIZANCE = f"""
SELECT booking_number, offense_number, notes AS offense_notes,
  coalesce(regexp_matches(notes, {_PR}), false) AS is_pr, coalesce(regexp_matches(notes, {_PR_BARE}), false) AS is_pr_bare
FROM (SELECT *, replace(replace(offense_notes, chr(13), ' '), chr(10), ' ') AS notes FROM booking_offenses)"""

BOOKING_CUSTODY_DAYS = f"""
WITH filled AS (SELECT *, coalesce(out_date, {AS_OF_SQL}) AS out_filled FROM booking_offenses),
days AS (
  SELECT DISTINCT f.booking_number, CAST(f.in_date AS DATE) + CAST(n.i AS INTEGER) AS d
  FROM filled f JOIN range(0, 10000) n(i) ON CAST(f.in_date AS DATE) + CAST(n.i AS INTEGER) <= CAST(f.out_filled AS DATE)
)
SELECT booking_number, CAST(count(*) AS BIGINT) AS custody_days, min(d) AS first_day, max(d) AS last_day FROM days GROUP BY 1"""

STAY_VALIDATION = f"""
SELECT booking_number, offense_number, in_date, out_date, problem FROM (
  SELECT booking_number, offense_number, in_date, coalesce(out_date, {AS_OF_SQL}) AS out_date,
    CASE WHEN in_date IS NULL THEN 'no_start'
         WHEN CAST(in_date AS DATE) > CAST(coalesce(out_date, {AS_OF_SQL}) AS DATE) THEN 'reversed'
         WHEN date_diff('day', CAST(in_date AS DATE), CAST(coalesce(out_date, {AS_OF_SQL}) AS DATE)) + 1 > 10000 THEN 'over_limit'
    END AS problem
  FROM booking_offenses
) WHERE problem IS NOT NULL"""

# ------------------------------------------------------------------ roster

_ACTIVE = f"(upper(rtrim(o.disposition)) = 'SENTENCED' AND o.scheduled_cmp_dt >= {AS_OF_SQL})"
_PENDING = "(coalesce(rtrim(o.disposition), '') = '')"

EXCLUSIVE_ROSTER = f"""
SELECT * FROM inmate_offenses r
WHERE upper(rtrim(r.category1)) IN ('MAIN JAIL', 'WORK CENTER')
  AND EXISTS (
    SELECT 1 FROM inmate_offenses o WHERE o.inmate_number = r.inmate_number
      AND {_ACTIVE} AND upper(rtrim(o.court)) IN ('SUPR', 'DIST'))
  AND NOT EXISTS (
    SELECT 1 FROM inmate_offenses o WHERE o.inmate_number = r.inmate_number
      AND o.court IS NOT NULL AND upper(rtrim(o.court)) NOT IN ('SUPR', 'DIST')
      AND ({_ACTIVE} OR {_PENDING}))"""

ACTIVE_SENTENCE_SEMI = f"""
SELECT * FROM inmate_offenses r
WHERE EXISTS (
  SELECT 1 FROM inmate_offenses o WHERE o.inmate_number = r.inmate_number
    AND {_ACTIVE} AND upper(rtrim(o.court)) IN ('SUPR', 'DIST'))"""

SPLIT_TO_ROWS = """
SELECT request_id, list, CAST(id AS INTEGER) AS id, data FROM (
  SELECT request_id, 'courts' AS list, generate_subscripts(t, 1) AS id, unnest(t) AS data
  FROM (SELECT request_id, CASE WHEN courts IS NULL THEN [NULL] ELSE string_split(rtrim(courts), ',') END AS t FROM report_requests)
  UNION ALL
  SELECT request_id, 'locations', generate_subscripts(t, 1), unnest(t)
  FROM (SELECT request_id, CASE WHEN locations IS NULL THEN [NULL] ELSE string_split(rtrim(locations), ',') END AS t FROM report_requests)
)"""

INMATE_COURT_SUMMARY = f"""
SELECT inmate_number, upper(rtrim(court)) AS court,
  CAST(sum(CASE WHEN {_ACTIVE} THEN 1 ELSE 0 END) AS BIGINT) AS active,
  CAST(sum(CASE WHEN {_PENDING} THEN 1 ELSE 0 END) AS BIGINT) AS pending,
  CAST(sum(CASE WHEN NOT coalesce({_ACTIVE}, false) AND NOT {_PENDING} THEN 1 ELSE 0 END) AS BIGINT) AS closed
FROM inmate_offenses o GROUP BY 1, 2"""

COURT_CODE_VARIANTS = """
SELECT source, raw_code, upper(rtrim(raw_code)) AS normalized, CAST(count(*) AS BIGINT) AS rows FROM (
  SELECT 'booking_offenses' AS source, court_code AS raw_code FROM booking_offenses
  UNION ALL SELECT 'inmate_offenses', court FROM inmate_offenses
) GROUP BY 1, 2"""

# ------------------------------------------------------------------ more attribution

DROP_UNSET_TRANSACTIONS = "SELECT * FROM conversion_paths WHERE transaction_id IS DISTINCT FROM '(not set)'"

BLANK_SLASHES = """
SELECT CASE WHEN source_path = '/' THEN '' ELSE source_path END AS source_path,
  CASE WHEN medium_path = '/' THEN '' ELSE medium_path END AS medium_path,
  CASE WHEN campaign_path = '/' THEN '' ELSE campaign_path END AS campaign_path,
  CASE WHEN transaction_id = '/' THEN '' ELSE transaction_id END AS transaction_id, website, ga_date, row_seq
FROM conversion_paths"""

_CONVERSION_TOUCHES = f"""
conv AS (
  SELECT DISTINCT ON (website, ga_date, row_seq) website, ga_date, row_seq,
    string_split({_BLANKED['src']}, ' > ') AS s, string_split({_BLANKED['med']}, ' > ') AS m,
    string_split({_BLANKED['cmp']}, ' > ') AS c
  FROM conversion_paths
),
touches AS (
  SELECT website, ga_date, row_seq, i, s[i] AS source, m[i] AS medium, c[i] AS campaign,
    s[i] || '/' || m[i] || '/' || c[i] AS channel
  FROM (SELECT *, unnest(generate_series(1, least(len(s), len(m), len(c)))) AS i FROM conv)
)"""

ZIP_PATHS = (
    "WITH " + _CONVERSION_TOUCHES
    + "\nSELECT website, ga_date, row_seq, CAST(i AS INTEGER) AS position, source, medium, campaign, channel FROM touches"
)

DROP_DIRECT = (
    "WITH " + _CONVERSION_TOUCHES + f""",
flagged AS (SELECT *, bool_or(channel <> {DIRECT_SQL}) OVER (PARTITION BY website, ga_date, row_seq) AS has_other FROM touches),
kept_touches AS (SELECT * FROM flagged WHERE NOT has_other OR channel <> {DIRECT_SQL})
SELECT website, ga_date, row_seq,
  CAST(row_number() OVER (PARTITION BY website, ga_date, row_seq ORDER BY i) AS INTEGER) AS position, channel,
  CAST(count(*) OVER (PARTITION BY website, ga_date, row_seq) AS INTEGER) AS n_touches
FROM kept_touches"""
)

CREDIT_SUM_CHECK = (
    "WITH " + _CREDITED_TOUCHES.format(**_BLANKED) + "," + _CHANNEL_UNITS
    + """
SELECT website, ga_date, transaction_id, CAST(count(*) AS INTEGER) AS n_channels,
  CAST(CAST(sum(units) AS DECIMAL(18, 0)) / 100000 AS DECIMAL(10, 5)) AS share_sum,
  CAST(CAST(sum(units) AS DECIMAL(18, 0)) / 100000 - 1 AS DECIMAL(10, 5)) AS off_by
FROM units GROUP BY website, ga_date, tx_key, transaction_id"""
)

PATH_LENGTH_HISTOGRAM = (
    "WITH " + _CREDITED_TOUCHES.format(**_BLANKED)
    + """
SELECT website, CAST(n AS INTEGER) AS n_touches, CAST(count(*) AS BIGINT) AS transactions
FROM (SELECT DISTINCT website, ga_date, tx_key, n FROM numbered) GROUP BY 1, 2"""
)

TOP_CHANNELS_PER_SITE = (
    "WITH totals AS (" + CHANNEL_CREDIT_TOTALS + """)
SELECT website, CAST(r AS INTEGER) AS rank, source, medium, campaign, credited FROM (
  SELECT *, row_number() OVER (PARTITION BY website ORDER BY credited DESC, source, medium, campaign) AS r FROM totals
) WHERE r <= 10"""
)

_FLAT_PAGES = """
pages AS (SELECT DISTINCT ON (view_id, ga_date, page) * FROM mcf_pages WHERE rows IS NOT NULL),
offsets AS (
  SELECT *, coalesce(sum(len(rows)) OVER (PARTITION BY view_id, ga_date ORDER BY page
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM pages
),
cells AS (SELECT view_id, ga_date, off, unnest(rows) AS cell, generate_subscripts(rows, 1) AS pos FROM offsets),
page_rows AS (
  SELECT view_id, ga_date, CAST(off + pos AS BIGINT) AS row_seq,
    list_transform(cell[1].conversionPathValue, lambda x: x.nodeValue) AS source_nodes,
    list_transform(cell[2].conversionPathValue, lambda x: x.nodeValue) AS medium_nodes,
    list_transform(cell[3].conversionPathValue, lambda x: x.nodeValue) AS campaign_nodes,
    cell[4].primitiveValue AS transaction_id, cell[5].primitiveValue AS conversion_value
  FROM cells
),
flat AS (
  SELECT view_id, ga_date, row_seq,
    rtrim(coalesce(array_to_string(list_transform(source_nodes, lambda x: coalesce(x, '')), ' > '), ''), ' >') AS source_path,
    rtrim(coalesce(array_to_string(list_transform(medium_nodes, lambda x: coalesce(x, '')), ' > '), ''), ' >') AS medium_path,
    rtrim(coalesce(array_to_string(list_transform(campaign_nodes, lambda x: coalesce(x, '')), ' > '), ''), ' >') AS campaign_path,
    transaction_id
  FROM page_rows
)"""

PAGE_ROWS = "WITH " + _FLAT_PAGES + "\nSELECT * FROM page_rows"

FLATTEN_PATHS = "WITH " + _FLAT_PAGES + "\nSELECT * FROM flat"

_ETL_PATHS = _FLAT_PAGES + """,
listed AS (SELECT DISTINCT view_id FROM (""" + READ_SITES.replace("WITH ", "WITH ", 1) + """)),
site_paths AS (
  SELECT source_path, medium_path, campaign_path, transaction_id, view_id AS website, ga_date, row_seq FROM flat
  WHERE ga_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND view_id IN (SELECT view_id FROM listed)
)"""

ATTRIBUTION_ETL = (
    "WITH " + _ETL_PATHS + "," + _CREDITED_TOUCHES.format(**dict(_BLANKED, table="site_paths")) + "," + _CHANNEL_UNITS + ","
    + _SITES + """
SELECT u.ga_date, s.website, u.transaction_id,
  split_part(u.channel, '/', 1) AS source, split_part(u.channel, '/', 2) AS medium, split_part(u.channel, '/', 3) AS campaign,
  CAST(CAST(u.units AS DECIMAL(18, 0)) / 100000 AS DECIMAL(6, 5)) AS revenue_proportion
FROM units u JOIN sites s ON s.view_id = u.website"""
)

WEEKLY_CHANNEL_CREDITS = (
    "WITH credits AS (" + POSITION_ATTRIBUTION + """),
weekly AS (
  SELECT CAST(date_trunc('week', ga_date) AS DATE) AS week, website, source, medium, campaign,
    CAST(sum(revenue_proportion) AS DECIMAL(18, 5)) AS credited, CAST(count(*) AS BIGINT) AS credit_rows
  FROM credits GROUP BY ALL
)
SELECT week, website, source, medium, campaign, CAST(sum(now) AS DECIMAL(18, 5)) AS credited, CAST(sum(n) AS BIGINT) AS credit_rows,
  CASE WHEN week > (SELECT date_trunc('week', min(ga_date)) FROM conversion_paths) THEN CAST(sum(earlier) AS DECIMAL(18, 5)) END AS previous,
  CASE WHEN week > (SELECT date_trunc('week', min(ga_date)) FROM conversion_paths) THEN CAST(sum(now) - sum(earlier) AS DECIMAL(18, 5)) END AS change
FROM (
  SELECT week, website, source, medium, campaign, credited AS now, credit_rows AS n, 0 AS earlier FROM weekly
  UNION ALL
  SELECT CAST(week + INTERVAL 7 DAY AS DATE), website, source, medium, campaign, 0, 0, credited FROM weekly
)
WHERE week <= (SELECT date_trunc('week', max(ga_date)) FROM conversion_paths)
GROUP BY week, website, source, medium, campaign"""
)

# ------------------------------------------------------------------ more hold days

FILL_OPEN_ENDS = f"""
SELECT * REPLACE (coalesce(out_date, {AS_OF_SQL}) AS out_date, coalesce(billing_end_date, {AS_OF_SQL}) AS billing_end_date)
FROM booking_offenses"""

TRUNCATE_TO_DATE = f"""
SELECT inmate_number, booking_number, offense_number, in_date, coalesce(out_date, {AS_OF_SQL}) AS out_date,
  CAST(offense_date AS DATE) AS offense_date, date_of_dispo, CAST(sentence_start_date AS DATE) AS sentence_start_date,
  CAST(sent_prj_cmp_dt AS DATE) AS sent_prj_cmp_dt, CAST(sentence_end_date AS DATE) AS sentence_end_date,
  CAST(billing_start_date AS DATE) AS billing_start_date, CAST(coalesce(billing_end_date, {AS_OF_SQL}) AS DATE) AS billing_end_date
FROM booking_offenses"""

EXPAND_DAYS = "WITH " + _DAYS + "\nSELECT booking_number, offense_number, in_date, out_date, booking_day FROM expanded"

CLEAN_NOTES = """
SELECT booking_number, offense_number, replace(replace(offense_notes, chr(13), ' '), chr(10), ' ') AS offense_notes
FROM booking_offenses"""

FILTER_RECOGNIZANCE = (
    "WITH " + _DAYS + f""",
cleaned AS (SELECT * REPLACE (replace(replace(offense_notes, chr(13), ' '), chr(10), ' ') AS offense_notes) FROM days)
SELECT * FROM cleaned
WHERE NOT coalesce(regexp_matches(offense_notes, {_PR}), false)
   OR booking_day BETWEEN CAST(billing_start_date AS DATE) AND CAST(billing_end_date AS DATE)"""
)

_IN_YEAR = "booking_day BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'"

HOLD_COUNT_REPORT = (
    "WITH holds AS (" + HOLD_DAYS + f"""),
counts AS (
  SELECT upper(rtrim(court_code)) AS k, count(*) AS hold_rows, count(DISTINCT (inmate_number, booking_day)) AS inmate_days,
    count(DISTINCT inmate_number) AS inmates
  FROM holds WHERE upper(rtrim(court_code)) IN ('SUPR', 'DIST') AND {_IN_YEAR} GROUP BY 1
)
SELECT t.code AS court_code, CAST(coalesce(hold_rows, 0) AS BIGINT) AS hold_rows,
  CAST(coalesce(inmate_days, 0) AS BIGINT) AS inmate_days, CAST(coalesce(inmates, 0) AS BIGINT) AS inmates
FROM (VALUES ('SUPR'), ('DIST')) t(code) LEFT JOIN counts ON counts.k = upper(rtrim(t.code))"""
)

HOLD_COUNTS_BY_REQUEST = (
    "WITH holds AS (" + HOLD_DAYS + """),
tokens AS (
  SELECT DISTINCT request_id, upper(rtrim(t)) AS court_code, range_start, range_end
  FROM (SELECT request_id, range_start, range_end, unnest(string_split(rtrim(courts), ',')) AS t FROM report_requests WHERE courts IS NOT NULL)
  WHERE rtrim(t) <> ''
)
SELECT k.request_id, k.court_code, CAST(count(h.booking_day) AS BIGINT) AS hold_rows,
  CAST(count(DISTINCT CASE WHEN h.booking_day IS NOT NULL THEN (h.inmate_number, h.booking_day) END) AS BIGINT) AS inmate_days,
  CAST(count(DISTINCT h.inmate_number) AS BIGINT) AS inmates
FROM tokens k LEFT JOIN holds h
  ON upper(rtrim(h.court_code)) = k.court_code AND h.booking_day BETWEEN k.range_start AND k.range_end
GROUP BY 1, 2"""
)

AVERAGE_DAILY_POPULATION = (
    "WITH daily AS (" + DAILY_POPULATION_BY_COURT + """)
SELECT court_code, month, CAST(total AS DOUBLE) / (date_diff('day', month, last_day(month)) + 1) AS avg_daily, peak FROM (
  SELECT court_code, CAST(date_trunc('month', booking_day) AS DATE) AS month, sum(inmates) AS total,
    CAST(max(inmates) AS BIGINT) AS peak
  FROM daily GROUP BY 1, 2
)"""
)

PEAK_POPULATION_DAY = (
    "WITH daily AS (" + DAILY_POPULATION_BY_COURT + """)
SELECT court_code, booking_day AS peak_day, inmates FROM (
  SELECT *, row_number() OVER (PARTITION BY court_code ORDER BY inmates DESC, booking_day) AS r FROM daily
) WHERE r = 1"""
)

HOLD_DAYS_PER_INMATE = (
    "WITH holds AS (" + HOLD_DAYS + f""")
SELECT inmate_number, upper(rtrim(court_code)) AS court_code, CAST(count(DISTINCT booking_day) AS BIGINT) AS held_days,
  min(booking_day) AS first_day, max(booking_day) AS last_day
FROM holds WHERE court_code IS NOT NULL AND {_IN_YEAR} GROUP BY 1, 2"""
)

RELEASED_DAYS_PER_BOOKING = (
    "WITH " + _GAPS + f""",
filled AS (SELECT *, coalesce(out_date, {AS_OF_SQL}) AS out_filled FROM booking_offenses),
bdays AS (
  SELECT DISTINCT f.booking_number, CAST(f.in_date AS DATE) + CAST(n.i AS INTEGER) AS d
  FROM filled f JOIN range(0, 10000) n(i) ON CAST(f.in_date AS DATE) + CAST(n.i AS INTEGER) <= CAST(f.out_filled AS DATE)
),
released AS (
  SELECT DISTINCT b.booking_number, b.d FROM bdays b JOIN gaps g ON b.booking_number = g.booking_number
  WHERE b.d > g.credit_release_dt AND (g.next_credit_arrived IS NULL OR b.d < g.next_credit_arrived)
),
keys AS (SELECT DISTINCT booking_number FROM bdays WHERE booking_number IN (SELECT booking_number FROM gaps))
SELECT k.booking_number, CAST(count(r.d) AS BIGINT) AS released_days FROM keys k LEFT JOIN released r USING (booking_number)
GROUP BY 1"""
)

OPEN_CUSTODY = """
SELECT booking_number, min(inmate_number) AS inmate_number, min(CASE WHEN out_date IS NULL THEN in_date END) AS first_in,
  CAST(date_diff('day', CAST(min(CASE WHEN out_date IS NULL THEN in_date END) AS DATE), DATE '2026-01-15') + 1 AS INTEGER) AS days_held,
  CAST(count(DISTINCT offense_number) AS BIGINT) AS offenses
FROM booking_offenses GROUP BY 1 HAVING bool_or(out_date IS NULL)"""

# ------------------------------------------------------------------ more roster

LOCATION_FILTER = "SELECT * FROM inmate_offenses WHERE upper(rtrim(category1)) IN ('MAIN JAIL', 'WORK CENTER')"

IS_ACTIVE_SENTENCE = f"""
SELECT inmate_number, offense, court, disposition, scheduled_cmp_dt, coalesce({_ACTIVE}, false) AS is_active
FROM inmate_offenses o"""

IS_PENDING = f"SELECT inmate_number, offense, court, disposition, {_PENDING} AS is_pending FROM inmate_offenses o"

ROSTER_COUNTS_BY_LOCATION = (
    "WITH roster AS (" + EXCLUSIVE_ROSTER + """)
SELECT upper(rtrim(category1)) AS category1, CAST(count(DISTINCT inmate_number) AS BIGINT) AS inmates,
  CAST(count(*) AS BIGINT) AS offense_rows
FROM roster GROUP BY 1"""
)

BLOCKED_INMATES = f"""
SELECT o.inmate_number, list_sort(list(DISTINCT upper(rtrim(o.court)))) AS blocking_courts
FROM inmate_offenses o
WHERE o.inmate_number IS NOT NULL AND o.court IS NOT NULL AND upper(rtrim(o.court)) NOT IN ('SUPR', 'DIST')
  AND ({_ACTIVE} OR {_PENDING})
  AND EXISTS (
    SELECT 1 FROM inmate_offenses a WHERE a.inmate_number = o.inmate_number
      AND upper(rtrim(a.disposition)) = 'SENTENCED' AND a.scheduled_cmp_dt >= {AS_OF_SQL}
      AND upper(rtrim(a.court)) IN ('SUPR', 'DIST'))
GROUP BY 1"""

CURRENT_POPULATION_BY_LOCATION = f"""
WITH a AS (
  SELECT inmate_number, bool_or(coalesce({_ACTIVE}, false)) AS act FROM inmate_offenses o
  WHERE inmate_number IS NOT NULL GROUP BY 1
)
SELECT upper(rtrim(o.category1)) AS category1, CAST(count(DISTINCT o.inmate_number) AS BIGINT) AS inmates,
  CAST(count(DISTINCT CASE WHEN a.act THEN o.inmate_number END) AS BIGINT) AS active_inmates
FROM inmate_offenses o LEFT JOIN a USING (inmate_number) GROUP BY 1"""

REQUEST_TOKEN_VALIDATION = (
    "WITH tokens AS (" + SPLIT_TO_ROWS + """),
ranked AS (SELECT *, row_number() OVER (PARTITION BY request_id, list, upper(rtrim(data)) ORDER BY id) AS rn FROM tokens),
flagged AS (
  SELECT request_id, list, id, data,
    CASE WHEN data IS NULL THEN 'null'
         WHEN rtrim(data) = '' THEN 'empty'
         WHEN data LIKE ' %' OR data LIKE '% ' THEN 'spaces'
         WHEN length(data) > CASE WHEN list = 'courts' THEN 5 ELSE 17 END THEN 'too_long'
         WHEN rn > 1 THEN 'repeated' END AS problem
  FROM ranked
)
SELECT * FROM flagged WHERE problem IS NOT NULL"""
)

_REQUEST_ACTIVE = f"(upper(rtrim(o.disposition)) = 'SENTENCED' AND o.scheduled_cmp_dt >= {AS_OF_SQL})"

ROSTER_BY_REQUEST = f"""
WITH ct AS (
  SELECT request_id, upper(rtrim(t)) AS c
  FROM (SELECT request_id, unnest(string_split(rtrim(courts), ',')) AS t FROM report_requests WHERE courts IS NOT NULL)
),
lt AS (
  SELECT request_id, upper(rtrim(t)) AS c
  FROM (SELECT request_id, unnest(string_split(rtrim(locations), ',')) AS t FROM report_requests WHERE locations IS NOT NULL)
)
SELECT q.request_id, r.* FROM report_requests q, inmate_offenses r
WHERE r.inmate_number IS NOT NULL
  AND EXISTS (SELECT 1 FROM lt WHERE lt.request_id = q.request_id AND lt.c = upper(rtrim(r.category1)))
  AND EXISTS (
    SELECT 1 FROM inmate_offenses o, ct WHERE o.inmate_number = r.inmate_number AND ct.request_id = q.request_id
      AND {_REQUEST_ACTIVE} AND upper(rtrim(o.court)) = ct.c)
  AND NOT EXISTS (
    SELECT 1 FROM inmate_offenses o WHERE o.inmate_number = r.inmate_number AND o.court IS NOT NULL
      AND ({_REQUEST_ACTIVE} OR {_PENDING})
      AND NOT EXISTS (SELECT 1 FROM ct WHERE ct.request_id = q.request_id AND ct.c = upper(rtrim(o.court))))"""

# ------------------------------------------------------------------ money, corrections, models

CHANNEL_REVENUE = (
    "WITH " + _ETL_PATHS + "," + _CREDITED_TOUCHES.format(**dict(_BLANKED, table="site_paths")) + "," + _CHANNEL_UNITS + "," + _SITES + """,
first_values AS (
  SELECT p.view_id, p.ga_date, p.transaction_id, arg_min(coalesce(struct_pack(v := p.conversion_value), struct_pack(v := NULL)), p.row_seq).v AS value
  FROM page_rows p GROUP BY ALL
)
SELECT CAST(date_trunc('month', u.ga_date) AS DATE) AS month, s.website,
  split_part(u.channel, '/', 1) AS source, split_part(u.channel, '/', 2) AS medium, split_part(u.channel, '/', 3) AS campaign,
  CAST(sum(coalesce(TRY_CAST(f.value AS DECIMAL(18, 2)), 0) * CAST(u.units AS DECIMAL(12, 0))) / 100000 AS DECIMAL(28, 7)) AS revenue
FROM units u JOIN (SELECT DISTINCT website, view_id FROM sites) s ON s.view_id = u.website
JOIN first_values f ON f.view_id = u.website AND f.ga_date = u.ga_date AND f.transaction_id IS NOT DISTINCT FROM u.tx_key
GROUP BY ALL"""
)

_SEEN = "(SELECT * FROM mcf_pages WHERE fetched_at <= ga_date + INTERVAL 36 HOUR)"

CREDIT_CORRECTIONS = (
    "WITH correct AS (" + ATTRIBUTION_ETL + "), loaded AS (" + ATTRIBUTION_ETL.replace("FROM mcf_pages", "FROM " + _SEEN) + """)
SELECT 'add' AS change, * FROM (SELECT * FROM correct EXCEPT ALL SELECT * FROM loaded)
UNION ALL
SELECT 'remove' AS change, * FROM (SELECT * FROM loaded EXCEPT ALL SELECT * FROM correct)"""
)

ATTRIBUTION_MODEL_COMPARISON = (
    "WITH " + _CREDITED_TOUCHES.format(**_BLANKED) + """
SELECT website, channel,
  sum(CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN (CASE pos WHEN 1 THEN 3.0 ELSE 4.0 END) / 7 WHEN pos = 1 THEN 0.3 WHEN pos = n THEN 0.4
    ELSE 0.3::DOUBLE / (n - 2) END::DOUBLE) AS position_based,
  CAST(count(*) FILTER (pos = 1) AS BIGINT) AS first_touch, CAST(count(*) FILTER (pos = n) AS BIGINT) AS last_touch, sum(1::DOUBLE / n) AS linear
FROM numbered GROUP BY ALL"""
)

COURT_BED_DAYS = (
    "WITH held AS (SELECT DISTINCT inmate_number, booking_day, upper(rtrim(court_code)) AS court_code FROM (" + HOLD_DAYS + """) WHERE court_code IS NOT NULL),
shared AS (SELECT *, count(*) OVER (PARTITION BY inmate_number, booking_day) AS k FROM held)
SELECT CAST(date_trunc('month', booking_day) AS DATE) AS month, court_code, sum(1::DOUBLE / k) AS bed_days, CAST(count(*) FILTER (k = 1) AS BIGINT) AS sole_days
FROM shared GROUP BY ALL"""
)

# ------------------------------------------------------------------ spells in custody, day by day

_SPELLS = f"""
held AS (
  SELECT {{keys}}, out_date IS NULL AS is_open,
    unnest(generate_series(CAST(in_date AS DATE), CAST(coalesce(out_date, {AS_OF_SQL}) AS DATE), INTERVAL 1 DAY)) AS day
  FROM booking_offenses WHERE {{where}}
),
days AS (SELECT {{names}}, CAST(day AS DATE) AS day, bool_or(is_open) AS is_open FROM held GROUP BY ALL),
runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY {{names}} ORDER BY day) AS INTEGER) AS run FROM days),
spells AS (SELECT {{names}}, min(day) AS lo, max(day) AS hi, bool_or(is_open) AS is_open FROM runs GROUP BY {{names}}, run)"""

RETURN_TO_CUSTODY = (
    "WITH " + _SPELLS.format(keys="inmate_number", names="inmate_number", where="in_date IS NOT NULL") + """
SELECT CAST(date_trunc('month', a.hi) AS DATE) AS release_month, CAST(count(*) AS BIGINT) AS releases,
  CAST(count(*) FILTER (EXISTS (SELECT 1 FROM spells b WHERE b.inmate_number = a.inmate_number AND b.lo > a.hi AND b.lo <= a.hi + 365)) AS BIGINT) AS returned
FROM spells a WHERE NOT a.is_open AND a.hi <= DATE '2025-01-15' GROUP BY 1"""
)

STAY_LENGTH_BY_COURT = (
    "WITH " + _SPELLS.format(
        keys="upper(rtrim(court_code)) AS court_code, inmate_number", names="court_code, inmate_number", where="in_date IS NOT NULL AND court_code IS NOT NULL"
    ) + """,
lengths AS (SELECT court_code, CAST(hi - lo + 1 AS INTEGER) AS stay_days, is_open FROM spells),
ends AS (SELECT court_code, stay_days, CAST(count(*) AS BIGINT) AS ended FROM lengths WHERE NOT is_open GROUP BY ALL),
risks AS (
  SELECT e.court_code, e.stay_days, CAST(count(*) AS BIGINT) AS at_risk, e.ended
  FROM ends e JOIN lengths l ON l.court_code = e.court_code AND l.stay_days >= e.stay_days GROUP BY ALL
)
SELECT *, product(1 - ended::DOUBLE / at_risk) OVER (PARTITION BY court_code ORDER BY stay_days) AS still_held FROM risks"""
)

MOVABLE_BY_COURT_SET = f"""
WITH held AS (
  SELECT inmate_number, list_sort(list_distinct(list(upper(rtrim(court))))) AS courts
  FROM inmate_offenses o WHERE inmate_number IS NOT NULL AND court IS NOT NULL AND ({_ACTIVE} OR {_PENDING})
  GROUP BY 1 HAVING coalesce(bool_or({_ACTIVE}), false)
),
sets AS (SELECT courts, count(*) AS n FROM held GROUP BY 1)
SELECT s.courts, s.n, CAST(sum(t.n) AS BIGINT) FROM sets s JOIN sets t ON list_has_all(s.courts, t.courts) GROUP BY 1, 2"""

OFFENSE_HISTORY = """
WITH earlier AS (SELECT DISTINCT * FROM inmate_offenses), later AS (SELECT DISTINCT * FROM inmate_offenses_later)
SELECT *, TIMESTAMP '2026-01-15 12:00:00', NULL FROM (SELECT * FROM earlier INTERSECT SELECT * FROM later)
UNION ALL
SELECT *, TIMESTAMP '2026-01-15 12:00:00', TIMESTAMP '2026-01-29 12:00:00' FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
UNION ALL
SELECT *, TIMESTAMP '2026-01-29 12:00:00', NULL FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)"""

RECURRING_JOURNEYS = "WITH " + _CREDITED_TOUCHES.format(**_BLANKED) + """,
paths AS (SELECT website, ga_date, tx_key, list(channel ORDER BY pos) AS touches FROM numbered GROUP BY 1, 2, 3),
totals AS (SELECT website, count(*) AS paths FROM paths GROUP BY 1),
starts AS (SELECT *, unnest(generate_series(1, len(touches))) AS i FROM paths),
parts AS (
  SELECT DISTINCT website, ga_date, tx_key, touches[i:j] AS journey
  FROM (SELECT *, unnest(generate_series(i, len(touches))) AS j FROM starts)
)
SELECT website, journey, count(*) AS transactions FROM parts JOIN totals USING (website)
GROUP BY website, journey, paths HAVING count(*) >= 5 AND 100 * count(*) >= paths"""

ORACLES: dict[str, str] = {
    "position_attribution": POSITION_ATTRIBUTION,
    "position_attribution_stripped": POSITION_ATTRIBUTION_STRIPPED,
    "round_credit": ROUND_CREDIT,
    "sum_channel_credit": SUM_CHANNEL_CREDIT,
    "position_weights": POSITION_WEIGHTS,
    "channel_credit_totals": CHANNEL_CREDIT_TOTALS,
    "daily_channel_credits": DAILY_CHANNEL_CREDITS,
    "first_per_transaction": FIRST_PER_TRANSACTION,
    "duplicate_transactions": DUPLICATE_TRANSACTIONS,
    "cross_day_transactions": CROSS_DAY_TRANSACTIONS,
    "mismatched_path_lengths": MISMATCHED_PATH_LENGTHS,
    "late_pages": LATE_PAGES,
    "drop_empty_pages": DROP_EMPTY_PAGES,
    "read_sites": READ_SITES,
    "site_day_grid": SITE_DAY_GRID,
    "missing_site_days": MISSING_SITE_DAYS,
    "incomplete_site_days": INCOMPLETE_SITE_DAYS,
    "distinct_days": DISTINCT_DAYS,
    "release_gaps": RELEASE_GAPS,
    "exclude_gaps": EXCLUDE_GAPS,
    "exclude_gaps_merged": EXCLUDE_GAPS_MERGED,
    "hold_days": HOLD_DAYS,
    "hold_days_corrected": HOLD_DAYS_CORRECTED,
    "filter_disposition": FILTER_DISPOSITION,
    "filter_disposition_guarded": FILTER_DISPOSITION_GUARDED,
    "filter_holds": FILTER_HOLDS,
    "count_holds": COUNT_HOLDS,
    "daily_population_by_court": DAILY_POPULATION_BY_COURT,
    "mentions_recognizance": MENTIONS_RECOGNIZANCE,
    "booking_custody_days": BOOKING_CUSTODY_DAYS,
    "stay_validation": STAY_VALIDATION,
    "exclusive_roster": EXCLUSIVE_ROSTER,
    "active_sentence_semi": ACTIVE_SENTENCE_SEMI,
    "split_to_rows": SPLIT_TO_ROWS,
    "inmate_court_summary": INMATE_COURT_SUMMARY,
    "court_code_variants": COURT_CODE_VARIANTS,
    "drop_unset_transactions": DROP_UNSET_TRANSACTIONS,
    "blank_slashes": BLANK_SLASHES,
    "zip_paths": ZIP_PATHS,
    "drop_direct": DROP_DIRECT,
    "credit_sum_check": CREDIT_SUM_CHECK,
    "path_length_histogram": PATH_LENGTH_HISTOGRAM,
    "top_channels_per_site": TOP_CHANNELS_PER_SITE,
    "page_rows": PAGE_ROWS,
    "flatten_paths": FLATTEN_PATHS,
    "attribution_etl": ATTRIBUTION_ETL,
    "fill_open_ends": FILL_OPEN_ENDS,
    "truncate_to_date": TRUNCATE_TO_DATE,
    "expand_days": EXPAND_DAYS,
    "clean_notes": CLEAN_NOTES,
    "filter_recognizance": FILTER_RECOGNIZANCE,
    "hold_count_report": HOLD_COUNT_REPORT,
    "hold_counts_by_request": HOLD_COUNTS_BY_REQUEST,
    "average_daily_population": AVERAGE_DAILY_POPULATION,
    "peak_population_day": PEAK_POPULATION_DAY,
    "hold_days_per_inmate": HOLD_DAYS_PER_INMATE,
    "released_days_per_booking": RELEASED_DAYS_PER_BOOKING,
    "open_custody": OPEN_CUSTODY,
    "location_filter": LOCATION_FILTER,
    "is_active_sentence": IS_ACTIVE_SENTENCE,
    "is_pending": IS_PENDING,
    "roster_counts_by_location": ROSTER_COUNTS_BY_LOCATION,
    "blocked_inmates": BLOCKED_INMATES,
    "current_population_by_location": CURRENT_POPULATION_BY_LOCATION,
    "request_token_validation": REQUEST_TOKEN_VALIDATION,
    "roster_by_request": ROSTER_BY_REQUEST,
    "weekly_channel_credits": WEEKLY_CHANNEL_CREDITS,
    "attribution_etl_resume": ATTRIBUTION_ETL,
    "channel_revenue": CHANNEL_REVENUE,
    "credit_corrections": CREDIT_CORRECTIONS,
    "attribution_model_comparison": ATTRIBUTION_MODEL_COMPARISON,
    "court_bed_days": COURT_BED_DAYS,
    "return_to_custody": RETURN_TO_CUSTODY,
    "stay_length_by_court": STAY_LENGTH_BY_COURT,
    "movable_by_court_set": MOVABLE_BY_COURT_SET,
    "offense_history": OFFENSE_HISTORY,
    "recurring_journeys": RECURRING_JOURNEYS,
}
