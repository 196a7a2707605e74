"""Run parameters shared by the jobs.

Each job takes its parameters as keyword arguments; these are the defaults of
the standard run: the custody extract's clock time, the reporting year and the
court and facility lists of the standing court report.
"""

from __future__ import annotations

import datetime as dt

# Clock time of the custody extracts: open stays and open billing periods end here.
AS_OF = dt.datetime(2026, 1, 15, 12, 0, 0)

# Clock time of the roster extract that followed.
LATER_AS_OF = dt.datetime(2026, 1, 29, 12, 0, 0)

# Reporting period of the attribution job and of the court reports, both ends included.
REPORT_START = dt.date(2025, 1, 1)
REPORT_END = dt.date(2025, 12, 31)

# Parameter lists of the standing court report, as a user types them.
COURTS = "SUPR,DIST"
LOCATIONS = "MAIN JAIL,WORK CENTER"

# A stay is cut after this many calendar days (the extract's day-number table).
MAX_STAY_DAYS = 10_000

# Position-based model: shares of the first touch, all middle touches, the last touch,
# in units of 0.00001 (they must add up to 100000).
FIRST_UNITS = 30_000
MIDDLE_UNITS = 30_000
LAST_UNITS = 40_000
UNITS_PER_ONE = 100_000

# The channel of direct traffic, dropped from a path unless nothing else is left.
DIRECT_CHANNEL = "(direct)/(none)/(unavailable)"

# Transaction id the analytics service reports when none was recorded.
UNSET_TRANSACTION = "(not set)"
