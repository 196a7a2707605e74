"""Random stays and releases checked against a direct day-by-day simulation."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from ledgerline.operators import holds as hd
from ledgerline.operators import intervals as iv
from ledgerline.schemas import BOOKING_OFFENSES, CUSTODY_SEGMENTS

# The bookings and segments below are random and made up for the tests.
AS_OF = dt.datetime(2016, 3, 1, 12, 0)
BASE = dt.datetime(2016, 1, 1)


def day(n, hour=0):
    return BASE + dt.timedelta(days=n, hours=hour)


def random_case(rnd, booking):
    start = rnd.randrange(0, 20)
    stay = (day(start, rnd.randrange(24)), day(start + rnd.randrange(0, 25), rnd.randrange(24)))
    segments = []
    for _ in range(rnd.randrange(0, 4)):
        a = rnd.randrange(-5, 45)
        r = a + rnd.randrange(0, 6)
        segments.append((booking, day(a, 8), day(r, 9), rnd.choice(["Temporary Release", "Court Appearance", "temporary release "])))
    if rnd.random() < 0.5:
        segments.append((booking, day(rnd.randrange(0, 45), 10), None, "Final Release"))
    return stay, segments


def simulate(stay, segments):
    first, last = stay[0].date(), stay[1].date()
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    filled = [(b, a, r or AS_OF, t) for b, a, r, t in segments]
    ordered = sorted(filled, key=lambda s: (s[1], s[2], s[3]))
    gaps = []
    for i, (_, _, rel, kind) in enumerate(ordered):
        if kind.rstrip(" ").upper() == "TEMPORARY RELEASE":
            nxt = ordered[i + 1][1].date() if i + 1 < len(ordered) else None
            gaps.append((rel.date(), nxt))
    if not gaps:
        return Counter(days), Counter(days)
    each = Counter(d for d in days for rel, nxt in gaps if d <= rel or (nxt is not None and d >= nxt))
    merged = Counter(d for d in days if all(d <= rel or (nxt is not None and d >= nxt) for rel, nxt in gaps))
    return each, merged


def test_gap_rules_match_simulation(spark):
    rnd = random.Random(11)
    offenses, segments, expected_each, expected_merged = [], [], Counter(), Counter()
    for booking in range(1, 120):
        stay, segs = random_case(rnd, booking)
        row = {f.name: None for f in BOOKING_OFFENSES.fields}
        row.update(inmate_number=booking, last_nm="X", first_nm="Y", booking_number=booking, offense_number=1,
                   in_date=stay[0], out_date=stay[1], billing_end_date=day(60))
        offenses.append(tuple(row[f.name] for f in BOOKING_OFFENSES.fields))
        segments.extend(segs)
        each, merged = simulate(stay, segs)
        expected_each.update({(booking, d): c for d, c in each.items()})
        expected_merged.update({(booking, d): c for d, c in merged.items()})
    spans = hd.offense_day_spans(spark.createDataFrame(offenses, BOOKING_OFFENSES), AS_OF)
    gaps = iv.release_gaps(spark.createDataFrame(segments, CUSTODY_SEGMENTS), AS_OF)
    got_each = Counter((r.booking_number, r.booking_day) for r in hd.day_rows(iv.exclude_gaps(spans, gaps)).collect())
    got_merged = Counter((r.booking_number, r.booking_day) for r in hd.day_rows(iv.exclude_gaps_merged(spans, gaps)).collect())
    assert got_each == expected_each
    assert got_merged == expected_merged
