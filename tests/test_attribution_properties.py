"""Random paths checked against a brute-force model of the position rules."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

from ledgerline.operators.attribution import position_attribution
from ledgerline.schemas import CONVERSION_PATHS

# The paths below are random and made up for the tests.
DIRECT = ("(direct)", "(none)", "(unavailable)")
CHANNELS = [("s1", "m1", "c1"), ("s2", "m1", "c2"), ("s3", "m2", "c1"), ("s/4", "m3", "c3"), DIRECT]
DAY = dt.date(2025, 6, 1)


def brute_force(rows):
    """Credit per (site, day, id, source, medium, campaign), from the rules as stated."""
    firsts = {}
    for src, med, cmp_, tid, site, day, seq in rows:
        if tid == "(not set)":
            continue
        key = (site, day, tid)
        if key not in firsts or seq < firsts[key][0]:
            firsts[key] = (seq, src, med, cmp_)
    out = Counter()
    for (site, day, tid), (_, src, med, cmp_) in firsts.items():
        cells = ["" if c == "/" else c for c in (src, med, cmp_)]
        parts = [c.split(" > ") for c in cells]
        n = min(len(p) for p in parts)
        keys = ["/".join(p[i] for p in parts) for i in range(n)]
        kept = [k for k in keys if k != "/".join(DIRECT)] or keys
        n = len(kept)
        share = defaultdict(Fraction)
        last_holder = kept[-1]
        for i, k in enumerate(kept):
            if n == 1:
                share[k] += 1
            elif n == 2:
                share[k] += Fraction(3, 7) if i == 0 else Fraction(4, 7)
            else:
                share[k] += Fraction(3, 10) if i == 0 else Fraction(4, 10) if i == n - 1 else Fraction(3, 10) / (n - 2)
        out_id = "" if tid == "/" else tid
        for k, v in share.items():
            units = v * 100000
            whole, rest = divmod(units.numerator, units.denominator)
            if 2 * rest > units.denominator or (2 * rest == units.denominator and k == last_holder):
                whole += 1
            a, b, c = k.split("/")[:3]
            out[(day, site, out_id, a, b, c, Decimal(whole) / Decimal(100000))] += 1
    return out


def random_rows(seed, count=300):
    rnd = random.Random(seed)
    rows = []
    for i in range(count):
        n = rnd.choice([1, 1, 2, 3, 4, 5, 8, 34, 35])
        touches = [rnd.choice(CHANNELS) for _ in range(n)]
        cols = [" > ".join(t[j] for t in touches) for j in range(3)]
        if rnd.random() < 0.1:
            cols[1] = " > ".join(t[1] for t in touches[:-1]) or "m1"
        tid = rnd.choice([f"T{rnd.randrange(60)}", None, "(not set)", "/"])
        rows.append((*cols, tid, rnd.choice(["a.example", "b.example"]), DAY + dt.timedelta(days=rnd.randrange(3)), i + 1))
    return rows


def spark_credits(spark, rows, partitions=None):
    df = spark.createDataFrame(rows, CONVERSION_PATHS)
    if partitions:
        df = df.repartition(partitions)
    out = position_attribution(df).collect()
    return Counter((r.ga_date, r.website, r.transaction_id, r.source, r.medium, r.campaign, r.revenue_proportion.normalize()) for r in out)


def normalized(counter):
    return Counter({k[:-1] + (k[-1].normalize(),): v for k, v in counter.items()})


def test_random_paths_match_brute_force(spark):
    for seed in range(3):
        rows = random_rows(seed)
        assert spark_credits(spark, rows) == normalized(brute_force(rows)), seed


def test_direct_touches_change_nothing_when_others_exist(spark):
    rnd = random.Random(7)
    plain, padded = [], []
    for i in range(200):
        touches = [rnd.choice(CHANNELS[:4]) for _ in range(rnd.randint(1, 6))]
        with_direct = list(touches)
        for _ in range(rnd.randint(1, 4)):
            with_direct.insert(rnd.randrange(len(with_direct) + 1), DIRECT)
        for target, path in ((plain, touches), (padded, with_direct)):
            target.append((*[" > ".join(t[j] for t in path) for j in range(3)], f"T{i}", "a.example", DAY, i + 1))
    assert spark_credits(spark, plain) == spark_credits(spark, padded)


def test_partition_count_does_not_matter(spark, small_dir):
    paths = spark.read.parquet(f"{small_dir}/conversion_paths.parquet")
    one = Counter(map(tuple, position_attribution(paths.repartition(1)).collect()))
    many = Counter(map(tuple, position_attribution(paths.repartition(13)).collect()))
    assert one == many
