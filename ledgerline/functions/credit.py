"""Position-based credit arithmetic.

Shares are fractions with small integer numerators and denominators, so they
are computed exactly in integer units of 0.00001 and rounded once. An exact
half rounds up only for the channel that holds the path's last touch and down
otherwise, the way float-built weights fall on either side of the half.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.settings import FIRST_UNITS, LAST_UNITS, MIDDLE_UNITS, UNITS_PER_ONE


@dataclass(frozen=True)
class PositionWeights:
    """Shares of the first touch, of all middle touches together and of the last touch,
    in units of 0.00001."""

    first: int = FIRST_UNITS
    middle: int = MIDDLE_UNITS
    last: int = LAST_UNITS

    def __post_init__(self) -> None:
        if min(self.first, self.middle, self.last) < 0 or self.first + self.middle + self.last != UNITS_PER_ONE:
            raise ValueError("position weights must be non-negative and add up to 100000 units")
        if self.first + self.last == 0:
            raise ValueError("the first and last touches need a positive share")


DEFAULT_WEIGHTS = PositionWeights()


def touch_weight(position: Column, n: Column, w: PositionWeights = DEFAULT_WEIGHTS) -> Column:
    """Weight of the touch at 1-based ``position`` in a path of ``n`` touches.

    One touch takes everything; with two, the middle share is split between
    first and last in their ratio; otherwise each middle touch gets
    middle / (n - 2). Computed as (units / divisor) / 100000 from integers, so
    the double is the correctly rounded value of the exact fraction.
    """
    first_two = F.lit(float(w.first * UNITS_PER_ONE)) / F.lit(float(w.first + w.last))
    last_two = F.lit(float(w.last * UNITS_PER_ONE)) / F.lit(float(w.first + w.last))
    units = (
        F.when(n == 1, F.lit(float(UNITS_PER_ONE)))
        .when(n == 2, F.when(position == 1, first_two).otherwise(last_two))
        .when(position == 1, F.lit(float(w.first)))
        .when(position == n, F.lit(float(w.last)))
        .otherwise(F.lit(float(w.middle)) / (n - 2).cast("double"))
    )
    return units / F.lit(float(UNITS_PER_ONE))


def _fraction(first: Column, last: Column, middles: Column, n: Column, w: PositionWeights):
    """(whole units, numerator, denominator) of a channel's share."""
    f = first.cast("long")
    la = last.cast("long")
    k = middles.cast("long")
    ends = f * w.first + la * w.last
    base = F.when(n == 1, F.lit(UNITS_PER_ONE)).when(n == 2, F.lit(0)).otherwise(ends).cast("long")
    num = F.when(n == 1, F.lit(0)).when(n == 2, ends * UNITS_PER_ONE).otherwise(k * w.middle).cast("long")
    den = F.when(n == 1, F.lit(1)).when(n == 2, F.lit(w.first + w.last)).otherwise(n - 2).cast("long")
    return base, num, den


def channel_share(first: Column, last: Column, middles: Column, n: Column, w: PositionWeights = DEFAULT_WEIGHTS) -> Column:
    """Unrounded share (DOUBLE) of a channel holding the first touch (``first``),
    the last touch (``last``) and ``middles`` middle touches of an n-touch path:
    the exact fraction's numerator over its denominator, then / 100000."""
    base, num, den = _fraction(first, last, middles, n, w)
    total = base * den + num
    return total.cast("double") / den.cast("double") / F.lit(float(UNITS_PER_ONE))


def credit_units(first: Column, last: Column, middles: Column, n: Column, w: PositionWeights = DEFAULT_WEIGHTS) -> Column:
    """A channel's share rounded to 0.00001, as an integer number of units."""
    base, num, den = _fraction(first, last, middles, n, w)
    rem = F.pmod(num, den)
    whole = ((num - rem) / den).cast("long")
    twice = rem * 2
    round_up = (twice > den) | ((twice == den) & last.cast("boolean"))
    return base + whole + F.when(round_up, F.lit(1)).otherwise(F.lit(0)).cast("long")


def units_to_decimal(units: Column) -> Column:
    """Units of 0.00001 as DECIMAL(6,5)."""
    return (units.cast("decimal(11,0)") * F.lit(0.00001).cast("decimal(6,5)")).cast("decimal(6,5)")
