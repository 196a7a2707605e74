"""Conversion-path expressions: path strings, touches and channel keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import col_of
from ledgerline.settings import DIRECT_CHANNEL

# Separator between the nodes of a path string.
NODE_SEPARATOR = " > "


def path_string(nodes: str | Column) -> Column:
    """Node values joined by ' > ', then every trailing ' ' and '>' removed.

    Trailing empty nodes therefore vanish and an empty list gives ''. A NULL
    list is taken as empty and a NULL node as ''.
    """
    joined = F.array_join(F.coalesce(col_of(nodes), F.array().cast("array<string>")), NODE_SEPARATOR, "")
    return F.rtrim(joined, F.lit(" >"))


def blank_slash(c: str | Column) -> Column:
    """A cell that is exactly '/' becomes ''; every other value is unchanged."""
    c = col_of(c)
    return F.when(c == "/", F.lit("")).otherwise(c)


def strip_slashes(c: str | Column) -> Column:
    """Every '/' removed from a path string."""
    return F.translate(col_of(c), "/", "")


def path_nodes(path: str | Column) -> Column:
    """The nodes of a path string; '' is one empty node."""
    return F.split(col_of(path), NODE_SEPARATOR, -1)


def touch_count(source: Column, medium: Column, campaign: Column) -> Column:
    """Touches of a path: its three node lists paired up to the shortest one."""
    return F.least(F.size(source), F.size(medium), F.size(campaign))


def channel_keys(source: Column, medium: Column, campaign: Column) -> Column:
    """For each touch, in order, its channel 'source/medium/campaign'."""
    n = touch_count(source, medium, campaign)
    return F.when(
        n > 0,
        F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.concat(F.get(source, i), F.lit("/"), F.get(medium, i), F.lit("/"), F.get(campaign, i)),
        ),
    ).otherwise(F.array().cast("array<string>"))


def drop_direct(keys: str | Column, direct: str = DIRECT_CHANNEL) -> Column:
    """Removes every direct-traffic touch unless nothing else would be left."""
    keys = col_of(keys)
    other = lambda k: k != F.lit(direct)
    return F.when(F.exists(keys, other), F.filter(keys, other)).otherwise(keys)


def channel_part(channel: str | Column, index: int) -> Column:
    """The index-th '/'-separated part of a channel key (0-based)."""
    return F.get(F.split(col_of(channel), "/", -1), F.lit(index))
