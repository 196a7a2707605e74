"""How much sales depend on each channel, from a Markov chain of buyers' moves.

The chain goes from touch to touch and ends with the sale; a move's probability is its share of
all observed moves from the same channel. A channel's removal effect is the probability
that a walk from the start comes by it. As the chain is made of the very paths that it describes,
the expected visits to a channel are its observed visits per path, and only the chance to come back to
it has to be solved for: ``effect = visits per path * (1 - chance to return)``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TARGETS_AT_ONCE = 128  # channels of a site that one task solves for
NUMBERS_AT_ONCE = 4_000_000
ACCURACY = 1e-8


def channel_moves(credited: DataFrame, site: str = "website") -> DataFrame:
    """How often buyers moved from one channel to another (``to`` is NULL at the end), per site.
    A touch repeated right after itself is no move."""
    steps = F.arrays_zip(F.col("touches").alias("from"), F.slice("touches", 2, F.size("touches")).alias("to"))
    moves = credited.select(site, F.explode(steps).alias("move")).select(site, "move.from", "move.to")
    return moves.where("`to` IS NULL OR `from` <> `to`").groupBy(site, "from", "to").agg(F.count("*").alias("moves"))


def return_chances(source: np.ndarray, target: np.ndarray, share: np.ndarray, states: int, wanted: np.ndarray) -> np.ndarray:
    """The chance of a walk from each ``wanted`` state to come back to it before it ends.

    Moves go from ``source`` (sorted) to ``target`` with probability ``share``. Each step adds the
    walks that are one move longer, until those still under way no longer matter.
    """
    starts = np.flatnonzero(np.append(True, source[1:] != source[:-1])) if len(source) else np.zeros(0, int)
    chances = np.zeros(len(wanted))
    width = max(1, NUMBERS_AT_ONCE // max(1, len(source)))
    for at in range(0, len(wanted), width):
        mine = wanted[at : at + width]
        column = np.arange(len(mine))
        reach, going = np.zeros((states, len(mine) + 1)), None
        reach[mine, column] = 1
        reach[:, -1] = 1  # walks under way
        while going is None or going > ACCURACY * (1 - back).min():
            moved = np.zeros_like(reach)
            if len(source):
                moved[source[starts]] = np.add.reduceat(share[:, None] * reach[target], starts)
            back, going = moved[mine, column], moved[:, -1].max()
            moved[mine, column] = 1
            reach = moved
        chances[at : at + width] = back
    return chances


def removal_effects(credited: DataFrame, site: str = "website") -> DataFrame:
    """``site``, ``channel``, ``removal_effect`` and ``credited`` for every channel on a path.

    ``credited`` shares a site's kept transactions out in proportion to the effects. Paths
    are reduced to counts of moves first; a site's channels are then dealt to
    several tasks, each of which gets the site's moves (one row per pair of channels).
    """
    moves = channel_moves(credited, site)
    leaving = moves.groupBy(site, "from").agg(F.sum("moves").alias("visits"))
    blocks = leaving.groupBy(site).agg(F.ceil(F.count("*") / TARGETS_AT_ONCE).cast("int").alias("blocks"))
    shared = moves.join(leaving, [site, "from"]).join(blocks, site).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = shared.select(F.col(site).alias("site"), "block", "blocks", "from", "to", (F.col("moves") / F.col("visits")).alias("share"), F.pmod(F.xxhash64("from"), F.col("blocks")).alias("own_block"))
    effects = rows.groupBy("site", "block").applyInArrow(_solve(), "site string, channel string, chance double")
    paths = credited.groupBy(site).agg(F.count("*").alias("paths"))
    visited = leaving.select(F.col(site), F.col("from").alias("channel"), "visits").join(effects.withColumnRenamed("site", site), [site, "channel"]).join(paths, site)
    found = visited.select(site, "channel", "paths", (F.col("visits") / F.col("paths") * (1 - F.col("chance"))).alias("removal_effect"))
    totals = found.groupBy(site).agg(F.sum("removal_effect").alias("total"))
    return found.join(totals, site).select(site, "channel", "removal_effect", (F.col("paths") * F.col("removal_effect") / F.col("total")).alias("credited"))


def _solve() -> Callable[[pa.Table], pa.Table]:
    def solve(moves: pa.Table) -> pa.Table:
        names = moves["from"].to_numpy(zero_copy_only=False).astype(object)
        states, source = np.unique(names, return_inverse=True)
        here = np.zeros(len(states), bool)
        here[source[moves["own_block"].to_numpy() == moves["block"].to_numpy()]] = True
        inner = moves["to"].is_valid().to_numpy(zero_copy_only=False)
        target = np.searchsorted(states, moves["to"].to_numpy(zero_copy_only=False).astype(object)[inner])
        source, share = source[inner], moves["share"].to_numpy()[inner]
        order = np.argsort(source, kind="stable")
        wanted = np.flatnonzero(here)
        chances = return_chances(source[order], target[order], share[order], len(states), wanted)
        return pa.table({"site": pa.array([moves["site"][0].as_py()] * len(wanted), pa.string()), "channel": pa.array(states[wanted], pa.string()), "chance": chances})

    return solve
