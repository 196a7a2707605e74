"""Mixing document sources to target weights by Poisson replication.

Each document is repeated k times, k drawn from a Poisson distribution whose
mean is its source's target repetition rate: the source's wanted share of the
mix divided by its present share. The draw inverts the distribution at a hash
of the document and a seed, so a retried task draws the same number and no
state or count has to be shared between tasks. Copies are then dealt to random
partitions and put in random order.

Results: ``docs``'s columns, one row per copy. Expected sizes meet the weights;
single documents may be left out (k = 0), which is the method. Equal rows get
equal counts. A null source is a source of its own. A null or empty text counts
as one character. A source without a weight, or with weight 0, is left out of
the mix. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_dir

MAX_LOT_MEAN = 8.0
CDF_STEPS = 64  # beyond these the tail at the largest mean is below double precision
BROADCAST_SOURCES = 20_000  # about 10 MB of distributions
SALTS = 64


def source_rates(docs: DataFrame, source: str, text: str, weights: Mapping[str | None, float] | None, smoothing: float) -> DataFrame:
    """Per source (``_source``): the number of lots and a lot's cumulative distribution.

    Without ``weights``, a source's weight is its size to the power ``smoothing``.
    Rates above ``MAX_LOT_MEAN`` are split into lots of equal mean, as a sum of
    independent Poisson numbers is again Poisson.
    """
    size = F.greatest(F.coalesce(F.length(text), F.lit(1)), F.lit(1)).cast("double")
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.sum(size).alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(float(smoothing)))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("_source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    everything = Window.partitionBy()  # one row per source
    rated = sizes.withColumn("weight", weight).select(
        "*", F.sum("size").over(everything).alias("all_size"), F.sum("weight").over(everything).alias("all_weight")
    ).where("weight > 0")
    rate = F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")
    lots = rated.select("_source", rate.alias("rate"), F.ceil(rate / MAX_LOT_MEAN).cast("int").alias("lots"))
    mean = F.col("rate") / F.col("lots")
    start = F.struct(F.exp(-mean).alias("p"), F.exp(-mean).alias("sum"), F.array(F.exp(-mean)).alias("cdf"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        total = state["sum"] + p
        return F.struct(p.alias("p"), total.alias("sum"), F.concat(state["cdf"], F.array(total)).alias("cdf"))

    return lots.select("_source", "lots", F.aggregate(F.sequence(F.lit(1), F.lit(CDF_STEPS)), start, add)["cdf"].alias("cdf"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    smoothing: float = 0.7,
    seed: int = 17,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Copies of the rows of ``docs`` in the wanted mix, in random order.

    ``weights`` gives sources' target shares (any scale); without it, shares follow
    size to the power ``smoothing``, which lifts small sources. The mix is about as
    large as ``docs``. Sizes are counted in characters.
    """
    work_dir(docs.sparkSession)
    rates = source_rates(docs, source, text, weights, smoothing).checkpoint()
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("draw"), F.col(source).alias("source"))
    if rates.count() <= BROADCAST_SOURCES:
        rated = rows.join(F.broadcast(rates), F.col("source").eqNullSafe(F.col("_source")))
    else:  # a hot source is spread over the salts
        salted = rates.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
        rows = rows.withColumn("salt", F.pmod("draw", F.lit(SALTS)).cast("int"))
        rated = rows.join(salted, F.col("source").eqNullSafe(F.col("_source")) & (F.col("salt") == F.col("_salt")))
    lots = rated.withColumn("lot", F.explode(F.sequence(F.lit(1), F.col("lots"))))
    uniform = F.shiftrightunsigned(F.xxhash64("draw", "lot"), 11) / F.lit(float(1 << 53))
    counted = lots.withColumn("copies", F.size(F.filter("cdf", lambda reached: reached <= uniform))).where("copies > 0")
    copies = counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    placed = copies.select("doc", F.xxhash64("draw", "lot", "copy", F.lit(seed)).alias("place"))
    return placed.repartition("place").sortWithinPartitions("place").select("doc.*")
