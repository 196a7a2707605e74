"""Near duplicates by circulant MinHash, confirmed on whole shingle sets.

Two permutations make a whole signature: the first places a text's shingles on a
circle, the second ranks the places, and each coordinate shifts the second by one.
A coordinate is the lowest rank over the text's places, so all of them come from
reading a stretch of the rank table at each place. Texts that agree in all rows of
a band meet in that band's bucket; at a similarity of 0.75, all 40 bands miss with
probability 2e-5.

No bucket is expanded into all its pairs. Equal sets are one class from the start.
In each bucket every class is compared with one hub, similar classes are joined, and
only buckets that still hold different groups go on, with more hubs each time,
until every two classes of a bucket are either in one group or compared. A comparison
looks at one bit of each of 512 coordinates first, then at the whole sets.

Results: one row per document, repeated rows included. Texts without words have an
empty set and are linked with nothing. A component is named by its smallest key. Keys may
be null or repeated: classes have numbers of their own until the end.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_columns
from ledgerline.llm.components import connected, saved
from ledgerline.llm.shingles import mixed, shingle_sets

BANDS, ROWS = 40, 5
COORDINATES = 512
CIRCLE_BITS = 20
FIRST_HUBS = 64
COMPARED_AT_ONCE = 512  # members of a bucket that one task compares with its hubs
PAIRS_AT_ONCE = 256


class CirculantMinHash:
    """Signatures of ``COORDINATES`` ranks; the first ``BANDS * ROWS`` make the bands."""

    def __init__(self, seed: int = 1):
        size = 1 << CIRCLE_BITS
        ranks = np.random.default_rng(seed).permutation(size).astype(np.uint32)
        self.around = np.append(ranks, ranks[:COORDINATES])
        # Item i is the stretch of ranks from place i on.
        self.stretch = np.ndarray(size, f"V{COORDINATES * 4}", self.around, strides=(4,))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        places = (shingles * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
        lowest = np.full(COORDINATES, 1 << CIRCLE_BITS, np.uint32)
        for at in range(0, len(places), 256):
            ranks = self.stretch[places[at : at + 256]].view(np.uint32).reshape(-1, COORDINATES)
            np.minimum(lowest, ranks.min(axis=0), out=lowest)
        return lowest

    def describe(self, shingles: np.ndarray) -> tuple[list[int], list[int]]:
        """One bucket number per band, and the lowest bit of every coordinate."""
        signature = self.signature(shingles)
        rows = signature[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64)
        value = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            value = mixed(value * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
        bits = np.packbits((signature & 1).astype(np.uint8))
        return value.view(np.int64).tolist(), bits.view(np.int64).tolist()


def may_be_similar(bits_a: Column, bits_b: Column, percent: int) -> Column:
    """Whether the signatures' bits differ in no more places than sets of the wanted
    similarity ever do (five standard deviations above their mean)."""
    chance = (1 - percent / 100) / 2
    limit = COORDINATES * chance + 5 * (COORDINATES * chance * (1 - chance)) ** 0.5
    return sum((F.bit_count(bits_a[i].bitwiseXOR(bits_b[i])) for i in range(COORDINATES // 64)), F.lit(0)) <= limit


def similar_sets(a: Column, b: Column, percent: int) -> Column:
    """Whether two rows' ``shingles`` share ``percent`` of their union; ``bits`` are compared first.
    As a join's condition it lets only links out of the join."""
    shared = F.size(F.array_intersect(a["shingles"], b["shingles"])).cast("long")
    return may_be_similar(a["bits"], b["bits"], percent) & (
        shared * (100 + percent) >= (F.size(a["shingles"]) + F.size(b["shingles"])).cast("long") * percent
    )


def shingles_of(texts: DataFrame) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()
    make = lambda: lambda keys, found: (keys, [x.view(np.int64) for x in shingle_sets(found)])
    return map_columns(texts, ["id", "text"], make, f"id {kind}, shingles array<bigint>")


def describe(texts: DataFrame) -> DataFrame:
    """Per row: ``id``, ``digest``, ``n_shingles``, ``same`` (equal for equal sets), ``buckets`` and ``bits``."""

    def make():
        minhash = CirculantMinHash()

        def step(keys, digests, found):
            sets = shingle_sets(found)
            same = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets]
            return keys, digests, [len(x) for x in sets], same, *zip(*(minhash.describe(x) if len(x) else ([], []) for x in sets))

        return step

    return map_columns(texts, ["id", "digest", "text"], make, f"id {texts.schema['id'].dataType.simpleString()}, digest binary, n_shingles bigint, same binary, buckets array<bigint>, bits array<bigint>")


def confirm(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose shingle sets share ``percent`` of their union.
    ``texts`` has ``id`` and ``text`` of every class in them."""
    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"
    )

    def make():
        def similar(x: np.ndarray, y: np.ndarray) -> bool:
            if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                return False
            union = np.sort(np.concatenate([x, y]))
            shared = int((union[1:] == union[:-1]).sum())
            return 100 * shared >= percent * (len(x) + len(y) - shared)

        def step(a, text_a, b, text_b):
            found = []
            for at in range(0, len(a), PAIRS_AT_ONCE):
                here = slice(at, at + PAIRS_AT_ONCE)
                different = dict(zip(a[here] + b[here], text_a[here] + text_b[here]))  # a hub's text comes up often
                sets = dict(zip(different, shingle_sets(list(different.values()))))
                found += [(i, j) for i, j in zip(a[here], b[here]) if similar(sets[i], sets[j])]
            return [i for i, _ in found], [j for _, j in found]

        return step

    kind = pairs.schema["a"].dataType.simpleString()
    return map_columns(both, ["a", "text_a", "b", "text_b"], make, f"a {kind}, b {kind}")


def with_bucket_facts(rows: DataFrame, number: str) -> DataFrame:
    """``rows`` with the ``low``est and ``high``est ``number`` in their bucket and its size ``n``; buckets
    with one ``number`` alone go.

    A bucket may hold a large share of all rows. Each task sends one row a bucket for its facts. These are
    written before the join, so that Spark can split a large bucket's part of it.
    """
    facts = rows.groupBy("bucket").agg(F.min(number).alias("low"), F.max(number).alias("high"), F.count("*").alias("n"))
    return rows.join(saved(facts.where("low < high")), "bucket")


def near_duplicates(docs: DataFrame, percent: int = 75, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` (the component's first) per row of ``docs``."""
    texts = docs.select(F.col(key).alias("id"), F.unhex(F.md5(F.col(text).cast("binary"))).alias("digest"), F.col(text).alias("text"))
    described = saved(describe(texts))
    classes = saved(described.where("n_shingles > 0").groupBy("same").agg(F.min("id").alias("name")).withColumn("class", F.monotonically_increasing_id()))
    named = classes.withColumnRenamed("same", "set")
    firsts = described.join(named, (F.col("same") == F.col("set")) & F.col("id").eqNullSafe(F.col("name"))).dropDuplicates(["class"])
    firsts = firsts.select(F.col("class").alias("id"), "name", "digest", "buckets", "bits")
    placed = firsts.select("id", F.explode("buckets").alias("bucket"))
    met = saved(with_bucket_facts(placed, "id").select("bucket", "id", F.col("low").alias("hub")))
    compared = saved(firsts.join(met.select("id").distinct(), "id", "left_semi").select("id", "name", "digest", "bits"))
    bits = compared.select("id", "bits")

    def texts_of(ids: DataFrame) -> DataFrame:
        """``id`` and one ``text`` of each of these classes."""
        wanted = compared.join(ids.distinct(), "id", "left_semi").select(F.col("id").alias("class"), "name", F.col("digest").alias("wanted"))
        found = texts.join(wanted, F.col("id").eqNullSafe(F.col("name")) & (F.col("digest") == F.col("wanted")))
        return found.select(F.col("class").alias("id"), "text").dropDuplicates(["id"])

    pairs = met.where("id <> hub").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    likely = pairs.join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b").where(may_be_similar(F.col("bits_a"), F.col("bits_b"), percent))
    likely = likely.select("a", "b")
    # Written first, so that Spark can split the pairs of a hub that has very many.
    likely_texts = saved(texts_of(likely.select(F.explode(F.array("a", "b")).alias("id"))))
    links = saved(confirm(likely, likely_texts, percent))
    live, hubs, sets, roots = met.where("id <> hub").select("bucket", "id"), FIRST_HUBS, None, connected(links)
    while True:
        grouped = live.join(roots, "id", "left").select("bucket", "id", F.coalesce("root", "id").alias("root"))
        live = saved(with_bucket_facts(grouped, "root").select("bucket", "id", "root", F.col("low").alias("main"), "n"))
        if live.isEmpty():
            break
        if sets is None:
            sets = saved(bits.join(shingles_of(texts_of(live.select("id"))), "id"))
        # Outside the bucket's main group, about ``hubs`` members a bucket, by hash, meet all the others.
        chance = F.pmod(F.xxhash64("id", "bucket", F.lit(hubs)), F.lit(1 << 20)) * F.col("n") < F.lit(hubs << 20)
        chosen = live.where((F.col("root") != F.col("main")) & chance)
        # A large bucket's members are dealt to several tasks, and its chosen ones copied to each.
        tasks = F.ceil(F.col("n") / COMPARED_AT_ONCE)
        everywhere, own = F.explode(F.sequence(F.lit(0).cast("long"), tasks - 1)), F.pmod(F.xxhash64("id", F.lit("task")), tasks)
        a, b = (
            rows.join(sets, "id").select("bucket", task.alias("task"), F.struct("id", "root", "bits", "shingles").alias(side))
            for rows, task, side in ((chosen, everywhere, "a"), (live, own, "b"))
        )
        met_there = a.join(b, (a["bucket"] == b["bucket"]) & (a["task"] == b["task"]) & (F.col("a.root") != F.col("b.root")) & similar_sets(F.col("a"), F.col("b"), percent))
        links = saved(links.union(met_there.select("a.id", "b.id").distinct()))
        live = live.join(chosen.select("bucket", "id"), ["bucket", "id"], "left_anti").select("bucket", "id")
        roots, hubs = connected(links), hubs * 16
    names = roots.join(classes.select(F.col("class").alias("id"), "name"), "id").groupBy("root").agg(F.min("name").alias("component"))
    members = roots.join(names, "root").select(F.col("id").alias("class"), "component")
    placed = described.where("n_shingles > 0").join(classes, "same").join(members, "class", "left")
    result = placed.select("id", "n_shingles", F.coalesce("component", "name").alias("component_id")).union(
        described.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"))
    )
    return result.select(F.col("id").alias(key), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
