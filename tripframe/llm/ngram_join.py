"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two sets that are similar enough must share one of the first few members of each
in any common order, so only documents that meet in such a prefix are compared.
The join is on groups: documents with equal sets count once, and sets with
identical prefixes and size form one group whose prefix is indexed once. Pairs of
groups are filtered by size, and their members are then verified exactly.

Every set also has a parity bitmap: each member flips one of 1024 bits. Two
bitmaps never differ in more bits than the sets do in members, so most pairs that
only share a passage are ruled out where they meet, without losing a link.

Members that are already connected need no further comparison. Two rounds compare
the groups that share a prefix entry with one hub among them, which connects large
groups of copies with few comparisons; a last round takes all remaining pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripframe.llm.batches import runs
from tripframe.llm.components import connected
from tripframe.llm.row_numbers import picked
from tripframe.sources.storage import materialize

LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])

#: Bound on the shingles remembered as common; it only affects speed.
COMMON = 1 << 20

#: Counters that a task finds common shingles with, and the shingles counted before
#: they start anew, so that few of them share a counter.
COUNTERS = 1 << 24
COUNTED = 1 << 22

#: Bits of a parity bitmap.
BITS = 1024

#: Bits that wanted ids are marked in before texts are joined with them.
MARKS = 1 << 25

_random = np.random.default_rng(11)
LETTER = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
BASE = 0x9E3779B97F4A7C15


def powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64)) * np.uint64(pow(base, -1, 1 << 64))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str, size: int = 5) -> np.ndarray:
    """Distinct shingles of ``size`` words as sorted 64-bit hashes.

    Fewer words make one shingle; no words make none.
    """
    data = np.frombuffer(text.encode().translate(LOWER), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[True], SPACE[data], [True]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # a word's hash is its part of a running polynomial, moved back to place 0
    sums = np.concatenate([[np.uint64(0)], np.cumsum(LETTER[data] * powers(BASE, len(data)))])
    back = powers(pow(BASE, -1, 1 << 64), len(data))
    words = mixed((sums[ends] - sums[starts]) * back[starts])
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total += mixed(words[i : i + n] * PLACE[i])
    return np.unique(mixed(total))


def parity(found: np.ndarray) -> np.ndarray:
    """The parity bitmap of a set as 64-bit numbers."""
    flips = np.bincount((found % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def common_shingles(df: DataFrame, text: str, size: int) -> np.ndarray:
    """Shingles that many different texts share, at most ``COMMON`` of them.

    They come last in prefixes, so that passages found everywhere make few
    candidates. Tasks report what at least four of some thousand texts share.
    """

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(COUNTERS, np.uint16)
        counted = 0
        for batch in batches:
            for texts in runs(batch.column(0)):
                sets = [shingles(t, size) for t in set(texts)]
                found, n = np.unique(np.concatenate(sets), return_counts=True)
                at = (found % np.uint64(COUNTERS)).astype(np.int64)
                before = counters[at]
                now = np.minimum(before + n, 60_000)
                counters[at] = now
                n = np.where(before < 4, now, n)  # earlier ones were not reported yet
                often = now >= 4
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[often].view(np.int64)), pa.array(n[often])], ["h", "n"]
                )
                counted += len(found)
                if counted > COUNTED:
                    counters[:] = 0
                    counted = 0

    most = (
        df.select(text)
        .mapInArrow(shared, "h long, n long")
        .groupBy("h")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "h")
        .limit(COMMON)
        .select("h")
        .toArrow()
    )
    # the last entry only keeps the array from being empty
    return np.append(np.sort(most["h"].to_numpy().view(np.uint64)), np.uint64(0))


def with_sets(df: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Per row: key, set size ``n``, two hashes of the set, its prefix and bitmap."""
    common = common_shingles(df, text, size)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, one, two, prefixes, bits = [], [], [], [], []
            for texts in runs(batch.column(1)):
                for value in texts:
                    found = shingles(value, size)
                    n.append(len(found))
                    one.append(int(found.sum()))
                    two.append(int(mixed(found).sum()))
                    keep = len(found) - -(-percent * len(found) // 100) + 1 if n[-1] else 0
                    at = np.searchsorted(common[:-1], found)
                    late = common[at] == found
                    order = np.concatenate([found[~late], found[late]])
                    prefixes.append(order[:keep].view(np.int64))
                    bits.append(parity(found))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(n, pa.int64()),
                    pa.array(np.array(one, np.uint64).view(np.int64)),
                    pa.array(np.array(two, np.uint64).view(np.int64)),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array(bits, pa.list_(pa.int64())),
                ],
                ["id", "n", "one", "two", "prefix", "bits"],
            )

    return df.select(F.col(key).cast("long").alias("id"), text).mapInArrow(
        rows, "id long, n long, one long, two long, prefix array<long>, bits array<long>"
    )


def differing(one: str, other: str) -> str:
    """SQL for the number of bits in which two bitmaps differ."""
    return " + ".join(f"bit_count({one}[{i}] ^ {other}[{i}])" for i in range(BITS // 64))


def may_be_similar(x: str, y: str, percent: int) -> str:
    """SQL that is false for two groups only if no member of one is similar to any
    of the other. Both have a size ``n``, the bitmap ``bits`` of one member, and
    ``radius``, the most bits in which another member's differs from it."""
    both = f"({x}.n + {y}.n)"
    allowed = f"{both} - 2 * ceil({percent} * {both} / {100 + percent})"
    return (
        f"100 * least({x}.n, {y}.n) >= {percent} * greatest({x}.n, {y}.n)"
        f" AND {differing(f'{x}.bits', f'{y}.bits')} <= {allowed} + {x}.radius + {y}.radius"
    )


def promising(meetings: DataFrame, percent: int) -> DataFrame:
    """Pairs of groups (g, h) that meet in enough prefix entries.

    ``meetings`` has a row for each shared entry, with the sizes ``n_g`` and
    ``n_h``. Members beyond the prefixes can add no more to the overlap than the
    larger rest, so what similar sets still lack must be shared within them.
    """
    needed = F.ceil(percent * (F.col("n_g") + F.col("n_h")) / (100 + percent))
    rest = F.ceil(percent * F.greatest("n_g", "n_h") / 100) - 1
    return (
        meetings.groupBy("g", "h", "n_g", "n_h")
        .agg(F.count(F.lit(1)).alias("shared"))
        .where(F.col("shared") >= needed - rest)
        .select("g", "h")
    )


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not in ``ids``.

    Each wanted id sets one of ``MARKS`` bits, which every task gets, so that a join
    with the ids does not shuffle the texts of all the other rows first.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    return picked(rows, mark, ids.select(mark))


def verified(
    pairs: DataFrame, df: DataFrame, key: str, text: str, size: int, percent: int
) -> DataFrame:
    """The pairs (a, b) of keys whose shingle sets are similar enough."""

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py() or "", size).tobytes() for t in texts], pa.binary())

    @F.arrow_udf("boolean")
    def similar(one: pa.Array, other: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(one, other, strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b))
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    pairs = materialize(pairs.distinct())
    ends = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    sets = materialize(
        likely_among(df.select(F.col(key).cast("long").alias("id"), text), ends)
        .join(ends, "id", "left_semi")
        .select("id", packed(text).alias("set"))
    )
    return materialize(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("set").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("set").alias("y")), "b")
        .where(similar("x", "y"))
        .select("a", "b")
    )


def with_radius(members: DataFrame) -> DataFrame:
    """One row per group: size, its first member's bitmap, and the most bits in
    which another member's bitmap differs from that."""
    centres = members.where("id = group").select("group", "n", "bits")
    others = members.where("id != group").select("group", F.col("bits").alias("other"))
    radius = (
        others.join(centres, "group")
        .groupBy("group")
        .agg(F.max(F.expr(differing("bits", "other"))).alias("radius"))
    )
    return materialize(
        centres.join(radius, "group", "left").withColumn("radius", F.coalesce("radius", F.lit(0)))
    )


def meeting_places(groups: DataFrame, percent: int) -> DataFrame:
    """The prefix entries that several groups share, a row for each group.

    Sizes fall into bands so wide that similar sets are in the same or in
    neighbouring ones. ``hub`` is one group of the same entry and band, another one
    for each entry.
    """
    width = math.log(100 / percent) + 0.001
    entries = groups.select(
        F.col("id").alias("group"),
        "n",
        F.floor(F.log("n") / width).alias("band"),
        F.explode("prefix").alias("entry"),
    )
    mixed_up = Window.partitionBy("entry", "band").orderBy(F.xxhash64("entry", "group"))
    return materialize(
        entries.withColumn("hub", F.first("group").over(mixed_up))
        .withColumn("company", F.count(F.lit(1)).over(Window.partitionBy("entry")))
        .where("company > 1")
        .drop("company")
    )


def with_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with the smallest id that the links connect them to."""
    return materialize(
        members.join(connected(links), "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
    )


def remaining(
    entries: DataFrame, groups: DataFrame, known: DataFrame, percent: int
) -> DataFrame:
    """All pairs (a, b) of members not connected yet that may still be similar."""
    spans = materialize(
        known.groupBy("group").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    )
    ends = entries.select("entry", "band", "group").join(spans, "group")
    undecided = (
        ends.groupBy("entry")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
        .where("low != high")
        .select("entry")
    )
    ends = materialize(ends.join(undecided, "entry", "left_semi").join(groups, "group"))
    x = ends.alias("x")
    # the larger set of a pair is in the smaller one's band or in the next
    y = ends.withColumn("band", F.explode(F.array("band", F.col("band") - 1))).alias("y")
    meetings = x.join(
        y,
        F.expr(
            "x.entry = y.entry AND x.band = y.band"
            " AND (x.n < y.n OR x.n = y.n AND x.group < y.group)"
            " AND NOT (x.low = x.high AND y.low = y.high AND x.low = y.low)"
            f" AND {may_be_similar('x', 'y', percent)}"
        ),
    ).selectExpr("x.group AS g", "y.group AS h", "x.n AS n_g", "y.n AS n_h")
    inside = spans.where("low != high").select(F.col("group").alias("g"), F.col("group"))
    pairs = promising(meetings, percent).union(inside)
    allowed = f"n + m - 2 * ceil({percent} * (n + m) / {100 + percent})"
    one = known.selectExpr("group AS g", "id AS a", "component AS c", "n", "bits")
    two = known.selectExpr("group AS h", "id AS b", "component AS d", "n AS m", "bits AS other")
    rest = pairs.join(one, "g").join(two, "h")
    return rest.where(f"c != d AND {differing('bits', 'other')} <= {allowed}").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def near_duplicates(
    df: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every row of ``df``.

    Two documents are linked when their sets of ``size``-word shingles (ASCII
    letters in lower case) have a Jaccard similarity of at least ``percent`` in a
    hundred; ``component_id`` is the smallest key reachable by links. ``key`` must
    be a whole number, unique and never NULL. Texts that are NULL or have no words
    are linked with nothing; equal texts are always linked.
    """
    sets = materialize(with_sets(df, key, text, size, percent))
    alike = ["n", "one", "two"]
    classes = materialize(sets.where("n > 0").groupBy(*alike).agg(F.min("id").alias("class")))
    single = sets.join(classes.select(F.col("class").alias("id")), "id", "left_semi")
    grouped = single.withColumn("p", F.xxhash64("prefix"))
    same = grouped.groupBy("n", "p").agg(F.min("id").alias("group"))
    members = materialize(
        grouped.select("id", "n", "p", "bits").join(same, ["n", "p"]).drop("p")
    )
    groups = with_radius(members)
    entries = meeting_places(
        grouped.join(same.select(F.col("group").alias("id")), "id", "left_semi"), percent
    )

    x, y = groups.alias("x"), groups.alias("y")
    stars = materialize(
        entries.where("group != hub")
        .select("group", "hub")
        .distinct()
        .join(x, "group")
        .join(y, F.expr(f"hub = y.group AND {may_be_similar('x', 'y', percent)}"))
        .selectExpr("x.group AS g", "hub AS h", f"{differing('x.bits', 'y.bits')} AS distance")
    )
    nearest = stars.groupBy("g").agg(F.min_by("h", "distance").alias("h"))
    first = nearest.union(members.where("id != group").select("group", "id"))
    links = verified(first.toDF("a", "b"), df, key, text, size, percent)
    known = with_components(members, links)
    centres = known.where("id = group")
    bridges = (
        stars.join(centres.select(F.col("id").alias("g"), F.col("component").alias("c")), "g")
        .join(centres.select(F.col("id").alias("h"), F.col("component").alias("d")), "h")
        .where("c != d")
        .groupBy(F.least("c", "d"), F.greatest("c", "d"))
        .agg(F.min_by(F.struct("g", "h"), "distance").alias("pair"))
        .select("pair.g", "pair.h")
    )
    links = links.union(verified(bridges.toDF("a", "b"), df, key, text, size, percent))
    known = with_components(members, links)

    links = links.union(
        verified(remaining(entries, groups, known, percent), df, key, text, size, percent)
    )
    found = sets.select("id", *alike).join(classes, alike, "left")
    components = connected(links).withColumnRenamed("id", "class")
    return found.join(components, "class", "left").select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        F.coalesce("component", "class", "id").alias("component_id"),
    )
