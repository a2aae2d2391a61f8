"""Filtering crawled pages by the address lists in force when they were fetched.

Block lists change: entries are added and taken off again. Dated entries become
intervals of validity, and each capture is judged by the intervals that held at
its own fetch time, so that a later change of a list does not rewrite the past.

Every host is matched once against the lists, however many captures it has; a
capture then only picks the intervals that cover its time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ADDED = ("host", "matched_lists", "blocked")


def host_of(url: Column) -> Column:
    """The host of an address in lower case, "" where there is none."""
    return F.regexp_extract(
        F.lower(F.coalesce(url, F.lit(""))),
        r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^:/?#\s]+)",
        1,
    )


def validity(entries: DataFrame) -> DataFrame:
    """Dated entries (list, domain, action, at) as intervals of validity.

    ``action`` is ``add`` or ``remove``. An interval runs from an addition to the
    next entry for that domain, or without end; on equal times a removal wins.
    Entries with a NULL are ignored, and repeated ones make no difference.
    """
    known = entries.select(
        "list", F.lower("domain").alias("domain"), (F.col("action") == "add").alias("on"), "at"
    ).dropna()
    latest = known.groupBy("list", "domain", "at").agg(F.min("on").alias("on"))
    later = Window.partitionBy("list", "domain").orderBy("at")
    return latest.withColumn("until", F.lead("at").over(later)).where("on").drop("on")


def filter_captures(
    captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at"
) -> DataFrame:
    """Add ``host``, ``matched_lists`` and ``blocked`` to every capture.

    An entry for ``example.com`` also covers ``a.b.example.com``. A capture is
    blocked when a list matched it at its fetch time. Without an address or a
    fetch time nothing matches. Every row stays, repeated ones too, and columns
    named like the new ones are replaced.
    """
    rows = captures.withColumns({"host": host_of(F.col(url)), "__at": F.col(fetched)})
    rows = rows.drop("matched_lists", "blocked")
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."),
    )
    hosts = rows.select("host").where("host != ''").distinct()
    periods = (
        hosts.withColumn("domain", F.explode(suffixes))
        .join(validity(entries), "domain")
        .groupBy("host")
        .agg(F.collect_set(F.struct("list", "at", "until")).alias("__periods"))
    )
    covering = F.filter(
        "__periods",
        lambda p: (p["at"] <= F.col("__at"))
        & (p["until"].isNull() | (F.col("__at") < p["until"])),
    )
    names = F.array_sort(F.array_distinct(F.transform(covering, lambda p: p["list"])))
    return (
        rows.join(periods, "host", "left")
        .withColumn("matched_lists", F.coalesce(names, F.array().cast("array<string>")))
        .withColumn("blocked", F.size("matched_lists") > 0)
        .drop("__periods", "__at")
    )
