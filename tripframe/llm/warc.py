"""WARC archives written and read by Spark, with repeated payloads kept once.

Records are found in parallel: wherever a file holds the magic first line of a
record, a task notes a candidate and the offset at which the next record would
follow. A payload may hold that line too, so a candidate counts only if a chain
of records leads to it from the start of its file. Pointer jumping finds those in
a number of rounds that grows with the logarithm of the records in a file. Only
then are payloads that hold the line put together again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripframe.sources.storage import materialize

MAGIC, END = "WARC/1.1\r\n", "\r\n\r\n"

#: Payloads shorter than this are always written in full.
LEAST_SHARED = 1000

#: What a revisit has in common with the record it names.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: The payload in the bytes that follow a record's magic line.
PAYLOAD = f"substring(bytes, head + {len(END) + 1}, content)"


def write(
    df: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html"
) -> None:
    """Write one record per row as WARC files in ``folder``.

    Of equal payloads of ``LEAST_SHARED`` bytes or more, the row with the largest
    key holds the payload and the others are revisits that name it. NULL payloads
    are empty, NULL addresses are left out. ``key`` must be unique and not NULL.
    Records are dated by the start of the write.
    """
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    rows = df.select(
        F.col(key).cast("string").alias("key"),
        F.col(key).alias("order"),
        F.regexp_replace(url, r"\s", "%20").alias("url"),
        F.coalesce(payload, F.lit("")).alias("payload"),
    ).withColumns({"size": F.octet_length("payload"), "digest": F.sha1("payload")})
    repeated = materialize(
        rows.where(F.col("size") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.max("order").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    rows = rows.join(repeated, "digest", "left")
    revisit = (F.col("size") >= LEAST_SHARED) & (F.col("first") != F.col("order"))
    revisit = F.coalesce(revisit, F.lit(False))
    lines = F.concat_ws(
        "\r\n",
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "key", F.lit(">")),
        F.date_format(now, "'WARC-Date: 'yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), "size"),
        F.when(
            revisit,
            F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first").cast("string"), F.lit(">")),
        ),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("size"))),
    )
    record = F.concat(
        F.lit(MAGIC), lines, F.lit(END), F.when(revisit, "").otherwise(F.col("payload"))
    )
    rows.select(record.alias("value")).write.option("lineSep", END).text(folder)


def field(name: str) -> Column:
    """A header field of a candidate, in any case and order, NULL where it is missing."""
    found = F.regexp_extract("header", rf"(?i)(?:^|\r\n){name}:[ \t]*([^\r\n]*)", 1)
    return F.when(found != "", found)


def measured(df: DataFrame) -> DataFrame:
    """Add the payload's length and digest, taken from the bytes themselves."""
    payload = F.expr(PAYLOAD)
    return df.withColumns(
        {"payload_bytes": F.octet_length(payload).cast("long"), "digest": F.sha1(payload)}
    )


def pieces(spark, folder: str) -> DataFrame:
    """The files' bytes, split at the magic line, with the header fields of every
    piece that may begin a record."""
    return (
        spark.read.option("lineSep", MAGIC)
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
            F.octet_length("value").cast("long").alias("size"),
            F.col("value").cast("binary").alias("bytes"),
            F.substring_index("value", END, 1).alias("header"),
        )
        .withColumn("header", F.when(F.col("header").rlike(r"(?i)(?:^|\r\n)WARC-Type:"), F.col("header")))
        .withColumns(
            {
                "content": field("Content-Length").try_cast("int"),
                "record_type": field("WARC-Type"),
                "key": F.regexp_extract(field("WARC-Record-ID"), r"page:(.*)>", 1),
                "refers_to": F.regexp_extract(field("WARC-Refers-To"), r"page:(.*)>", 1),
                "head": F.octet_length("header"),
            }
        )
        .drop("header")
        .transform(measured)
    )


def places(found: DataFrame) -> DataFrame:
    """Where each piece starts in its file and, if it may begin a record, the
    offset after that record and whether the piece holds all of it.

    The pieces of a file, in order, give the offsets: sums per split of the file,
    then within the split.
    """
    step = F.col("size") + len(MAGIC)
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        found.groupBy("file", "block")
        .agg(F.sum(step).alias("bytes"))
        .select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("base"))
    )
    within = (
        Window.partitionBy("file", "block").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    )
    length = F.col("head") + len(END) + F.col("content")
    return (
        found.select("file", "block", "row", "size", length.alias("length"))
        .withColumn("at", F.coalesce(F.sum(step).over(within), F.lit(0)))
        .join(blocks, ["file", "block"])
        # a piece begins behind its magic line; the first piece of a file is empty
        .withColumn("start", F.col("base") + F.col("at") - len(MAGIC))
        .where("start >= 0")
        .select(
            "file",
            "block",
            "row",
            "start",
            (F.col("start") + len(MAGIC) + F.col("length") + len(END)).alias("next"),
            (F.col("length") <= F.col("size")).alias("complete"),
        )
    )


def reachable(links: DataFrame) -> DataFrame:
    """Of candidates (file, start, next), those on the chain from offset 0.

    Each round doubles both the length of the jumps and the part of the chain
    that is known.
    """
    jumps = materialize(links.select("file", "start", "next"))
    found = materialize(jumps.where("start = 0").select("file", "start"))
    n, before = found.count(), -1
    while n != before:
        landed = found.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        found = materialize(
            found.union(landed.join(links, ["file", "start"], "left_semi")).distinct()
        )
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = materialize(
            jumps.join(further, ["file", "next"]).select("file", "start", F.col("after").alias("next"))
        )
        before, n = n, found.count()
    return found


def put_together(found: DataFrame, placed: DataFrame, chain: DataFrame) -> DataFrame:
    """Records whose payload holds the magic line, with the bytes of all pieces
    from their own to the next record's."""
    begins = placed.join(
        chain.select("row", F.struct("start", "row", "complete").alias("own")), "row", "left"
    )
    # the last record begun in a split of the file reaches into the splits after it
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        begins.groupBy("file", "block")
        .agg(F.max("own").alias("last"))
        .select("file", "block", F.max("last").over(before).alias("earlier"))
    )
    within = Window.partitionBy("file", "block").orderBy("row")
    parts = (
        begins.withColumn("own", F.max("own").over(within))
        .join(blocks, ["file", "block"])
        .withColumn("own", F.coalesce("own", "earlier"))
        .where("NOT own.complete")
        .select("row", "start", F.col("own.row").alias("record"))
    )
    whole = (
        parts.join(found.select("row", "bytes"), "row")
        .groupBy(F.col("record").alias("row"))
        .agg(
            F.expr(
                f"listagg(bytes, X'{MAGIC.encode().hex()}') WITHIN GROUP (ORDER BY start)"
            ).alias("bytes")
        )
    )
    return measured(found.drop("bytes").join(whole, "row"))


def read(spark, folder: str) -> DataFrame:
    """The records of the WARC files in ``folder``, one row each: ``key``,
    ``record_type``, the full ``payload`` with its length ``payload_bytes`` and
    SHA-1 ``digest``, and ``refers_to`` for revisits.

    Length and digest are those of the bytes found, whatever the header says. A
    revisit has the payload of the record it refers to, or NULL if that is
    missing. An archive without records gives no rows.
    """
    found = materialize(pieces(spark, folder), compression="zstd")
    placed = materialize(places(found))
    links = placed.where("next IS NOT NULL")
    chain = materialize(links.join(reachable(links), ["file", "start"], "left_semi"))
    records = found.join(chain.where("complete").select("row"), "row", "left_semi")
    if not chain.where("NOT complete").isEmpty():
        records = records.unionByName(materialize(put_together(found, placed, chain)))
    content = ["payload", "payload_bytes", "digest"]
    records = records.withColumn("payload", F.expr(PAYLOAD).cast("string"))
    full = records.where("record_type != 'revisit'").select(
        "key", "record_type", *content, F.lit(None).cast("string").alias("refers_to")
    )
    revisits = records.where("record_type = 'revisit'").select("key", "record_type", "refers_to")
    named = full.select(F.col("key").alias("refers_to"), *content)
    return full.unionByName(revisits.join(named, "refers_to", "left"))
