"""Jobs that apply the corpus operators to whole tables.

Each function takes a session and the folder of the tables ``documents``,
``pages`` and ``labels``. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripframe.llm import (
    bpe_trie,
    host_rules,
    license_scan,
    ngram_join,
    order_minhash,
    packing,
    periodic_runs,
    quality_classifier,
    secret_scan,
    token_alignment,
    token_counts,
    warc,
)
from tripframe.operators.cleaning import surrogate_key
from tripframe.sources.storage import fresh_location, materialize, read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text", *columns)


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the byte-level BPE, decode it again, and
    return the number of tokens and digests of the ids and the decoded text."""
    docs = texts(spark, data_dir)
    found = bpe_trie.round_trip_digests(docs, tokenizer_file("byte_bpe_50k.json"))
    return found.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, whether it exceeds a context
    of 4096 tokens, and how many of its characters fit."""
    found = token_counts.token_counts(
        texts(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), limit=4096
    )
    return found.select("doc_id", "n_bytes", "n_tokens", "over_limit", "chars_in_limit")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(
        texts(spark, data_dir), tokenizer_file("word_bpe_49k.json"), size=2048, with_ids=False
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per known format, a digest of those
    spans, and all spans, also of strings that only look random."""
    docs = texts(spark, data_dir)
    found = secret_scan.scan(docs, secret_scan.train(docs))
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    kinds = F.transform("secrets", lambda s: s["kind"])
    return found.select(
        "doc_id",
        *(
            (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.FORMATS
        ),
        F.sha2(secret_scan.listed(known), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets")).alias("spans"),
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def quality_model(
    spark: SparkSession, stats: DataFrame, data_dir: str
) -> quality_classifier.QualityModel | None:
    """Fit on the labels of all documents in ``stats`` that are not held out."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return quality_classifier.fit(
        stats.join(labels.select("doc_id", "quality"), "doc_id"), label="quality"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that a document is of good quality, learned from the labels
    of two thirds of the documents."""
    stats = materialize(
        quality_classifier.with_statistics(texts(spark, data_dir)).select("doc_id", "statistics")
    )
    model = quality_model(spark, stats, data_dir)
    scored = stats.select(
        "doc_id",
        held_out().alias("held_out"),
        quality_classifier.score(model, F.col("statistics")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures of every document, its host's failure rate, and whether
    the document is kept."""
    found = host_rules.apply_rules(texts(spark, data_dir, "source"), keep_text=False)
    return found.select(
        "doc_id", *host_rules.MEASURES, "base_failed", "kept", "host_failure_rate", "host_condemned"
    )


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose last quarter
    is replaced by the start of the next document, and how alike the
    fingerprints of the document, its copy and the next document are."""
    docs = texts(spark, data_dir).withColumn("text", F.coalesce("text", F.lit("")))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = materialize(
        surrogate_key(
            docs.select("doc_id", F.length("text").alias("n_chars")),
            ["doc_id"],
            start=0,
            id_col="place",
            num_partitions=ranges,
        )
    )
    n = order.count()
    after = order.select(
        F.col("doc_id").alias("next_id"), ((F.col("place") + n - 1) % max(n, 1)).alias("place")
    )
    pairs = order.join(after, "place").select(
        "doc_id", "next_id", F.floor(F.col("n_chars") / 4).cast("int").alias("cut")
    )
    heads = docs.join(
        pairs.select(F.col("doc_id").alias("before"), F.col("next_id").alias("doc_id"), "cut"),
        "doc_id",
    ).select(
        F.col("before").alias("doc_id"),
        F.col("doc_id").alias("next_id"),
        "cut",
        F.left("text", F.col("cut")).alias("head"),
    )
    edited = docs.join(heads, "doc_id").withColumn(
        "edited", F.concat(F.left("text", F.length("text") - F.col("cut")), "head")
    )
    marked = materialize(
        edited.select(
            "doc_id",
            "next_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            "text",
            "edited",
        )
        .transform(order_minhash.fingerprint, "edited")
        .withColumnRenamed("fingerprint", "edited_fingerprint")
        .transform(order_minhash.fingerprint, "text")
        .drop("text", "edited")
    )
    others = marked.select(
        F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint")
    )
    like = order_minhash.likeness
    return (
        marked.join(others, "next_id")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            "fingerprint",
            "edited_fingerprint",
            like("fingerprint", "edited_fingerprint").alias("near_edited"),
            like("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word
    shingles, directly or through others."""
    return ngram_join.near_duplicates(texts(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and return what each
    record says of its page."""
    folder = fresh_location(spark, "warc")
    warc.write(read_table(spark, data_dir, "pages"), folder)
    return warc.read(spark, folder).select(
        F.col("key").cast("long").alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in every document, and how
    usual its links are in all documents."""
    found = token_alignment.align(
        texts(spark, data_dir),
        tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(
        found.withColumn("groups_sha256", digest).drop("groups"), "alignment", compression="zstd"
    )
    counts = materialize(token_alignment.pair_counts(aligned), "pair-counts")
    return token_alignment.with_strength(aligned, counts).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


#: Labels whose phrases are counted wherever they stand.
PLAIN_LABELS = ("cc-by", "gpl", "reserved")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document: labels, and where phrases of the three most
    usual ones stand."""
    found = license_scan.scan(texts(spark, data_dir))
    plain = F.filter("notices", lambda n: n["label"].isin(*PLAIN_LABELS))
    places = F.flatten(F.transform(plain, lambda n: n["places"]))

    def labels(notices: Column) -> Column:
        names = F.transform(notices, lambda n: n["label"])
        return F.concat_ws(",", F.array_sort(F.array_distinct(names)))

    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        labels(plain).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0)).alias(
            "score"
        ),
    )


def repeat_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words per document: how many, the one with the most
    periods, and digests of all runs and of the text without the repeats."""
    found = periodic_runs.find_repeats(docs)
    more = "l.length * r.period - r.length * l.period"  # periods that l has beyond r
    ranked = F.expr(
        f"array_sort(runs, (l, r) -> CASE WHEN {more} <> 0 THEN -sign({more})"
        " WHEN l.start <> r.start THEN sign(l.start - r.start)"
        " ELSE sign(l.period - r.period) END :: int)"
    )
    lines = F.transform(
        "runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"], F.lit("\n"))
    )
    return found.withColumn("most", F.get(ranked, F.lit(0))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.*",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.replace(F.concat_ws("", lines), F.lit(",\n"), F.lit("\n")), 256).alias(
            "runs_sha256"
        ),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
