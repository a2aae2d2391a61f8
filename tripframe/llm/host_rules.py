"""Quality rules for documents, and verdicts on the hosts they come from.

Each document is measured against rules on its length, repetition and symbols.
Rule failures are added up per host, and each host's failure rate is shrunk
towards that of all hosts by a beta prior estimated from the hosts themselves,
so that a handful of documents cannot condemn a host. Documents of a condemned
host must also keep to stricter limits; clean ones stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.sources.storage import materialize

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ADDED = (*MEASURES, "base_failed", "host_failure_rate", "host_condemned", "kept")

#: Hosts whose rates are sent to every executor as a whole; beyond that, documents and
#: rates are joined by shuffling both.
SMALL = 1_000_000


def without(text: Column, characters: str) -> Column:
    """``text`` with all of these characters taken out."""
    return F.translate(text, characters, "")


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    spaced = F.translate(text, SPACE, " " * len(SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def measured(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of ``text``; a NULL text has no words.

    Repeated words are those inside three-word windows that occur twice or more.
    Windows are sorted with their places, so that equal ones are neighbours;
    each place covers three words, and overlaps count once.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: F.length(without(line, SPACE)) > 0)
    return (
        df.withColumn("__words", words_of(value))
        .withColumn(
            "__windows",
            F.expr(
                "CASE WHEN size(__words) > 3 THEN transform(sequence(0, size(__words) - 3),"
                " i -> concat_ws(' ', __words[i], __words[i + 1], __words[i + 2])) END"
            ),
        )
        .withColumn(
            "__sorted",
            # most texts of few words repeat no window and need no sorting
            F.expr(
                "CASE WHEN size(array_distinct(__windows)) < size(__windows) THEN"
                " sort_array(transform(__windows, (w, i) -> struct(w, i))) END"
            ),
        )
        .withColumn(
            "__places",
            F.expr(
                "transform(filter(__sorted, (s, i) -> (i > 0 AND __sorted[i - 1].w = s.w)"
                " OR (i < size(__sorted) - 1 AND __sorted[i + 1].w = s.w)), s -> s.i)"
            ),
        )
        .withColumns(
            {
                "n_words": F.size("__words").cast("long"),
                "word_chars": F.length(without(value, SPACE)).cast("long"),
                "n_symbols": (F.length(value) - F.length(without(value, SYMBOLS))).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                "n_repeat_words": F.expr(
                    "CASE WHEN __places IS NULL THEN 0 ELSE size(array_distinct("
                    "flatten(transform(__places, p -> array(p, p + 1, p + 2))))) END"
                ).cast("long"),
            }
        )
        .drop("__words", "__windows", "__sorted", "__places")
    )


def base_failed() -> Column:
    """Too short, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def suspicious() -> Column:
    """Limits that only documents of condemned hosts must keep to."""
    n = F.col("n_words")
    return (
        (100 * F.col("n_repeat_words") > 30 * n)
        | (100 * F.col("n_symbols") > 10 * n)
        | (F.col("n_dup_lines") > 5)
    )


def judged(df: DataFrame, host: str, limit: float = 0.5) -> DataFrame:
    """Add rule verdicts to measured documents.

    ``host_failure_rate`` is the mean of the host's beta posterior: its documents
    that fail the base rules or look suspicious, beside a prior fitted to the
    rates of all hosts by their mean and variance. A host over ``limit`` is
    condemned. Documents without a host are judged alone.
    """
    failed = (base_failed() | suspicious()).cast("double")
    hosts = (
        df.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("__host"))
        .agg(F.count(F.lit(1)).alias("__n"), F.sum(failed).alias("__failed"))
    )
    rate = F.col("__failed") / F.col("__n")
    # moments of the hosts' true rates: the spread beyond what chance alone gives
    seen = hosts.agg(
        F.coalesce(F.avg(rate), F.lit(0.0)).alias("mean"),
        F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("spread"),
        F.coalesce(F.avg(1 / F.col("__n")), F.lit(0.0)).alias("chance"),
        F.count(F.lit(1)).alias("hosts"),
    ).first()
    mean = min(max(seen["mean"], 1e-3), 1 - 1e-3)
    noise = mean * (1 - mean)
    strength = max(1.0, noise / max(seen["spread"] - noise * seen["chance"], noise / 1000) - 1)
    rates = hosts.select(
        "__host",
        ((F.col("__failed") + mean * strength) / (F.col("__n") + strength)).alias(
            "host_failure_rate"
        ),
    )
    if seen["hosts"] <= SMALL:  # documents and their texts then stay where they are
        rates = F.broadcast(rates)
    return (
        df.join(rates, F.col(host) == F.col("__host"), "left")
        .drop("__host")
        .withColumn("base_failed", base_failed())
        .withColumn("host_condemned", F.coalesce(F.col("host_failure_rate") > limit, F.lit(False)))
        .withColumn("kept", ~F.col("base_failed") & ~(F.col("host_condemned") & suspicious()))
    )


def apply_rules(
    df: DataFrame, text: str = "text", host: str = "source", keep_text: bool = True
) -> DataFrame:
    """Measure every document, judge its host, and say whether it is kept.

    New columns (``ADDED``) replace columns of the same names. Repeated rows
    each count towards their host; an empty table gives an empty result. The
    measures are written once and read for both the hosts and the documents.
    """
    df = df.drop(*[c for c in df.columns if c.lower() in ADDED])
    rows = measured(df, text)
    return judged(materialize(rows if keep_text else rows.drop(text), "measured"), host)
