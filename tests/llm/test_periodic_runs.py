"""Runs of repeated words against a plain search over every period."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tripframe.llm import periodic_runs, queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every (start, length, period), sorted by start and period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def repetitive(rng):
    """A made-up text of parts that repeat with short and long periods."""
    words = []
    for _ in range(rng.randrange(6)):
        unit = rng.choices("abcdef"[: rng.randrange(1, 6)], k=rng.choice([1, 2, 3, 7, 8, 16, 33, 70]))
        words += (unit * rng.randrange(1, 9))[: rng.randrange(1, 300)]
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [repetitive(rng) for _ in range(150)]
    texts += [None, "", " \n\t", "one", "x " * 23, "x " * 24, "a\x0bb\x0cc\xa0d é\n" * 20]
    texts += ["x y " * 20_000, texts[0], texts[0]]
    return spark.createDataFrame(
        [(i, text, "old") for i, text in enumerate(texts)], "doc_id long, text string, runs string"
    )


def test_runs_equal_a_plain_search(docs):
    for row in periodic_runs.find_repeats(docs).collect():
        words = WORD.findall(row["text"] or "")
        if len(words) > 5000:
            assert [tuple(r) for r in row["runs"]] == [(0, len(words), 2)]
            continue
        expected = plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == expected
        assert row["collapsed"] == without_repeats(words, expected)


def test_the_report_names_the_run_with_most_periods(docs):
    short = docs.where(F.coalesce(F.length("text"), F.lit(0)) < 10_000).drop("runs")
    texts = {row["doc_id"]: row["text"] for row in short.collect()}
    for row in queries.repeat_report(short).collect():
        words = WORD.findall(texts[row["doc_id"]] or "")
        runs = plain_runs(words)
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (row["n_runs"], row["start"], row["length"], row["period"]) == (len(runs), *best)
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        listed = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert row["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        left = without_repeats(words, runs)
        assert row["collapsed_sha256"] == hashlib.sha256(left.encode()).hexdigest()


def test_an_empty_table_has_no_runs(docs):
    assert periodic_runs.find_repeats(docs.where("false")).count() == 0
