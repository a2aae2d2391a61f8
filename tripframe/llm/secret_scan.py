"""Finding secrets in texts: known key formats, and strings that look random.

Known formats are patterns. Keys without a known format are found by two
character Markov models, one of random strings and one of ordinary
identifiers: a long identifier whose characters are much likelier under the
first is reported as well. Both models are counts of character pairs over a
labelled sample that the corpus itself gives: what the patterns match is
random, every other identifier is ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.llm.batches import runs

#: Known formats in the order in which spans with one start are listed: the
#: pattern, the group whose length counts, the least length, and what a text
#: must hold, in lower case, for the pattern to match at all.
FORMATS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
        ("passw", "secret", "token", "api"),
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20, ("akia",)),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24, ("",)),
}
KINDS = (*FORMATS, "random")

#: Runs of identifier characters long enough to hold a key.
CANDIDATE = re.compile("[A-Za-z0-9+/_=-]{20,}")

#: Mean log-likelihood ratio per character from which a candidate is random.
THRESHOLD = 1.0

#: Code of each byte: identifier characters from 1, everything else 0.
ALPHABET = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SIZE = len(ALPHABET) + 1
CODES = np.zeros(256, np.int64)
CODES[list(ALPHABET)] = np.arange(1, SIZE)

Span = tuple[int, int, str]


def known_spans(text: str, values: bool = False) -> list[Span]:
    """Matches of the known formats as (start, end, kind), or of assignments only
    the assigned values."""
    found, lower = [], text.lower()
    for kind, (pattern, group, least, needs) in FORMATS.items():
        if any(need in lower for need in needs):
            found += [
                (*m.span(group if values else 0), kind)
                for m in pattern.finditer(text)
                if len(m.group(group)) >= least
            ]
    return found


def covered(spans: list[Span]) -> list[tuple[int, int]]:
    """The parts of a text that lie in any span, in order and without overlaps."""
    parts: list[tuple[int, int]] = []
    for start, end, _ in sorted(spans):
        if parts and start <= parts[-1][1]:
            start, end = parts[-1][0], max(end, parts.pop()[1])
        parts.append((start, end))
    return parts


def pair_counts(text: str) -> np.ndarray:
    """How often each identifier character follows another."""
    codes = CODES[np.frombuffer(text.encode(), np.uint8)]
    return np.bincount(codes[:-1] * SIZE + codes[1:], minlength=SIZE * SIZE)


def train(df: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each pair of characters, random to ordinary.

    Counts cover every text; tasks send at most one row per pair and class. A known
    secret counts as random in full, and no part of it as ordinary. Half
    the weight of the random model is spread evenly over all characters, for keys
    in alphabets the sample lacks; with no sample at all it is even altogether.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, SIZE * SIZE), np.int64)
        for batch in batches:
            for texts in runs(batch.column(0)):
                for value in texts:
                    counts[0] += pair_counts(value)
                    known = known_spans(value, values=True)
                    for start, end, _ in known:
                        counts[1] += pair_counts(value[start:end])
                    for start, end in covered(known):
                        counts[0] -= pair_counts(value[start:end])
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cells), pa.array(counts.ravel()[cells])], ["cell", "n"]
        )

    counts = np.zeros(2 * SIZE * SIZE)
    summed = (
        df.select(text)
        .mapInArrow(count, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    for cell, n in summed.collect():
        counts[cell] = n
    words, keys = counts.reshape(2, SIZE, SIZE)[:, 1:, 1:]
    words = words + 1
    even = keys.sum(1, keepdims=True) + SIZE
    keys = keys + even / keys.shape[1]
    shares = [x / x.sum(1, keepdims=True) for x in (keys, words)]
    ratio = np.zeros((SIZE, SIZE))
    ratio[1:, 1:] = np.log(shares[0]) - np.log(shares[1])
    return ratio


def find_spans(text: str, ratio: np.ndarray) -> list[Span]:
    """All spans of a text by start, then by kind as listed."""
    found, at = known_spans(text), 0
    for start, end in [*covered(found), (len(text), len(text))]:
        # what known spans leave of an identifier is judged by itself
        for m in CANDIDATE.finditer(text, at, start):
            codes = CODES[np.frombuffer(m.group().encode(), np.uint8)]
            if ratio[codes[:-1], codes[1:]].mean() > THRESHOLD:
                found.append((*m.span(), "random"))
        at = end
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def redact_text(text: str, spans: list[Span], mark: str) -> str:
    """The text with every span, or run of overlapping spans, replaced."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])


def scan(df: DataFrame, ratio: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of (start, end, kind) in characters, end
    exclusive, with the models' ratio from ``train``.

    A NULL or empty text has no secrets. Each row is judged by itself; a column
    named ``secrets`` is replaced.
    """

    @F.arrow_udf("array<struct<start: long, end: long, kind: string>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [find_spans(t, ratio) for texts in runs(batch) for t in texts]
            rows = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in f] for f in found]
            yield pa.array(rows, pa.list_(SPAN))

    return df.withColumn("secrets", spans(F.col(text)))


def redact(
    df: DataFrame, ratio: np.ndarray, text: str = "text", mark: str = "[secret]"
) -> DataFrame:
    """Replace every secret in ``text`` with ``mark``; NULL texts stay NULL."""

    @F.arrow_udf("string")
    def cleaned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    redact_text(t, find_spans(t, ratio), mark)
                    for texts in runs(batch)
                    for t in texts
                ],
                pa.string(),
            )

    return df.withColumn(text, F.when(F.col(text).isNotNull(), cleaned(F.col(text))))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
