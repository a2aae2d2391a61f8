"""Stretches of a text that repeat with a period, and texts without the repeats.

A run is a stretch of consecutive words that repeats itself every ``period``
words at least three times, taken as far as it goes. Runs are found by catching
squares over dyadic blocks: as soon as a block of 8, 16, 32, ... words is complete,
a catcher keeps it, and every word appended after it is the end of a new suffix
that the catcher compares with its block. A match ``p`` words on means that the
text repeats there with period ``p``; grown to both sides, the squares of one
stretch merge into one run. A catcher of ``b`` words only looks as far as ``2 b``
words on, because longer periods are caught by longer blocks, so a text of n words
takes about n comparisons for each block size.

The texts of a batch are read one after another as a single long text, with a word
of its own after each so that no repeat reaches across, and all catchers of one
block size advance together in NumPy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.batches import runs as text_runs

#: A run has at least this many words, and at least this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: Words of the shortest blocks. A run of ``LEAST_WORDS`` with a shorter period
#: still holds one of these whole, followed by its copy.
FIRST_BLOCK = 8

#: Suffixes compared at once, which bounds the memory of very long texts.
TOGETHER = 1 << 20

MIX = np.uint64(0x9E3779B97F4A7C15)


def doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``2 * size`` words from those of ``size`` words."""
    first, second = hashes[: max(0, len(hashes) - size)], hashes[size:]
    mixed = (first ^ (first >> np.uint64(29))) * MIX + second
    return mixed ^ (mixed >> np.uint64(32))


def caught(hashes: np.ndarray, size: int, nearest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of ``size`` words that recur ``nearest`` to ``2 * size - 1`` words on.

    Yields the starts of such blocks and how far on they recur, both ascending.
    """
    width = 2 * size - nearest
    starts = np.arange(0, len(hashes) - nearest, size)
    padded = np.concatenate([hashes, np.zeros(2 * size, np.uint64)])
    suffixes = sliding_window_view(padded, width)
    step = max(1, TOGETHER // width)
    for at in range(0, len(starts), step):
        blocks = starts[at : at + step]
        row, on = np.nonzero(suffixes[blocks + nearest] == hashes[blocks, None])
        yield blocks[row], on + nearest


def alike(one: np.ndarray, other: np.ndarray) -> int:
    """How many words two stretches share from their start."""
    at, step, end = 0, 64, min(len(one), len(other))
    while at < end:
        differ = one[at : at + step][: end - at] != other[at : at + step][: end - at]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return end


def stretch(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    end = at + period + alike(words[at:], words[at + period :])
    start = at - alike(words[:at][::-1], words[: at + period][::-1])
    return start, end


def without_known(
    at: np.ndarray, period: np.ndarray, alive: np.ndarray, found: tuple[int, int, int]
) -> None:
    """Drop squares that repeat what a stretch already says: inside it, a multiple
    of its period leads to the same stretch."""
    start, end, known = found
    part = slice(*np.searchsorted(at, (start, end)))
    alive[part] &= (at[part] + period[part] > end) | (period[part] % known > 0)


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """All runs of a sequence of word numbers, as rows (start, length, period).

    ``longest`` is the number of words of its longest text.
    """
    hashes = (words.astype(np.uint64) + np.uint64(1)) * MIX
    for size in (1, 2, 4):
        hashes = doubled(hashes, size)
    size, nearest, known, done = FIRST_BLOCK, 1, [], []
    while LEAST_PERIODS * nearest <= longest and len(hashes) > nearest:
        for at, period in caught(hashes, size, nearest):
            alive = np.ones(len(at), bool)
            for found in known if len(at) else ():
                without_known(at, period, alive, found)
            here = int(alive.argmax()) if len(at) else 0
            while here < len(at) and alive[here]:
                p = int(period[here])
                start, end = stretch(words, int(at[here]), p)
                if end - start > p:
                    known.append((start, end, p))
                    without_known(at, period, alive, known[-1])
                alive[here] = False
                here += int(alive[here:].argmax())
        hashes = doubled(hashes, size)
        size, nearest = 2 * size, 2 * size
        done += known
        known = [k for k in known if k[1] - k[0] >= nearest + size]
    least: dict[tuple[int, int], int] = {}
    for start, end, period in done:
        if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            least[start, end] = min(period, least.get((start, end), period))
    rows = sorted((start, period, end - start) for (start, end), period in least.items())
    return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


RUNS = "array<struct<start: long, length: long, period: long>>"
NUMBERS = ("start", "length", "period")


def runs_of_texts(texts: list[str]) -> tuple[list[np.ndarray], list[str]]:
    """The runs of each text, and its words joined by single spaces without the
    repeats: of each run, only the first period stays."""
    number: dict[bytes | int, int] = defaultdict(count().__next__)
    cut = [text.encode().split() for text in texts]
    sizes = np.fromiter(map(len, cut), np.int64, len(cut))
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    # a text's place in the batch stands for the one word that ends it
    numbers = (number[word] for i, words in enumerate(cut) for word in (*words, i))
    found = find_runs(np.fromiter(numbers, np.int64, first[-1]), int(sizes.max(initial=0)))
    bounds = np.searchsorted(found[:, 0], first)
    per_text, left = [], []
    for i, words in enumerate(cut):
        own = found[bounds[i] : bounds[i + 1]] - (first[i], 0, 0)
        if len(own):
            kept = np.ones(len(words), bool)
            for start, length, period in own.tolist():
                kept[start + period : start + length] = False
            words = compress(words, kept)
        per_text.append(own)
        left.append(b" ".join(words).decode())
    return per_text, left


def find_repeats(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs``, the runs of words in ``text``, and ``collapsed``, its words
    without the repeats.

    Words are separated by ASCII white space. A run is counted with its smallest
    period, starts and lengths are in words from 0, and runs are sorted by start
    and period. ``collapsed`` keeps the first period of each run and joins words by
    one space.

    A NULL or empty text has no runs and an empty ``collapsed``. Every row is read by
    itself, so repeated rows give equal results; columns named like a new one are
    replaced, and an empty table gives an empty one. A text of any length is read
    whole, at about 100 bytes of memory per word.
    """
    kind = pa.struct([(name, pa.int64()) for name in NUMBERS])

    @F.arrow_udf(f"runs {RUNS}, collapsed string")
    def repeats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, collapsed = [], []
            for texts in text_runs(batch):
                per_text, left = runs_of_texts(texts)
                found += per_text
                collapsed += left
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            rows = np.concatenate([np.empty((0, 3), np.int64), *found])
            values = pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(kind))
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), values), pa.array(collapsed, pa.string())],
                ["runs", "collapsed"],
            )

    return (
        df.withColumn("__repeats", repeats(F.col(text)))
        .withColumns({name: F.col(f"__repeats.{name}") for name in ("runs", "collapsed")})
        .drop("__repeats")
    )
