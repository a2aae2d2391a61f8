"""Exact token counts at every prefix of a text.

A byte-pair encoding has one property that makes prefixes cheap: the last
token of a prefix's encoding fixes the whole encoding, because what precedes
that token is itself the encoding of a shorter prefix. One pass over a text
therefore gives the exact number of tokens of *every* prefix, which answers
"does it fit", "how long is it" and "where do I cut" without encoding again.

Pieces never continue across a space, so the table of a text is the running
sum of the tables of its space-led segments, and segments seen before are
looked up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripframe.llm.batches import read_bytes, runs, structs

SEGMENT = re.compile(" +[^ ]*")

#: Bits that number a piece, so that a pair of them is one number.
PIECE_BITS = 24

#: What a worker remembers: segments, the longest one worth it, pairs of pieces.
CACHE_SEGMENTS, CACHE_CHARS, CACHE_JOINS = 1_000_000, 48, 2_000_000


class PrefixCounter:
    """Token counts of prefixes under a sentencepiece BPE model."""

    def __init__(self, model: bytes):
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.rank = {
            pieces.id_to_piece(i).replace("▁", " "): -pieces.get_score(i)
            for i in range(pieces.get_piece_size())
            if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))
        }
        self.pieces = ["", *self.rank]
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i}
        self.longest = max(map(len, self.rank), default=1)
        self.joins: dict[int, bool] = {}
        self.totals: dict[str, int] = {}

    def merge(self, text: str) -> list[str]:
        """Plain byte-pair merging of a short text, best piece first."""
        parts = list(text)
        while len(parts) > 1:
            found = [
                (self.rank[a + b], i)
                for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
                if a + b in self.rank
            ]
            if not found:
                break
            _, i = min(found)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, pair: int) -> bool:
        """Whether the second piece of a pair may stand right after the first
        (0 at the start, or after a character without a piece)."""
        before, piece = self.pieces[pair >> PIECE_BITS], self.pieces[pair % (1 << PIECE_BITS)]
        fits = self.merge(before + piece) == [x for x in (before, piece) if x]
        if len(self.joins) >= CACHE_JOINS:
            self.joins.clear()
        self.joins[pair] = fits
        return fits

    def prefixes(self, segments: list[str]) -> Iterator[list[int]]:
        """For each segment, the tokens of its prefixes, the empty one first.

        A segment starts from the table of the one before it as far as both
        begin alike, so sorted segments share that work. A list is valid until
        the next one is asked for.
        """
        ids, joins, longest = self.ids, self.joins, self.longest
        last, size, count, done = [0], [0], [0], ""
        for segment in segments:
            same = len(commonprefix((done, segment)))
            del last[same + 1 :], size[same + 1 :], count[same + 1 :]
            for end in range(same + 1, len(segment) + 1):
                # the last token seldom begins before the one a character earlier
                likely, first = end - 1 - size[-1], max(0, end - longest)
                for start in chain(range(likely, end), range(first, likely)):
                    piece = ids.get(segment[start:end])
                    if piece:
                        pair = last[start] << PIECE_BITS | piece
                        fits = joins.get(pair)
                        if fits is None:
                            fits = self.follows(pair)
                        if fits:
                            last.append(piece)
                            size.append(end - start)
                            count.append(count[start] + 1)
                            break
                else:  # a character without a piece becomes one token per byte
                    last.append(0)
                    size.append(1)
                    count.append(count[-1] + len(segment[end - 1].encode()))
            done = segment
            yield count

    def counts(self, texts: list[str], limit: int) -> list[tuple[int, int]]:
        """Tokens of each whole text, and the characters of its longest prefix
        with at most ``limit`` tokens."""
        cut = [self.segments(text) for text in texts]
        if len(self.totals) >= CACHE_SEGMENTS:
            self.totals.clear()
        new = sorted({s for parts in cut for s in parts}.difference(self.totals))
        totals = dict(zip(new, (c[-1] for c in self.prefixes(new)), strict=True))
        known = self.totals
        known.update(totals)
        found = []
        for text, parts in zip(texts, cut, strict=True):
            sizes = list(map(known.__getitem__, parts))
            n = sum(sizes)
            found.append((n, len(text) if n <= limit else self.fitting(parts, sizes, limit)))
        for segment in new:
            if len(segment) > CACHE_CHARS:
                del known[segment]
        return found

    def fitting(self, segments: list[str], sizes: list[int], limit: int) -> int:
        """Characters that fit in ``limit`` tokens, when not all segments do.

        Every segment adds a token at least, so the cut lies in the first one
        that leads beyond the limit."""
        at = int(np.searchsorted(np.cumsum(sizes), limit, "right"))
        room = limit - sum(sizes[:at])
        counts = next(self.prefixes([segments[at]]))
        within = max(i for i, n in enumerate(counts) if n <= room)
        return max(0, sum(map(len, segments[:at])) + within - 1)

    @staticmethod
    def segments(text: str) -> list[str]:
        """The model puts one space before a text and reads its own space mark
        as a space."""
        return SEGMENT.findall(" " + text.replace("▁", " ")) if text else []

    def table(self, text: str) -> np.ndarray:
        """Exact token count of ``text[:i]`` for every i from 0 to its length."""
        if not text:
            return np.zeros(1, np.int32)
        parts, base = [], 0
        for counts in self.prefixes(self.segments(text)):
            parts.append(np.asarray(counts[1:], np.int32) + base)
            base += counts[-1]
        table = np.concatenate(parts)
        table[0] = 0  # the model's own leading space, when nothing follows it
        return table


COUNTS = {
    "n_bytes": pa.int64(),
    "n_tokens": pa.int64(),
    "chars_in_limit": pa.int64(),
    "prefix_tokens": pa.list_(pa.int32()),
}


@lru_cache(maxsize=1)
def counter_for(model: bytes) -> PrefixCounter:
    """One counter per worker process, kept from task to task."""
    return PrefixCounter(model)


def token_counts(
    df: DataFrame,
    model_path: str,
    text: str = "text",
    limit: int = 4096,
    with_prefixes: bool = False,
) -> DataFrame:
    """Add token counts of ``text`` under the sentencepiece BPE model.

    New columns (replacing columns of these names): ``n_bytes`` (UTF-8 length),
    ``n_tokens``, ``over_limit`` (more than ``limit`` tokens) and
    ``chars_in_limit`` (length in characters of the longest prefix with at most
    ``limit`` tokens). With ``with_prefixes``, ``prefix_tokens`` holds the count
    at every prefix, the empty one first.

    A NULL text counts as empty: no bytes, no tokens, within the limit. Every
    row is counted by itself, so repeated rows and other columns play no part.
    The model is read once, on the driver, and travels with the tasks.
    """
    model = read_bytes(model_path)

    @F.arrow_udf(
        "n_bytes long, n_tokens long, chars_in_limit long, prefix_tokens array<int>"
    )
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_for(model)
        for batch in batches:
            rows = []
            for texts in runs(batch):
                counts = counter.counts(texts, limit)
                for value, (n, fits) in zip(texts, counts, strict=True):
                    table = counter.table(value) if with_prefixes else None
                    rows.append((len(value.encode()), n, fits, table))
            yield structs(COUNTS, rows)

    found = df.withColumn("__counts", counted(F.col(text)))
    added = {
        name: F.col(f"__counts.{name}")
        for name in ("n_bytes", "n_tokens", "chars_in_limit")
    } | {"over_limit": F.col("__counts.n_tokens") > limit}
    if with_prefixes:
        added["prefix_tokens"] = F.col("__counts.prefix_tokens")
    return found.withColumns(added).drop("__counts")
