"""Aligning the tokens of two tokenizers over the same texts.

One tokenizer is a byte-level BPE, the other a sentencepiece model. Both read the same
bytes, a space and the text, so their tokens can be laid side by side: two tokens are
linked where their bytes overlap, and where both tokenizers end a token at the same
byte, a group ends.

All texts of a batch are merged in lockstep. A vector holds one pointer into the first
and one into the second token sequence of every text. Each step links the two tokens
that a text's pointers stand at, moves on the pointer whose token ends first, or both
where a group ends, and drops the texts that are done. Long texts are cut into lanes,
at places where no token can reach across, so that no single text holds up the others.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripframe.llm.batches import read_bytes, runs
from tripframe.llm.bpe_trie import SPACE, byte_letters

#: How a byte-level BPE cuts a text into words before it looks for tokens.
WORDS = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: A space and all up to the next space that follows something else than white space.
#: No token of either kind reaches across the start of such a part.
OTHER_SPACE = SPACE.replace(" ", "", 1)
PART = re.compile(f" [{SPACE}]*(?:[^{SPACE}]+(?:[{OTHER_SPACE}][{SPACE}]*)?)*")

#: Parts in a lane at most.
LANE = 256

#: Characters aligned together: each takes some hundred bytes of vectors meanwhile.
ALIGNED_CHARS = 1_000_000

#: Pairs of tokens that are sent to every executor as a whole; beyond that, counts and
#: texts are joined by shuffling both.
SMALL = 4_000_000

ADDED = {
    "n_a": (pa.int64(), T.LongType()),
    "n_b": (pa.int64(), T.LongType()),
    "n_groups": (pa.int64(), T.LongType()),
    "n_links": (pa.int64(), T.LongType()),
    "groups": (pa.string(), T.StringType()),
}
PAIR = {"a": pa.int32(), "b": pa.int32(), "n": pa.int32()}
STRENGTH = ("n_best", "count_sum")


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and sizes, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Tokens:
    """Tokens of many sequences, one sequence after another."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray):
        self.ids, self.sizes = ids, sizes
        self.starts = np.cumsum(sizes) - sizes

    def taken(self, sequences: np.ndarray) -> Tokens:
        """The tokens of these sequences, in this order."""
        sizes = self.sizes[sequences]
        return Tokens(self.ids[ranges(self.starts[sequences], sizes)], sizes)


class Aligner:
    """Encodes texts with both tokenizers and merges the results."""

    def __init__(self, byte_bpe: bytes, pieces: bytes):
        spec = json.loads(byte_bpe)
        letters = {ord(c): b for c, b in byte_letters().items()}
        special = {token["content"] for token in spec["added_tokens"]}
        ranks = {
            token.translate(letters).encode("latin-1"): i
            for token, i in spec["model"]["vocab"].items()
            if token not in special
        }
        if sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError("the ids of the byte-level BPE must follow its merges")
        self.first = tiktoken.Encoding(
            "first", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}
        )
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.space = self.second.piece_to_id("▁")
        self.first_bytes = np.zeros(len(ranks), np.int64)
        self.first_bytes[list(ranks.values())] = [len(token) for token in ranks]
        size = self.second.get_piece_size()
        self.second_bytes = np.array(
            [
                1 if self.second.is_byte(i)
                else len(self.second.id_to_piece(i).replace("▁", " ").encode())
                for i in range(size)
            ]
        )
        width = len(str(max(len(ranks), size)))
        numbers = [str(i).encode().ljust(width + 1, b"\0") for i in range(max(len(ranks), size))]
        self.digits = np.frombuffer(b"".join(numbers), np.uint8).reshape(-1, width + 1)

    def encode(self, parts: list[str]) -> tuple[Tokens, Tokens, np.ndarray]:
        """Tokens of each part by both tokenizers, and whether their bytes agree."""
        data = [part.encode() for part in parts]
        size = np.fromiter(map(len, data), np.int64, len(data))
        # the parts are encoded as one text, but for those that would join the next one
        open_end = np.fromiter((part[-1].isspace() for part in parts), bool, len(parts))
        closed = np.flatnonzero(~open_end)
        ids = self.first.encode_ordinary("".join([parts[i] for i in closed]))
        alone = [self.first.encode_ordinary(parts[i]) for i in np.flatnonzero(open_end)]
        ids = np.array(ids + list(chain.from_iterable(alone)), np.int32)
        order = np.concatenate([closed, np.flatnonzero(open_end)])
        ends = np.searchsorted(np.cumsum(self.first_bytes[ids]), np.cumsum(size[order])) + 1
        first = Tokens(ids, np.diff(ends, prepend=0)).taken(np.argsort(order))
        # the model puts a space before each text, which is a part's own
        found = self.second.encode([part[1:] for part in parts], num_threads=1)
        found = [ids or [self.space] for ids in found]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        second = Tokens(np.fromiter(chain.from_iterable(found), np.int32, sizes.sum()), sizes)
        spelt = np.add.reduceat(self.second_bytes[second.ids], second.starts) if parts else size
        agree = (spelt == size) & np.fromiter(("▁" not in part for part in parts), bool, len(parts))
        return first, second, agree

    def merge(self, first: Tokens, second: Tokens, lane_of_part: np.ndarray):
        """Links between the tokens of equal parts, and which tokens end a group.

        Returns the linked places in the first and the second sequence, and for each
        of the two a flag per token.
        """
        end_a = np.cumsum(self.first_bytes[first.ids])
        end_b = np.cumsum(self.second_bytes[second.ids])
        cut_a, cut_b = np.zeros(len(end_a), bool), np.zeros(len(end_b), bool)
        begins = np.flatnonzero(np.diff(lane_of_part, prepend=-1))
        at_a, at_b = first.starts[begins], second.starts[begins]
        stop = np.append(at_a[1:], len(end_a))
        links_a, links_b = [at_a[:0]], [at_b[:0]]
        while len(at_a):
            links_a.append(at_a)
            links_b.append(at_b)
            a, b = end_a[at_a], end_b[at_b]
            both = a == b
            cut_a[at_a[both]] = True
            cut_b[at_b[both]] = True
            at_a, at_b = at_a + (a <= b), at_b + (b <= a)
            going = at_a < stop
            if not going.all():
                at_a, at_b, stop = at_a[going], at_b[going], stop[going]
        return np.concatenate(links_a), np.concatenate(links_b), cut_a, cut_b

    def written(self, first: Tokens, second: Tokens, cut_a, cut_b, text_a, text_b, texts: int):
        """The groups of each text as ``a1,a2|b1;a3|b2,b3``, as one Arrow array."""
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        before_b = np.append(0, np.flatnonzero(cut_b) + 1)  # second tokens before each group
        through_a = np.flatnonzero(cut_a) + 1
        place_a = np.arange(len(cut_a)) + before_b[group_a]
        place_b = np.arange(len(cut_b)) + through_a[group_b]
        marks_b = np.where(cut_b, ord(";"), ord(","))
        marks_b[np.flatnonzero(np.diff(text_b, append=texts))] = 0  # nothing after the last
        characters = np.empty((len(cut_a) + len(cut_b), self.digits.shape[1]), np.uint8)
        characters[place_a], characters[place_b] = self.digits[first.ids], self.digits[second.ids]
        characters[place_a, -1] = np.where(cut_a, ord("|"), ord(","))
        characters[place_b, -1] = marks_b
        used = characters > 0
        sizes = np.zeros(texts, np.int64)
        widths = used.sum(1)
        np.add.at(sizes, text_a, widths[place_a])
        np.add.at(sizes, text_b, widths[place_b])
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        return pa.StringArray.from_buffers(
            texts, pa.py_buffer(offsets.tobytes()), pa.py_buffer(characters[used].tobytes())
        )

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns of ``ADDED`` and the linked pairs of ids, for each text."""
        number: dict[str, int] = defaultdict(count().__next__)
        cut = [PART.findall(" " + text) if text else [] for text in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        parts = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        first, second, agree = self.encode(list(number))
        text = np.repeat(np.arange(len(texts)), sizes)
        differs = np.bincount(text[~agree[parts]], minlength=len(texts)) > 0
        parts, text = parts[~differs[text]], text[~differs[text]]
        place = np.arange(len(text)) - np.searchsorted(text, text)  # of a part in its text
        lanes = np.cumsum(place % LANE == 0)
        first, second = first.taken(parts), second.taken(parts)
        text_a, text_b = np.repeat(text, first.sizes), np.repeat(text, second.sizes)
        links_a, links_b, cut_a, cut_b = self.merge(first, second, lanes)
        totals = [
            np.bincount(which, minlength=len(texts))
            for which in (text_a, text_b, text_a[cut_a], text_a[links_a])
        ]
        groups = self.written(first, second, cut_a, cut_b, text_a, text_b, len(texts))
        size_a, size_b = len(self.first_bytes), len(self.second_bytes)
        pairs = (text_a[links_a] * size_a + first.ids[links_a]) * size_b + second.ids[links_b]
        pairs, n = np.unique(pairs, return_counts=True)
        ends = np.searchsorted(pairs, np.arange(len(texts) + 1) * size_a * size_b)
        columns = (pairs // size_b % size_a, pairs % size_b, n)
        listed = pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()),
            pa.StructArray.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, PAIR.values(), strict=True)], list(PAIR)
            ),
        )
        return [*(pa.array(total, pa.int64()) for total in totals), groups, listed]


@lru_cache(maxsize=1)
def aligner_for(byte_bpe: bytes, pieces: bytes) -> Aligner:
    """One aligner per worker process, kept from task to task."""
    return Aligner(byte_bpe, pieces)


def align(df: DataFrame, byte_bpe_path: str, pieces_path: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by the alignment of its tokens under two tokenizers.

    ``byte_bpe_path`` is a byte-level BPE in JSON (A), ``pieces_path`` a sentencepiece
    BPE model (B) that puts a space before each text; A reads the text with that space,
    and special strings in it are plain text. New columns:

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: numbers of tokens, groups and links;
    * ``groups``: the ids of each group in order, as ``a1,a2|b1;a3|b2,b3``;
    * ``pairs``: each linked pair of ids ``a`` and ``b`` and its number ``n`` of links.

    A NULL or empty text has no tokens, nor has one that a tokenizer does not spell back
    byte for byte. Every row is aligned by itself, so repeated rows give equal results;
    columns of ``df`` named like a new one are dropped, and an empty table gives an empty
    one. Both files are read once, on the driver, and travel with the tasks.
    """
    byte_bpe, pieces = read_bytes(byte_bpe_path), read_bytes(pieces_path)
    new = {*ADDED, "pairs", *STRENGTH}
    kept = [c for c in df.columns if c != text and c.lower() not in new]
    pair = T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in PAIR]))
    schema = T.StructType(
        [df.schema[c] for c in kept]
        + [T.StructField(name, kind) for name, (_, kind) in ADDED.items()]
        + [T.StructField("pairs", pair)]
    )

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_for(byte_bpe, pieces)
        for batch in batches:
            at = 0
            for texts in runs(batch.column(len(kept)), ALIGNED_CHARS):
                carried = batch.slice(at, len(texts)).columns[: len(kept)]
                yield pa.RecordBatch.from_arrays(
                    carried + aligner.align(texts), [f.name for f in schema]
                )
                at += len(texts)

    return df.select(*kept, text).mapInArrow(aligned, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the whole table hold each pair of ids, as ``links``, and whether
    that is the most for the pair's ``b``, as ``best``."""
    counts = (
        aligned.select(F.inline("pairs"))
        .groupBy("a", "b")
        .agg(F.sum("n").alias("links"))
    )
    most = F.max("links").over(Window.partitionBy("b"))
    return counts.select("*", (F.col("links") == most).alias("best"))


def with_strength(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Replace ``pairs`` by how usual a row's links are in the whole table.

    ``n_best`` is the number of links whose pair is the most frequent one of its ``b``,
    ties included; ``count_sum`` adds up the frequency of every link's pair. ``aligned``
    must give the same rows each time, as a written table does.
    """
    numbered = aligned.withColumn("__row", F.monotonically_increasing_id())
    known = F.broadcast(counts) if counts.count() <= SMALL else counts
    found = (
        numbered.select("__row", F.inline("pairs"))
        .join(known, ["a", "b"])
        .groupBy("__row")
        .agg(
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("n") * F.col("links")).alias("count_sum"),
        )
    )
    none = {name: F.coalesce(name, F.lit(0)) for name in STRENGTH}
    return numbered.drop("pairs").join(found, "__row", "left").withColumns(none).drop("__row")
