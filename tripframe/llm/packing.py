"""Packing tokenized documents into fixed-length training sequences.

Documents longer than a sequence give full sequences first; what is left of
them, and all shorter documents, are packed by shortest-pack-first over the
histogram of lengths: lengths are placed longest first, each into the packs
with the most room, and since documents of equal length are interchangeable,
only counts of packing patterns are kept. The histogram has at most one entry
per length, so the plan is small however many documents there are. It is joined
back by rank: the k-th piece of a length takes the k-th place planned for it.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tripframe.llm.batches import read_bytes, runs
from tripframe.llm.bpe_trie import byte_letters
from tripframe.sources.storage import materialize

#: Words remembered per worker, and the longest one worth remembering.
CACHE_WORDS, CACHE_BYTES = 200_000, 48

#: Words encoded together; the tokenizer's results take much more room than the ids.
TOGETHER = 10_000

#: How the tokenizer cuts a text in lower case: contractions, letters, digits, the rest.
CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

#: The same for texts of Latin letters and common punctuation, and what no such text has.
LETTERS, DIGITS = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾"
LATIN = re.compile(
    rf"'(?:[stmd]|re|ve|ll)|[{LETTERS}]+|[{DIGITS}]|[^\t-\r \x85\xa0{LETTERS}{DIGITS}]+"
)
OTHER = re.compile("[^\x01-\xff\u2010-\u2027\u2030-\u205e]|<\\|")

#: What the tokenizer's vocabulary marks the end of a word with, and a byte for it.
WORD_END, END = "</w>", "\0"

PIECE = {
    "start": (pa.int64(), T.LongType()),
    "length": (pa.int64(), T.LongType()),
    "ids_crc32": (pa.int64(), T.LongType()),
    "doc_tokens": (pa.int64(), T.LongType()),
    "ids": (pa.list_(pa.int32()), T.ArrayType(T.IntegerType())),
    "task": (pa.int32(), T.IntegerType()),
    "place": (pa.int64(), T.LongType()),
}


def latin_encoding(spec: dict) -> tiktoken.Encoding | None:
    """The tokenizer for words that :data:`LATIN` cut and that end with ``END``; none
    if it cuts words in another way."""
    if CUT not in (step.get("pattern", {}).get("Regex") for step in steps(spec["pre_tokenizer"])):
        return None
    letters = {ord(c): b for c, b in byte_letters().items()}
    special = {token["content"] for token in spec["added_tokens"]}
    ranks = {}
    for token, i in spec["model"]["vocab"].items():
        if token not in special:
            word = token.removesuffix(WORD_END)
            end = END if word != token else ""
            ranks[word.translate(letters).encode("latin-1") + end.encode()] = i
    return tiktoken.Encoding(
        "words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={}
    )


def steps(pre_tokenizer: dict | None) -> list[dict]:
    """The parts of a pre-tokenizer that may be a sequence."""
    found = pre_tokenizer or {}
    return found.get("pretokenizers", [found])


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space and ignores case.

    Texts of Latin letters are cut into words here and encoded at once. Of other texts
    each word is encoded on its own and looked up when it comes again."""

    def __init__(self, tokenizer_json: bytes):
        self.spec = tokenizer_json
        self.latin = latin_encoding(json.loads(tokenizer_json))
        self.known: dict[bytes, bytes] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks
        tokenizer = Tokenizer.from_buffer(self.spec)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        other = [not self.latin or OTHER.search(text) is not None for text in texts]
        found = iter(self.encode_others(list(compress(texts, other))))
        return [
            next(found) if o else self.encode_latin(text)
            for text, o in zip(texts, other, strict=True)
        ]

    def encode_latin(self, text: str) -> bytes:
        words = LATIN.findall(text.lower())
        if not words:
            return b""
        words.append("")
        return self.latin.encode_to_numpy(END.join(words)).astype("<u4").tobytes()

    def encode_others(self, texts: list[str]) -> list[bytes]:
        cut = []
        for text in texts:
            data = text.encode()
            # the tokenizer ignores case, but for the special strings in a text
            cut.append((data if b"<|" in data else data.lower()).split())
        if len(self.known) >= CACHE_WORDS:
            self.known.clear()
        new = list({word for words in cut for word in words}.difference(self.known))
        for start in range(0, len(new), TOGETHER):
            part = new[start : start + TOGETHER]
            found = self.tokenizer.encode_batch_fast(
                [word.decode() for word in part], add_special_tokens=False
            )
            self.known.update(
                (word, array("I", x.ids).tobytes()) for word, x in zip(part, found, strict=True)
            )
        encoded = [b"".join(map(self.known.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > CACHE_BYTES:
                del self.known[word]
        return encoded


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: bytes) -> WordEncoder:
    """One encoder per worker process, kept from task to task."""
    return WordEncoder(tokenizer_json)


def cut_pieces(
    df: DataFrame, tokenizer_path: str, text: str, size: int, end_id: int, with_ids: bool
) -> DataFrame:
    """Tokenize each text, add ``end_id``, and cut it every ``size`` tokens.

    ``task`` and ``place`` number the pieces of each length within a task.
    """
    spec = read_bytes(tokenizer_path)
    added = {k: v for k, v in PIECE.items() if with_ids or k != "ids"}
    kept = [c for c in df.columns if c != text and c.lower() not in (*PIECE, *PLACED)]
    schema = T.StructType(
        [df.schema[c] for c in kept] + [T.StructField(k, v[1]) for k, v in added.items()]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_for(spec), array("I", [end_id]).tobytes()
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            at = 0
            for texts in runs(batch.column(len(kept))):
                rows, pieces = [], []
                for ids in encoder.encode(texts):
                    ids += end
                    total = len(ids) // 4
                    for start in range(0, total, size):
                        part = ids[4 * start : 4 * (start + size)]
                        n = len(part) // 4
                        rows.append(at)
                        pieces.append(
                            (start, n, zlib.crc32(part), total)
                            + ((np.frombuffer(part, "<i4"),) if with_ids else ())
                            + (task, seen[n])
                        )
                        seen[n] += 1
                    at += 1
                carried = batch.select(range(len(kept))).take(pa.array(rows, pa.int64()))
                columns = zip(*pieces, strict=True)
                yield pa.RecordBatch.from_arrays(
                    carried.columns
                    + [pa.array(c, v[0]) for c, v in zip(columns, added.values(), strict=True)],
                    [*kept, *added],
                )

    return df.select(*kept, text).mapInArrow(cut, schema)


def plan_packs(histogram: dict[int, int], size: int) -> dict[str, np.ndarray]:
    """Shortest-pack-first over a histogram of lengths.

    Returns runs of places: pieces number ``rank`` to ``rank + count - 1`` of
    ``length`` go to sequences ``sequence`` and on, each at ``offset``.
    """
    room: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)  # free -> pattern -> packs
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            free = max((f for f in room if room[f]), default=0)
            if free < length:  # as many pieces as fit go into each new pack
                each = size // length
                for pieces, packs in ((each, left // each), (left % each, 1)):
                    if pieces and packs:
                        room[size - pieces * length][(length,) * pieces] = packs
                break
            pattern, packs = room[free].popitem()
            if packs > left:
                room[free][pattern] = packs - left
            placed = min(packs, left)
            longer, after = (*pattern, length), room[free - length]
            after[longer] = after.get(longer, 0) + placed
            left -= placed
        for free in [f for f in room if not room[f]]:
            del room[free]
    places, taken, first = [], defaultdict(int), 0
    for patterns in room.values():
        for pattern, packs in patterns.items():
            offset = 0
            for length in pattern:
                places.append((length, taken[length], first, offset, first + packs))
                taken[length] += packs
                offset += length
            first += packs
    names = ("length", "rank", "sequence", "offset", "sequence_end")
    table = np.array(sorted(places), np.int64).reshape(-1, len(names))
    return dict(zip(names, table.T, strict=True))


#: Room for ranks beside the length in one sortable number.
RANK_BITS = 44

PLACED = ("sequence_id", "offset")

#: Share of padding at most. Where whole documents leave more, as when all have a little
#: over half a sequence, they are cut into shorter pieces.
PADDING = 0.05

#: Counts of pieces per task and length that are sent to every executor as a whole.
SMALL = 1_000_000


def pack(
    df: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    size: int = 2048,
    end_id: int = 1,
    with_ids: bool = True,
) -> DataFrame:
    """Pack the texts of ``df`` into sequences of at most ``size`` tokens.

    One row per piece of a document: the other columns of ``df``, ``start``
    (tokens of the document before it), ``length``, ``ids_crc32``,
    ``doc_tokens`` (with the end token), with ``with_ids`` the ``ids``
    themselves, and its place: ``sequence_id`` and ``offset``. A sequence has no
    gaps before its last token. Documents are cut only where they are longer than a
    sequence, unless more than ``PADDING`` of all room would stay empty.

    A NULL or empty text is the end token alone. Repeated rows are packed once
    each, an empty table gives no rows, and columns of ``df`` named like a new
    one are dropped.
    """
    for cut in (size, size // 2, size // 4, size // 8):
        pieces = materialize(
            cut_pieces(df, tokenizer_path, text, max(1, cut), end_id, with_ids), "pieces"
        )
        counted = materialize(
            pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), "piece-counts"
        )
        totals = counted.groupBy("length").agg(F.sum("n").alias("n")).collect()
        histogram = {row["length"]: row["n"] for row in totals}
        plan = plan_packs(histogram, size)
        tokens = sum(length * n for length, n in histogram.items())
        sequences = int(plan["sequence_end"].max(initial=0))
        if tokens >= (1 - PADDING) * size * sequences or sequences == -(-tokens // size):
            break
    before = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starts = counted.select(
        "task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__first")
    )
    if counted.count() <= SMALL:  # pieces and their ids then stay where they are
        starts = F.broadcast(starts)
    keys = (plan["length"] << RANK_BITS) + plan["rank"]

    @F.arrow_udf("sequence_id long, offset long")
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        ranks = rank.to_numpy(zero_copy_only=False)
        wanted = (length.to_numpy(zero_copy_only=False) << RANK_BITS) + ranks
        at = np.searchsorted(keys, wanted, "right") - 1
        return pa.StructArray.from_arrays(
            [
                pa.array(plan["sequence"][at] + ranks - plan["rank"][at]),
                pa.array(plan["offset"][at]),
            ],
            list(PLACED),
        )

    ranked = pieces.join(starts, ["task", "length"]).withColumn(
        "__place", placed("length", F.col("__first") + F.col("place"))
    )
    columns = [c for c in pieces.columns if c not in ("task", "place")]
    return ranked.select(*columns, *(F.col(f"__place.{c}") for c in PLACED))
