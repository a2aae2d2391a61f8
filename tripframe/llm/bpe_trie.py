"""Byte-level BPE encoding of whole corpora by walking a trie of their words.

The distinct words of a batch go into a byte trie. A depth-first walk gives
every node the last token of its path's encoding: the one vocabulary entry
that ends the path and may follow the last token of the node where that entry
begins. A prefix that many words share is thus encoded once, and a word's ids
are read back by stepping from last token to last token. Decoding joins the
bytes of the ids.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripframe.llm.batches import read_bytes, runs, structs

BYTES = [bytes([b]) for b in range(256)]

#: White space and what follows it up to the next: no word reaches across the
#: start of such a chunk, so chunks are cut into words on their own.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")

#: Bits that number a token, so that a pair of them is one number.
TOKEN_BITS = 24

#: What a worker remembers: chunks, the longest one worth it, pairs of tokens.
CACHE_CHUNKS, CACHE_CHARS, CACHE_JOINS = 1_000_000, 48, 2_000_000


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files:
    printable Latin-1 characters for themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class TrieEncoder:
    """Encoder and decoder for a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        self.letters = {ord(c): b for c, b in byte_letters().items()}
        to_bytes = self.to_bytes
        self.ids = {to_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.rank = {
            tuple(map(to_bytes, pair if isinstance(pair, list) else pair.split(" "))): i
            for i, pair in enumerate(spec["model"]["merges"])
        }
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        #: also keeps the special strings when it splits a text by them
        self.marks = re.compile(
            "(" + ("|".join(map(re.escape, self.special)) or "(?!)") + ")"
        )
        self.cut = Tokenizer.from_buffer(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.tokens = {i: t for t, i in self.ids.items()} | {
            i: t.encode() for t, i in self.special.items()
        }
        #: tokens numbered from 1; 0 stands for the start of a word
        self.spelt = [b"", *self.ids]
        self.id_of = [-1, *self.ids.values()]
        self.numbers = {token: i for i, token in enumerate(self.spelt) if i}
        self.longest = max(map(len, self.spelt))
        self.joins: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.marked = {t: array("I", [i]).tobytes() for t, i in self.special.items()}

    def to_bytes(self, token: str) -> bytes:
        """A token or word, spelt in the letters of vocabulary files, as bytes."""
        return token.translate(self.letters).encode("latin-1")

    def merge(self, word: bytes) -> list[bytes]:
        """Plain byte-pair merging of a short word, earliest merge rule first."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            found = [
                (self.rank[pair], i)
                for i, pair in enumerate(zip(parts, parts[1:], strict=False))
                if pair in self.rank
            ]
            if not found:
                break
            _, i = min(found)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, pair: int) -> bool:
        """Whether the second token of a pair may stand right after the first
        (0 at the start)."""
        before = self.spelt[pair >> TOKEN_BITS]
        token = self.spelt[pair % (1 << TOKEN_BITS)]
        fits = self.merge(before + token) == [x for x in (before, token) if x]
        if len(self.joins) >= CACHE_JOINS:
            self.joins.clear()
        self.joins[pair] = fits
        return fits

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Ids of each word, as little-endian 32-bit integers."""
        root: dict = {}
        for word in words:
            node = root
            for byte in self.to_bytes(word):
                node = node.setdefault(BYTES[byte], {})
            node[""] = word
        encoded = {}
        numbers, joins, longest = self.numbers, self.joins, self.longest
        last, sizes = [0], [0]
        walk = [(child, 1, key) for key, child in root.items()]
        while walk:
            node, depth, path = walk.pop()  # of the path, as much as a token can hold
            del last[depth:], sizes[depth:]
            # the last token seldom begins before the one a byte earlier
            likely = sizes[-1] + 1
            for size in chain(
                range(likely, 0, -1), range(likely + 1, min(depth, longest) + 1)
            ):
                token = numbers.get(path[-size:])
                if token:
                    pair = last[depth - size] << TOKEN_BITS | token
                    fits = joins.get(pair)
                    if fits is None:
                        fits = self.follows(pair)
                    if fits:
                        last.append(token)
                        sizes.append(size)
                        break
            for key, child in node.items():
                if key == "":
                    at, found = depth, []
                    while at:
                        found.append(self.id_of[last[at]])
                        at -= sizes[at]
                    encoded[child] = array("I", found[::-1]).tobytes()
                else:
                    walk.append((child, depth + 1, path[1 - longest :] + key))
        return encoded

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text; the vocabulary's special strings inside a text
        become their ids."""
        cut = []
        for text in texts:
            parts = self.marks.split(text)
            chunks = CHUNK.findall(parts[0])
            for mark, part in zip(parts[1::2], parts[2::2], strict=True):
                chunks += [mark, *CHUNK.findall(part)]
            cut.append(chunks)
        if len(self.known) >= CACHE_CHUNKS:
            self.known.clear()
        self.known.update(self.marked)
        new = {chunk for chunks in cut for chunk in chunks}.difference(self.known)
        words = {chunk: [word for word, _ in self.cut(chunk)] for chunk in new}
        ids = self.encode_words({word for found in words.values() for word in found})
        for chunk, found in words.items():
            self.known[chunk] = b"".join(map(ids.__getitem__, found))
        encoded = [b"".join(map(self.known.__getitem__, chunks)) for chunks in cut]
        for chunk in new:
            if len(chunk) > CACHE_CHARS:
                del self.known[chunk]
        return encoded

    def decode(self, ids: bytes) -> str:
        tokens = map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(tokens).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: bytes) -> TrieEncoder:
    """One encoder per worker process, kept from task to task."""
    return TrieEncoder(tokenizer_json)


def encode(df: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Add ``ids``, the token ids of ``text`` as an array.

    A NULL or empty text gives an empty array. Rows are encoded on their own,
    so repeated rows get equal ids; a column named ``ids`` is replaced. The
    tokenizer file is read once, on the driver, and travels with the tasks.
    """
    spec = read_bytes(tokenizer_path)

    @F.arrow_udf("array<long>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(spec)
        for batch in batches:
            found = [i for run in runs(batch) for i in encoder.encode_batch(run)]
            yield pa.array(
                [np.frombuffer(i, "<u4") for i in found], pa.list_(pa.int64())
            )

    return df.withColumn("ids", ids(F.col(text)))


def decode(df: DataFrame, tokenizer_path: str, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids in ``ids`` stand for.

    NULL or no ids give an empty text; bytes that are no UTF-8 become U+FFFD.
    """
    spec = read_bytes(tokenizer_path)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(spec)
        for batch in batches:
            yield pa.array(
                [encoder.decode(np.array(i.as_py() or [], "<u4").tobytes()) for i in batch],
                pa.string(),
            )

    return df.withColumn("decoded", decoded(F.col(ids)))


DIGESTS = {
    "n_tokens": pa.int64(),
    "ids_sha256": pa.string(),
    "decoded_sha256": pa.string(),
}


def round_trip_digests(df: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """Encode ``text``, decode the ids again, and keep digests of both.

    Adds ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (of the decoded text in UTF-8), for
    checking an encoding without storing it. NULL reads as an empty text.
    """
    spec = read_bytes(tokenizer_path)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = encoder_for(spec)
        for batch in batches:
            rows = [
                (
                    len(ids) // 4,
                    hashlib.sha256(ids).hexdigest(),
                    hashlib.sha256(encoder.decode(ids).encode()).hexdigest(),
                )
                for run in runs(batch)
                for ids in encoder.encode_batch(run)
            ]
            yield structs(DIGESTS, rows)

    return (
        df.withColumn("__digests", digests(F.col(text)))
        .withColumns({n: F.col(f"__digests.{n}") for n in DIGESTS})
        .drop("__digests")
    )

