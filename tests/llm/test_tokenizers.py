"""Encoding, counting and packing against the tokenizer libraries themselves."""

import os
import zlib
from array import array
from collections import defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripframe.llm import bpe_trie, packing, token_counts

ODD = [
    None,
    "",
    " ",
    "  two  spaces \n\n and\tmore ",
    "don't we'll 12345 x1y",
    "<|endoftext|>inside<|endoftext|> a text",
    "漢字 mixed \U0001f600 é é ▁ \x00 \x1c!",
    "a" * 3000,
    "-" * 200 + " " * 200 + "end",
    "the same text twice",
    "the same text twice",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "kept", -1) for i, text in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids_crc32 int")


def test_trie_ids_equal_the_library_and_decode_back(docs):
    file = path("byte_bpe_50k.json")
    library = Tokenizer.from_file(file)
    found = bpe_trie.decode(bpe_trie.encode(docs, file), file).collect()
    assert len(found) == len(ODD)
    for row in found:
        text = row["text"] or ""
        assert row["ids"] == library.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_every_prefix_is_counted_as_the_library_does(docs):
    file = path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    found = token_counts.token_counts(docs, file, limit=8, with_prefixes=True).collect()
    for row in found:
        text = row["text"] or ""
        cuts = [len(library.encode(text[:i])) for i in range(min(len(text), 300) + 1)]
        assert row["prefix_tokens"][:301] == cuts
        assert row["n_tokens"] == len(library.encode(text))
        assert row["over_limit"] == (row["n_tokens"] > 8)
        if len(text) <= 300:
            assert row["chars_in_limit"] == max(i for i, n in enumerate(cuts) if n <= 8)


def test_packed_sequences_hold_every_id_once_without_gaps(docs):
    file = path("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    found = packing.pack(docs, file, size=16).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        assert row["source"] == "kept"
        assert row["ids_crc32"] == zlib.crc32(array("I", row["ids"]).tobytes())
        documents[row["doc_id"]].append((row["start"], row["ids"]))
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for i, text in enumerate(ODD):
        whole = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for _, ids in sorted(documents[i]) for x in ids] == whole
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 16


def test_packing_leaves_little_room():
    lengths = {n: 5 + n % 7 for n in range(1, 2048)}
    plan = packing.plan_packs(lengths, 2048)
    total = sum(n * count for n, count in lengths.items())
    assert total / (2048 * (plan["sequence"].max() + 1)) > 0.97


@pytest.mark.parametrize("histogram", [{100: 1000}, {1200: 100, 100: 5000}, {1: 20_000}])
def test_equal_lengths_share_sequences(histogram):
    plan = packing.plan_packs(histogram, 2048)
    total = sum(n * count for n, count in histogram.items())
    assert total / (2048 * plan["sequence_end"].max()) > 0.95
    placed = sorted(zip(plan["length"], plan["rank"], plan["sequence_end"] - plan["sequence"], strict=True))
    for length, count in histogram.items():
        ranks = [(rank, n) for size, rank, n in placed if size == length]
        assert sum(n for _, n in ranks) == count
        assert all(a + n == b for (a, n), (b, _) in zip(ranks, ranks[1:], strict=False))


def test_documents_are_cut_where_whole_ones_would_leave_much_room(spark):
    docs = spark.range(60).selectExpr("id AS doc_id", "repeat('a ', 1099) AS text")
    found = packing.pack(docs, path("word_bpe_49k.json"), with_ids=False)
    sequences = found.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), F.max(F.col("offset") + F.col("length")).alias("end")
    )
    rows = sequences.collect()
    assert all(row["length"] == row["end"] <= 2048 for row in rows)
    assert sum(row["length"] for row in rows) == 60 * 1100 > 0.95 * 2048 * len(rows)


def test_empty_tables_give_no_rows(docs):
    none = docs.where(F.lit(False))
    assert bpe_trie.encode(none, path("byte_bpe_50k.json")).count() == 0
    assert packing.pack(none, path("word_bpe_49k.json")).count() == 0


def test_words_of_latin_texts_are_encoded_without_being_remembered():
    file = path("word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    with open(file, "rb") as spec:
        encoder = packing.WordEncoder(spec.read())
    texts = [
        "Ça va? It's 'SO' x12²½ and\xa0we’ll see!'s µ–ª …",
        "''ll 'Re 'd'm\x1c\x85...'t ÀÉÎõü÷×ÿß",
        "jekyll internationalization qzxv" * 50,
        "",
    ]
    want = [array("I", library.encode(text).ids).tobytes() for text in texts]
    assert encoder.encode(texts) == want
    assert not encoder.known
    assert encoder.encode(["Σ <|endoftext|> ΟΔΟΣ"])[0] == array(
        "I", library.encode("Σ <|endoftext|> ΟΔΟΣ").ids
    ).tobytes()
