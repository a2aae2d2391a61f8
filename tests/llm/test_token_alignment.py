"""Alignments against a direct comparison of the two libraries' tokens."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripframe.llm import queries, token_alignment
from tripframe.llm.batches import runs
from tripframe.llm.bpe_trie import byte_letters

ODD = [
    None,
    "",
    " ",
    "  two  spaces \n\n and\tmore ",
    "<|endoftext|> and <s> are plain text </s>",
    "a▁b is spelt back differently",
    "漢字 mixed \U0001f600 é é \x00 \x1c!\xa0x",
    "wordswithoutspaces" * 400,
    "the same text twice",
    "the same text twice",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def direct(files):
    """Groups and linked pairs of a text, from all pairs of its tokens."""
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = {ord(c): b for c, b in byte_letters().items()}
    spelt = {i: t.translate(letters).encode("latin-1") for t, i in first.get_vocab().items() if "<|" not in t}

    def placed(ids, to_bytes):
        found, at = [], 0
        for i in ids:
            found.append((at, at + len(to_bytes(i)), i))
            at = found[-1][1]
        return found

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    def groups_and_pairs(text):
        ids_a, ids_b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        whole = (" " + text).encode()
        if not text or b"".join(map(spelt.get, ids_a)) != whole or b"".join(map(piece, ids_b)) != whole:
            return [], Counter()
        a, b = placed(ids_a, spelt.get), placed(ids_b, piece)
        groups, start = [], 0
        for end in sorted({x[1] for x in a} & {x[1] for x in b}):
            groups.append(tuple([i for s, _, i in side if start <= s < end] for side in (a, b)))
            start = end
        pairs = Counter((i, j) for s, e, i in a for t, f, j in b if t < e and s < f)
        return groups, pairs

    return groups_and_pairs


def listed(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


def test_alignments_equal_a_direct_comparison(spark, files, direct):
    rng = random.Random(5)
    letters = "aab  \n\té漢'sx1,.$\xa0　 \x85\x0b"
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(500)]
    rows = [(i, text, "kept", "old") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, groups string")
    found = token_alignment.align(docs, *files).collect()
    assert len(found) == len(texts)
    for row in found:
        groups, pairs = direct(texts[row["doc_id"]] or "")
        assert row["source"] == "kept"
        assert row["groups"] == listed(groups)
        assert {(p["a"], p["b"]): p["n"] for p in row["pairs"]} == pairs
        sizes = (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups))
        assert (row["n_a"], row["n_b"], row["n_groups"]) == sizes
        assert row["n_links"] == sum(pairs.values())


def test_links_are_judged_by_the_whole_table(spark, files, direct, odd_dir, monkeypatch):
    texts = {r["doc_id"]: r["text"] for r in queries.texts(spark, odd_dir).limit(150).collect()}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    monkeypatch.setattr(queries, "texts", lambda *_: docs)
    known = {i: direct(text or "") for i, text in texts.items()}
    total = sum((pairs for _, pairs in known.values()), Counter())
    most = Counter()
    for (_, b), n in total.items():
        most[b] = max(most[b], n)
    for small in (token_alignment.SMALL, 0):  # counts sent to all executors, and shuffled
        monkeypatch.setattr(token_alignment, "SMALL", small)
        for row in queries.aligned_tokens(spark, odd_dir).collect():
            groups, pairs = known[row["doc_id"]]
            assert row["n_best"] == sum(n for p, n in pairs.items() if total[p] == most[p[1]])
            assert row["count_sum"] == sum(n * total[p] for p, n in pairs.items())
            digest = hashlib.sha256(listed(groups).encode()).hexdigest() if groups else ""
            assert row["groups_sha256"] == digest


def test_an_empty_table_has_no_alignments(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    aligned = token_alignment.align(none, *files)
    assert token_alignment.with_strength(aligned, token_alignment.pair_counts(aligned)).count() == 0


def test_long_batches_are_aligned_in_small_runs():
    texts = pa.array(["a" * 400_000] * 5)
    sizes = [len(run) for run in runs(texts, token_alignment.ALIGNED_CHARS)]
    assert sizes == [3, 2]
