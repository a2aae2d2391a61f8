"""Licence notices against a plain search for their phrases."""

import re

import pytest

from tripframe.llm import license_scan, queries
from tripframe.llm.license_scan import Notice

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

TEXTS = [
    None,
    "",
    " .,- ",
    "One more, CC-BY: and cc\x00by; c c by, ccby.",
    "all rights all rights reserved rights reserved ALL RIGHTS RESERVED",
    "The GNU General Public License, version 3; not the General License of the Public.",
    "Licensed under the Apache License, Version 2.0 (the License).",
    "Apache License " + "word " * 60 + "version 2.0",
    "Ünder the MIT Lİcense, the MIT LICENSE é general publiç license",
    "cc by " * 5000,
]


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "old") for i, text in enumerate([*TEXTS, TEXTS[5]])]
    return spark.createDataFrame(rows, "doc_id long, text string, notices string")


def test_places_equal_a_plain_search(docs):
    for row in license_scan.scan(docs).collect():
        text = words((TEXTS + [TEXTS[5]])[row["doc_id"]])
        assert row["n_words"] == len(text)
        for label, phrase in PHRASES.items():
            size, phrase = len(phrase.split()), phrase.split()
            expected = [i for i in range(len(text)) if text[i : i + size] == phrase]
            found = [n["places"] for n in row["notices"] if n["label"] == label]
            assert found == ([expected] if expected else [])
        assert all(0 < n["score"] <= 1 for n in row["notices"])


def test_phrases_of_a_notice_must_stand_together(docs):
    labels = {
        row["doc_id"]: {n["label"]: n["score"] for n in row["notices"]}
        for row in license_scan.scan(docs).collect()
    }
    assert labels[6] == {"apache-2.0": pytest.approx(1)}
    assert labels[7] == {}
    assert set(labels[5]) == {"gpl", "gpl-3"}
    assert labels[5]["gpl"] < labels[5]["gpl-3"] == pytest.approx(1)


def test_own_notices_and_an_empty_table(docs):
    own = (Notice("own", "one more line", ("more",)),)
    found = {row["doc_id"]: row["notices"] for row in license_scan.scan(docs, notices=own).collect()}
    assert [n["places"] for n in found[3]] == [[1]]
    assert not any(notices for doc, notices in found.items() if doc != 3)
    assert license_scan.scan(docs.where("false")).count() == 0


def test_the_report_on_odd_documents(spark, odd_dir):
    texts = {r["doc_id"]: r["text"] for r in queries.texts(spark, odd_dir).collect()}
    for row in queries.document_licenses(spark, odd_dir).collect():
        text = words(texts[row["doc_id"]])
        at = sorted(
            (i, label)
            for label, phrase in PHRASES.items()
            for i in range(len(text))
            if text[i : i + len(phrase.split())] == phrase.split()
        )
        assert (row["n_words"], row["n_base"]) == (len(text), len(at))
        assert (row["first_word"], row["last_word"]) == ((at[0][0], at[-1][0]) if at else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in at}))
        assert set(filter(None, row["base_labels"].split(","))) <= set(row["labels"].split(","))
