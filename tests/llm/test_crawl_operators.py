"""Archives and address filters on small made-up pages."""

import hashlib
import re

from pyspark.sql import functions as F

from tripframe.llm import url_filters, warc
from tripframe.sources.storage import fresh_location


def test_archives_give_back_every_page(spark):
    long = "é" * 700
    record = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {1: long, 2: long, 3: "short", 4: "short", 5: None, 6: record * 3, 7: record, 8: long}
    pages |= {i: "page\r\n\r\n" * (i % 9) for i in range(10, 60)}
    rows = [(i, "http://a.example.com/x y", html, "kept") for i, html in pages.items()]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    folder = fresh_location(spark, "warc")
    warc.write(df.repartition(3), folder)
    found = {int(r["key"]): r for r in warc.read(spark, folder).collect()}
    assert sorted(found) == sorted(pages)
    for i, html in pages.items():
        data = (html or "").encode()
        assert found[i]["payload_bytes"] == len(data)
        assert found[i]["digest"] == hashlib.sha1(data).hexdigest()
        assert found[i]["payload"] == (html or "")
        assert found[i]["refers_to"] == ("8" if i in (1, 2) else None)
        assert found[i]["record_type"] == ("revisit" if i in (1, 2) else "response")


def test_archives_tell_a_damaged_payload(spark):
    folder = fresh_location(spark, "warc")
    html = "a" * 2000
    rows = [(1, "http://a.example.com", html), (2, "http://a.example.com", html), (3, "", "short")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write(df.coalesce(1), folder)
    # deliberately corrupted for the test: the header stays, the payload changes
    damaged = fresh_location(spark, "warc")
    lines = spark.read.text(folder, wholetext=True)
    lines.select(F.replace("value", F.lit("aaaa"), F.lit("abba"))).write.option("lineSep", "\n").text(damaged)
    found = {r["key"]: r for r in warc.read(spark, damaged).collect()}
    wrong = html.replace("aaaa", "abba")
    assert [found[k]["payload"] for k in "123"] == [wrong, wrong, "short"]
    assert found["1"]["digest"] == found["2"]["digest"] == hashlib.sha1(wrong.encode()).hexdigest()


def test_archives_have_all_fields_and_are_read_in_any_order_of_them(spark):
    folder, moved = fresh_location(spark, "warc"), fresh_location(spark, "warc")
    rows = [(i, "http://a.example.com", "a" * 2000) for i in (1, 2)] + [(3, None, "short")]
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), folder)
    archive = spark.read.text(folder, wholetext=True)
    text = archive.first()["value"]
    assert len(re.findall(r"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", text)) == 3
    assert text.count("WARC-Profile: " + warc.SAME_PAYLOAD) == text.count("WARC-Type: revisit") == 1
    # made up for the test: the type comes after the id, and names are in small letters
    swapped = F.regexp_replace("value", r"(WARC-Type: \w+)\r\n(WARC-Record-ID: [^\r]+)", "$2\r\n$1")
    small = F.replace(swapped, F.lit("Content-Length:"), F.lit("content-length:"))
    archive.select(small).write.option("lineSep", "\n").text(moved)
    found = [{(r["key"], r["record_type"], r["digest"]) for r in warc.read(spark, f).collect()} for f in (folder, moved)]
    assert len(found[0]) == 3 and found[0] == found[1]


def test_lists_hold_from_addition_to_removal(spark):
    entries = spark.createDataFrame(
        [
            ("spam", "Example.com", "add", 10),
            ("spam", "example.com", "add", 10),
            ("spam", "example.com", "remove", 20),
            ("spam", "example.com", "add", 30),
            ("adult", "b.example.com", "add", 15),
            ("adult", "c.example.com", "add", 5),
            ("adult", "c.example.com", "remove", 5),
            (None, "example.com", "add", 1),
        ],
        "list string, domain string, action string, at int",
    )
    visits = [
        ("http://a.example.com/x", 9, []),
        ("http://a.example.com/x", 10, ["spam"]),
        ("HTTPS://user@B.EXAMPLE.com:80?q", 19, ["adult", "spam"]),
        ("https://b.example.com", 20, ["adult"]),
        ("https://example.com/b.example.com", 31, ["spam"]),
        ("https://c.example.com", 6, []),
        ("https://notexample.com", 31, []),
        ("not an address", 31, []),
        (None, 31, []),
        ("https://example.com", None, []),
    ]
    captures = spark.createDataFrame(
        [(i, u, t, "old") for i, (u, t, _) in enumerate(visits)] * 2,
        "i int, url string, fetched_at int, blocked string",
    )
    found = url_filters.filter_captures(captures, entries).collect()
    assert len(found) == 2 * len(visits)
    for row in found:
        assert row["matched_lists"] == visits[row["i"]][2]
        assert row["blocked"] == bool(visits[row["i"]][2])
