"""Fingerprints that tell how far apart two texts are by edit distance.

Order MinHash: every run of three words is numbered by occurrence, so that
repeats count, and minimal ones under several hash functions are chosen. Each
choice of two keeps the order in which they stand in the text and is hashed as a
pair. Two texts agree in a pair only if they share both runs in the same order,
which moving passages about destroys, unlike with plain MinHash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripframe.llm.host_rules import words_of

#: Pairs drawn from a text, each under a hash function of its own.
PAIRS = 24

#: Run hashes with their places. The n-th repeat of a run hashes anew.
NUMBERED = """
CASE WHEN size(array_distinct(__runs)) = size(__runs)
  THEN transform(__runs, (h, i) -> struct(h AS v, i AS i))
  ELSE flatten(transform(
    array(sort_array(transform(__runs, (h, i) -> struct(h AS v, i AS i)))),
    s -> flatten(transform(
      array(filter(sequence(0, size(s) - 1), j -> j = 0 OR s[greatest(j - 1, 0)].v != s[j].v)),
      first -> flatten(transform(first, (b, r) -> transform(
        sequence(b, coalesce(get(first, r + 1), size(s)) - 1),
        j -> struct(if(j = b, s[j].v, xxhash64(s[j].v, j - b)) AS v, s[j].i AS i))))))))
END"""

#: Low bits that hold a run's place. No text has more words than they can count.
PLACE_BITS = 28
PLACE = f"{(1 << PLACE_BITS) - 1}L"

#: Each hash function orders the runs by how far their hash lies above its start, going
#: round after the greatest number. The starts lie evenly among all 64-bit numbers.
STARTS = [((f << 64) // PAIRS - (1 << 63)) >> PLACE_BITS << PLACE_BITS for f in range(PAIRS)]
STARTS_SQL = ", ".join(f"CAST('{start}' AS BIGINT)" for start in STARTS)

#: Run hashes in order, their low bits replaced by the run's place in the list.
SORTED = f"""
sort_array(transform(__numbered, (r, i) ->
  shiftleft(shiftright(r.v, {PLACE_BITS}), {PLACE_BITS}) | CAST(i AS BIGINT)))"""

#: The two minimal runs of a text under each hash function, in text order: the two that
#: follow its start. One sort of runs and starts together finds them for all functions.
DRAWN = f"""
element_at(transform(array({SORTED}), s -> element_at(transform(
  array(sort_array(concat(s, array({STARTS_SQL})))),
  mixed -> transform(array({STARTS_SQL}), (start, f) -> element_at(transform(
    array(int(array_position(mixed, start)) - 1 - f),
    below -> element_at(transform(
      array(struct(
        __numbered[int(s[below % size(s)] & {PLACE})] AS a,
        __numbered[int(s[(below + 1) % size(s)] & {PLACE})] AS b)),
      p -> CASE WHEN size(s) = 1 THEN xxhash64(p.a.v, f)
        WHEN p.a.i < p.b.i THEN xxhash64(p.a.v, p.b.v, f)
        ELSE xxhash64(p.b.v, p.a.v, f) END), 1)), 1))), 1)), 1)"""


def fingerprint(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint``: one 16-digit number in hexadecimal per pair drawn.

    Equal texts have equal fingerprints. A text of one or two words counts as one
    run; all texts without words, NULL and empty ones too, share one fingerprint.
    A column named ``fingerprint`` is replaced.
    """
    return (
        df.withColumn("__words", words_of(F.coalesce(F.col(text), F.lit(""))))
        .withColumn(
            "__runs",
            F.expr(
                "CASE WHEN size(__words) < 3 THEN array(xxhash64(__words)) ELSE"
                " transform(sequence(0, size(__words) - 3),"
                " i -> xxhash64(__words[i], __words[i + 1], __words[i + 2])) END"
            ),
        )
        .withColumn("__numbered", F.expr(NUMBERED))
        .withColumn(
            "fingerprint",
            F.array_join(
                F.transform(F.expr(DRAWN), lambda h: F.lpad(F.hex(h), 16, "0")), ""
            ),
        )
        .drop("__words", "__runs", "__numbered")
    )


def likeness(one: str, other: str) -> Column:
    """Share of equal pairs in two fingerprints, from 0 to 1."""
    return F.expr(
        f"size(filter(sequence(0, {PAIRS - 1}), i ->"
        f" substr({one}, 16 * i + 1, 16) = substr({other}, 16 * i + 1, 16))) / {PAIRS}D"
    )
