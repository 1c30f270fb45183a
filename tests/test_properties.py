"""Property tests: tokenizing and cleaning agree with plain Python on arbitrary text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lexrec.functions.numeric import clean_currency
from lexrec.functions.text import word_tokens

WORD_SPLIT = re.compile(r"[^A-Za-z0-9_]+")


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=40))
def test_tokens_match_python_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, text string")
    got = {r.i: list(r.t) for r in df.select("i", word_tokens("text").alias("t")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == [w for w in WORD_SPLIT.split(text) if w]


# Unicode White_Space code points, stripped from both ends of an amount.
WHITE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"

AMOUNT = st.one_of(
    st.from_regex(r"\A\s?-?\$?\$?[0-9]{1,4}(\.[0-9]{1,2})?\s?\Z"),
    st.text(alphabet="$0123456789.,- nUSD/a\x85\xa0\u3000\x1c\n", max_size=8),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(AMOUNT, min_size=1, max_size=30))
def test_clean_currency_matches_python(spark, amounts):
    df = spark.createDataFrame([(i, a) for i, a in enumerate(amounts)], "i long, a string")
    got = {r.i: r.v for r in df.select("i", clean_currency("a").alias("v")).collect()}
    for i, a in enumerate(amounts):
        text = a.replace("$", "").strip(WHITE)
        ok = re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text) is not None
        assert got[i] == (float(text) if ok else None)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(0, 50)), min_size=1, max_size=120),
    st.integers(1, 9),
)
def test_numbering_matches_brute_force_under_any_partitioning(spark, rows, partitions):
    from lexrec.operators.panes import number_rows

    # A unique sequence number makes the order total, so the expected ranks are exact.
    data = [(k, v, i) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, v int, i long").repartition(partitions)
    got = {r.i: r.rank for r in number_rows(df, ["v", "i"], ["k"]).collect()}
    expected = {}
    for key in {k for k, _, _ in data}:
        ordered = sorted((v, i) for k, v, i in data if k == key)
        expected.update({i: n + 1 for n, (_, i) in enumerate(ordered)})
    assert got == expected
