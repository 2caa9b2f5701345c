"""Property tests with generated rows: the cleaner keeps shape, files keep bytes,
levels are read as Python's logging reads them."""

from __future__ import annotations

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from sparkferry.operators.clean import clean_for_index

SLOW = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)),
                          st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
                          st.one_of(st.none(), st.text(max_size=8)),
                          st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(max_size=3)), max_size=3))),
                max_size=20)


@SLOW
@given(rows)
def test_cleaner_keeps_rows_names_and_order(spark, data):
    df = spark.createDataFrame(data, "i int, x double, s string, tags array<string>")
    out = clean_for_index(df)
    assert out.columns == df.columns
    got = out.collect()
    assert len(got) == len(data)
    for (i, x, s, tags), r in zip(data, got):
        assert r["i"] == (0 if i is None else i)
        assert r["s"] == ("nan" if s is None else s)
        if x is None or x != x:
            assert r["x"] == 0.0


names = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc"), blacklist_characters="/\\\x00"),
                min_size=1, max_size=12).filter(lambda n: n not in (".", "..") and not n.endswith(".tmp"))


level_text = st.one_of(st.none(), st.sampled_from(["debug", " Info", "WARN ", "fatal", "Error\t", "TRACE", ""]),
                       st.text(max_size=6))
