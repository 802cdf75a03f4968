"""Generated text: cleaning laws hold for arbitrary strings, including control and
Unicode space characters (the strings are random, made up by the test)."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st


from shelfsense.functions import clean_text, coerce_flag

SPACES = ["\t", "\n", "\r", "\x00", "\x1f", "\x7f", " ", " ", " ", "\u0085", "　", "​"]
text = st.lists(st.one_of(st.sampled_from(SPACES), st.text(alphabet="abcXYZ.-é1", min_size=1, max_size=3)),
                max_size=8).map("".join)


@settings(max_examples=8, deadline=None)
@given(st.lists(text, min_size=1, max_size=25))
def test_clean_text_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", clean_text("v").alias("c"), clean_text(clean_text("v")).alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc
        if r.c is not None:
            assert r.c == r.c.strip(" ") and "  " not in r.c and r.c != ""
            assert not any(ch in r.c for ch in "\t\n\r\x00\x1f\x7f  \u0085　")
        padded = f" \t{r.v}  "
        assert spark.createDataFrame([(padded,)], "v string").select(clean_text("v")).first()[0] == r.c


@settings(max_examples=5, deadline=None)
@given(st.lists(st.sampled_from(["1", "t", "TRUE", " yes ", "Y", "0", "no", "", "maybe", "1.0"]), min_size=1))
def test_flag_is_total(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "v string").select(coerce_flag("v").alias("f")).collect()
    want = [v.strip().lower() in ("1", "t", "true", "y", "yes") for v in values]
    assert [r.f for r in got] == want

