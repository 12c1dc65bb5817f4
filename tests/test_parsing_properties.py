"""Strict date and money parsing agree with a plain-Python model on generated text."""

import model
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.functions import parsing as P

DATE_TEXT = st.one_of(
    st.builds(lambda d, m, y, s: f"{d}{s}{m}{s}{y}", st.integers(0, 40), st.integers(0, 14),
              st.integers(1, 9999).map(lambda y: f"{y:04d}"), st.sampled_from(["/", "-"])),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789/- .", max_size=12),
)
MONEY_TEXT = st.one_of(
    st.builds(lambda sign, a, b, pad: f"{pad}{sign}{a}{b}{pad}", st.sampled_from(["", "+", "-"]),
              st.integers(0, 10**18).map(str), st.sampled_from(["", ".", ".5", ".005", ".125", ".99", ".994", ".995"]),
              st.sampled_from(["", " ", "  "])),
    st.text(alphabet="0123456789+-., eEO", max_size=10),
)


def _run(spark, fn, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [tuple(r) for r in df.select("t", *fn("t")).collect()]


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_dates(spark, texts):
    for t, value, valid in _run(spark, lambda c: [P.parse_date(c), P.date_is_valid(c)], texts):
        want = model.parse_date(t)
        assert value == want and valid == (want is not None), t


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(MONEY_TEXT, min_size=1, max_size=40))
def test_money(spark, texts):
    for t, value, valid in _run(spark, lambda c: [P.parse_money(c), P.money_is_valid(c)], texts):
        ok, want = model.parse_money(t)
        assert valid == ok, t
        assert value == want, t
