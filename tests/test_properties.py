"""Property tests of the text conversions against plain-Python statements of their rules."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vitalflow.functions import epoch_text_to_seconds
from vitalflow.functions.ages import parse_us_date

MAX = 9_223_372_036_854


def expected_seconds(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    v = float(t)
    if not math.isfinite(v):
        return None
    w = math.trunc(v)
    return w if abs(w) <= MAX else None


texts = st.one_of(st.none(), st.text(alphabet="0123456789.-+eE a", max_size=14),
                  st.integers(-10**13, 10**13).map(str),
                  st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda f: f"{f:.3f}"))


@settings(max_examples=30, deadline=None)
@given(st.lists(texts, min_size=1, max_size=40))
def test_epoch_text_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(epoch_text_to_seconds("s")).collect()]
    assert got == [expected_seconds(v) for v in values]


dates = st.one_of(st.none(), st.dates().map(lambda d: d.strftime("%m/%d/%Y")), st.dates().map(str),
                  st.text(alphabet="0123456789/-", max_size=11))


@settings(max_examples=30, deadline=None)
@given(st.lists(dates, min_size=1, max_size=40))
def test_birth_date_parses_only_two_digit_month_and_day(spark, values):
    import datetime as dt

    def rule(v):
        if v is None or not re.fullmatch(r"\d{2}/\d{2}/\d{4}", v):
            return None
        try:
            return dt.datetime.strptime(v, "%m/%d/%Y").date()
        except ValueError:
            return None

    df = spark.createDataFrame([(v,) for v in values], "dob string")
    got = [r[0] for r in df.select(parse_us_date("dob")).collect()]
    assert got == [rule(v) for v in values]
