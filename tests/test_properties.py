"""Property checks of the column rules against plain Python definitions."""

from __future__ import annotations

import datetime as dt
import decimal
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from notaspark.functions import columns as C

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_decimal(text, scale, digits):
    """The number rule written with Python's decimal module."""
    if text is None:
        return None
    t = text.strip(" \t\n\r\f")
    if not NUMBER.fullmatch(t):
        return None
    try:
        value = decimal.Decimal(t).quantize(decimal.Decimal(1).scaleb(-scale),
                                            rounding=decimal.ROUND_HALF_UP)
    except decimal.InvalidOperation:
        return None
    if value.adjusted() >= digits - scale:
        return None
    return value


numbers = st.one_of(
    st.decimals(allow_nan=False, allow_infinity=False, places=6,
                min_value=-10 ** 12, max_value=10 ** 12).map(str),
    st.from_regex(r"\A[ \t]?[+-]?[0-9]{1,14}(\.[0-9]{1,8})?([eE][+-]?[0-9]{1,2})?[ \t]?\Z"),
    st.sampled_from(["", " ", "nan", "inf", "-inf", "1,5", "dez", "1e999", ".5", "5.", "-.5e1", ".", "-.", ".e1", "+",
                     "1.2.3", "0x10", "١٢"]),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=40))
def test_decimal_rule_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.parse_decimal("t", C.QUANTITY)).collect()]
    want = [python_decimal(t, 4, 15) for t in texts]
    assert got == want


ISO = st.builds(
    lambda d, h, m, s, frac, tz: (
        d.isoformat() + ("" if h is None else f"T{h:02d}:{m:02d}"
                         + ("" if s is None else f":{s:02d}" + frac) + tz)),
    st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31)),
    st.one_of(st.none(), st.integers(0, 23)), st.integers(0, 59),
    st.one_of(st.none(), st.integers(0, 59)), st.sampled_from(["", ".5", ".123456"]),
    st.sampled_from(["", "Z", "-03:00", "+02:00"]))


def python_issue_time(text):
    """Wall-clock reading of an ISO issue time, offset dropped."""
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?)"
                     r"(?:Z|[+-]\d{2}:\d{2})?)?", text)
    if not m:
        return None
    clock = m.group(2) or "00:00"
    base = dt.datetime.fromisoformat(f"{m.group(1)}T{clock}")
    return base


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(ISO, st.sampled_from(["2025", "31/01/2025", "2025-02-30",
                                                 "2025-01-01 10:00", ""])),
                min_size=1, max_size=30))
def test_issue_time_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(C.issue_time(F.col("t"))).collect()]
    want = []
    for t in texts:
        try:
            want.append(python_issue_time(t))
        except ValueError:
            want.append(None)
    assert got == want
