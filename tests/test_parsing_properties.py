"""The parsing rules against plain-Python statements of them, on generated text."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.functions import age_years, milestone_date

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def python_age(text):
    if text is None:
        return None
    stripped = text.strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped):
        return None
    try:
        value = int(Decimal(stripped))
    except (InvalidOperation, ValueError):
        return None
    return value if INT_MIN <= value <= INT_MAX else None


def python_milestone_date(text):
    if text is None or not re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]|$)", text):
        return None
    try:
        return dt.date(int(text[0:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


ages = st.one_of(
    st.none(),
    st.integers(-(2**33), 2**33).map(str),
    st.decimals(-(10**11), 10**11, places=3, allow_nan=False, allow_infinity=False).map(str),
    st.builds(lambda n, l, r: " " * l + str(n) + " " * r, st.integers(0, 120), st.integers(0, 2), st.integers(0, 2)),
    st.sampled_from(["desconocido", "", " ", "N/A", "45 años", "4 5", "--3", "+7", ".5", "7."]),
)

day_texts = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, tail: f"{y:04d}-{m:02d}-{d:02d}{tail}",
        st.integers(1900, 2100),
        st.integers(0, 13),
        st.integers(0, 32),
        st.sampled_from(["", "T00:00:00.000", " 23:50:00", "T", "X", "Z", "/", "0"]),
    ),
    st.sampled_from(["-   -", "31/03/2020 00:00:00", "2020-3-31", "", " 2020-03-31"]),
)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ages, min_size=1, max_size=40))
def test_age_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "age string")
    got = [r.a for r in df.select(age_years("age").alias("a")).collect()]
    assert got == [python_age(t) for t in texts]


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(day_texts, min_size=1, max_size=40))
def test_milestone_date_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(milestone_date(F.col("t")).alias("d")).collect()]
    assert got == [python_milestone_date(t) for t in texts]
