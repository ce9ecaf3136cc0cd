"""Date expressions against direct Python computations."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from carewatch.functions.dates import parse_iso_date, parse_response_time, response_days, whole_months


def months_python(a: dt.datetime, b: dt.datetime) -> int:
    """Completed calendar months from a to b, counted field by field; negative when b < a."""
    if b < a:
        return -months_python(b, a)
    raw = (b.year - a.year) * 12 + (b.month - a.month)
    b_rest = (b.day, b.hour, b.minute, b.second, b.microsecond)
    a_rest = (a.day, a.hour, a.minute, a.second, a.microsecond)
    return raw - (1 if b_rest < a_rest else 0)


def test_whole_months_known_cases(spark):
    cases = [("2017-01-31 00:00:00", "2017-02-28 00:00:00", 0), ("2017-01-15 00:00:00", "2017-02-15 00:00:00", 1),
             ("2017-01-15 00:00:00", "2017-04-14 00:00:00", 2), ("2017-01-15 10:00:00", "2017-02-15 09:00:00", 0),
             ("2017-03-01 00:00:00", "2017-01-31 00:00:00", -1), ("2016-02-29 00:00:00", "2017-02-28 00:00:00", 11)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a string, b string").select(
        whole_months(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz")).alias("m"))
    assert [r.m for r in df.collect()] == [m for _, _, m in cases]


def test_whole_months_random_pairs(spark):
    rng = random.Random(7)
    base = dt.datetime(2014, 1, 1)
    pairs = []
    for _ in range(3000):
        a = base + dt.timedelta(days=rng.randrange(0, 2400), hours=rng.choice([0, 0, 5, 23]))
        b = base + dt.timedelta(days=rng.randrange(0, 2400), hours=rng.choice([0, 0, 5, 23]))
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz").select(
        "a", "b", whole_months("a", "b").alias("m"))
    for r in df.collect():
        assert r.m == months_python(r.a, r.b), (r.a, r.b)


def test_iso_dates_are_strict(spark):
    # Made-up dirty date texts: sentinel, impossible day, slashes, a leading space.
    texts = ["2019-02-28", "0000-00-00", "2019-02-30", "2019/02/01", " 2019-02-01", None, "2019-2-1"]
    df = spark.createDataFrame([(t,) for t in texts], "v string").select(parse_iso_date("v").alias("d"))
    got = [r.d for r in df.collect()]
    assert got == [dt.date(2019, 2, 28), None, None, None, None, None, None]


def test_response_days_round_up_and_absolute(spark):
    rows = [("2019-05-01 10:00:00", "2019-05-01 10:00:00.0"), ("2019-05-01 10:00:00", "2019-05-02 10:00:01"),
            ("2019-05-03 00:00:00", "2019-05-01 12:00:00"), ("2019-05-03 00:00:00", "not a time")]
    df = spark.createDataFrame(rows, "e string, r string").select(
        response_days(F.col("e").cast("timestamp_ntz"), parse_response_time("r")).alias("d"))
    assert [r.d for r in df.collect()] == [0, 2, math.ceil(1.5), None]
