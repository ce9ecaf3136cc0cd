"""Rounding, exact dates, stored count text and scratch folders, on values made up here."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from carewatch.functions.dates import parse_iso_date
from carewatch.functions.values import percent
from carewatch.session import remove_scratch, scratch_path
from carewatch.sources import store as S
from carewatch.sources.tables import SCHEMAS


@pytest.mark.parametrize("scale", [0, 1, 2])
def test_percent_rounds_once(spark, scale):
    pairs = [(150, 300001), (1, 3), (1, 8), (5, 1000), (15, 10000), (0, 7), (10 ** 12 + 1, 3 * 10 ** 12), (7.5, 12.25)]
    rows = spark.createDataFrame([(float(n), float(d)) for n, d in pairs], "n double, d double")
    got = [r[0] for r in rows.select(percent(F.col("n"), F.col("d"), scale)).collect()]
    step = Decimal(1).scaleb(-scale)
    assert got == [float((100 * Decimal(n) / Decimal(d)).quantize(step, ROUND_HALF_UP)) for n, d in pairs]
    assert spark.range(1).select(percent(F.lit(1), F.lit(0), scale, zero_as=0)).first()[0] == 0.0


def test_a_date_followed_by_a_line_break_is_no_date(spark):
    rows = spark.createDataFrame([("2020-01-31",), ("2020-01-31\n",)], "t string")
    assert [r[0] for r in rows.select(parse_iso_date("t")).collect()] == [dt.date(2020, 1, 31), None]


def test_matched_counts_become_integer_text(spark, tmp_path):
    run, day = dt.datetime(2020, 7, 15), dt.date(2020, 7, 1)
    row = ("signups", "default", "day", day, 5, "3.0", "entry", day, run, False, False)
    path = S.init_store(spark.createDataFrame([row], SCHEMAS["metric_values"]), str(tmp_path / "store"))
    tally = spark.createDataFrame([("signups", "default", "day", day, 5, 3)],
                                  "metric string, category string, period_type string, period_start date, org_unit_id long, value long")
    result = S.merge(spark, path, tally, tally, run).first()
    assert (result["matched"], result["changed"]) == (1, 0)
    assert [r["value"] for r in S.read_store(spark, path).collect()] == ["3"]


def test_only_own_scratch_folders_are_removed(spark, tmp_path):
    assert scratch_path(spark, "x") != scratch_path(spark, "x")
    with pytest.raises(ValueError):
        remove_scratch(spark, str(tmp_path))
