"""Approximate jobs against exact counts and ranks on the scale-0.01 tables."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from carewatch import jobs
from carewatch.plans import event_reports as E
from carewatch.sources.tables import Tables


def test_active_enrollment_estimates_within_bounds(spark, sf001):
    t = Tables(spark, sf001)
    approx = {(r.org_unit_id, r.month): r.enrollments for r in jobs.approx_active_enrollments(spark, sf001).collect()}
    exact_df = (t.program_events.filter(F.col("event_ts").isNotNull())
                .join(E._province_of(t), "org_unit_id", "inner")
                .groupBy(F.col("province").alias("org_unit_id"), F.trunc(F.to_date("event_ts"), "month").alias("month"))
                .agg(F.count_distinct("enrollment_id").alias("n")))
    exact = {(r.org_unit_id, r.month): r.n for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        allowed = 2 if n < 40 else 0.05 * n
        assert abs(approx[key] - n) <= allowed, (key, approx[key], n)


def test_response_quantiles_within_rank_error(spark, sf001):
    t = Tables(spark, sf001)
    values = defaultdict(list)
    for r in E._helpdesk_response(t).filter(F.col("response_days").isNotNull()).collect():
        values[r.province].append(r.response_days)
    got = {r.org_unit_id: r for r in jobs.approx_response_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for unit, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[unit].events == n
        for q, est in ((0.5, got[unit].p50), (0.9, got[unit].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n), (unit, q, est)
