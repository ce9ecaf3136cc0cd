"""Each job with an independent SQL statement against it, on the scale-0.01 tables and on the
small tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from carewatch import jobs
from carewatch.plans.sql import available, statement
from tests.oracle import assert_same

JOBS = {name: getattr(jobs, name) for name in available() if hasattr(jobs, name)}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, dataset, name):
    location = os.path.join(data_root, dataset)
    assert_same(JOBS[name](spark, location), location, statement(name))
