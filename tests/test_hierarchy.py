"""Org paths rebuilt from parent links, checked against a walk done in plain Python."""

from __future__ import annotations

import datetime as dt

from carewatch.operators.hierarchy import org_paths, rollup
from tests.helpers import frame

from pyspark.sql import functions as F


def _unit(uid: int, parent: int | None) -> tuple:
    return (uid, f"u{uid:010d}", parent, f"unit {uid}", None, False, dt.date(2015, 1, 1), False)


def _walk(parent_of: dict[int, int | None], unit: int) -> list[int] | None:
    chain = [unit]
    while parent_of[chain[-1]] is not None:
        nxt = parent_of[chain[-1]]
        if nxt not in parent_of or nxt in chain:
            return None
        chain.append(nxt)
    return list(reversed(chain))


def _tree_rows() -> list[tuple]:
    rows = [_unit(1, None)]
    # A chain of 20 levels below the root: more levels than one pass walks.
    for uid in range(2, 22):
        rows.append(_unit(uid, uid - 1))
    rows += [
        _unit(100, None),          # a second root
        _unit(101, 100),
        _unit(200, 201),           # a cycle of two units
        _unit(201, 200),
        _unit(300, 999),           # a parent missing from the table
        _unit(301, 300),
        _unit(400, 400),           # its own parent
    ]
    rows.append(_unit(101, 100))   # a repeated row
    return rows


def test_paths_match_a_plain_walk(spark):
    rows = _tree_rows()
    parent_of = {r[0]: r[2] for r in rows}
    got = {r["org_unit_id"]: r for r in org_paths(frame(spark, "org_units", rows), steps_per_pass=3).collect()}
    assert set(got) == set(parent_of)
    for unit in parent_of:
        expected = _walk(parent_of, unit)
        row = got[unit]
        assert (list(row["path"]) if row["path"] is not None else None) == expected, unit
        assert row["depth"] == (len(expected) if expected else None)
        for i in range(1, 6):
            want = expected[i - 1] if expected and len(expected) >= i else None
            assert row[f"l{i}"] == want, (unit, i)


def test_rollup_credits_every_ancestor_once(spark):
    rows = [_unit(1, None), _unit(2, 1), _unit(3, 2), _unit(4, 2), _unit(5, 999)]
    paths = org_paths(frame(spark, "org_units", rows))
    facts = spark.createDataFrame([(3, 2), (3, 5), (4, 1), (2, 7), (5, 100)], "org_unit_id long, n long")
    got = {r["org_unit_id"]: (r["total"], r["rows"])
           for r in rollup(facts, paths, [], {"total": F.sum("n")}).collect()}
    # Unit 5 never reaches the root, so its facts reach no unit.
    assert got == {1: (15, 4), 2: (15, 4), 3: (7, 2), 4: (1, 1)}
