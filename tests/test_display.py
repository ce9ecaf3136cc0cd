"""The display table against the numeric report formatted in plain Python."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from carewatch.config import Params
from carewatch.plans.reports import display_achievement_table, targets_by_subdistrict
from carewatch.plans.tree import tree_of
from carewatch.sources.tables import Tables


def _rounded(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


def _number(x):
    if x is None:
        return None
    d = _rounded(x)
    if d == 0:
        return ""
    text = f"{d:,.1f}"
    return text[:-2] if text.endswith(".0") else text


def _achievement(x):
    return None if x is None else f"{_rounded(x):,.1f}%"


def test_display_table_matches_plain_formatting(spark, sf001):
    t, p = Tables(spark, sf001), Params()
    tree = {r.org_unit_id: r for r in tree_of(t).collect()}

    def order(row):
        unit = tree.get(row.org_unit_id)
        if row.org_unit_id is None:
            return (1, 0, ())
        levels = tuple(-1 if v is None else v for v in (unit.l2, unit.l3, unit.l4))
        return (0, 1 if unit.is_unallocated else 0, levels)

    numeric = sorted(targets_by_subdistrict(t, p).collect(), key=order)
    want = [(i + 1, r.org_unit_id, _number(r.registrations), _number(r.prior_year_visits), _number(r.target),
             _achievement(r.achievement)) for i, r in enumerate(numeric)]
    got = sorted(tuple(r) for r in display_achievement_table(t, p).collect())
    assert got == want
    assert len(got) > 10
