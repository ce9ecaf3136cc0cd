"""Jobs that follow people and enrollments, against plain Python on built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from carewatch import jobs
from carewatch.config import Params
from carewatch.plans import people as P
from tests.helpers import tables, ts

CREATED = ts("2020-01-01")
# Country 1, provinces 2 and 3, their districts, sub-districts and facilities, and the unallocated unit 9.
UNITS = [(1, None), (2, 1), (3, 1), (9, 1), (20, 2), (30, 3), (200, 20), (300, 30), (2000, 200), (2001, 200), (3000, 300)]


def _units():
    return [(u, f"u{u}", parent, f"Unit {u}", None, u == 9, dt.date(2010, 1, 1), False) for u, parent in UNITS]


def _person(i: int):
    return i, f"p{i}", CREATED, None, i % 7 == 0


def test_chains_and_a_widely_shared_key_form_one_group_each(spark):
    chain = [(i, "phone" if i % 2 else "nurse_key", f"k{i // 2}") for i in range(40)]
    chain += [(i, "nurse_key" if i % 2 else "phone", f"k{(i + 1) // 2}") for i in range(40)]
    crowd = [(i, "phone", " 555 \n") for i in range(100, 600)] + [(600, "phone", "555")]
    # A phone never matches a nurse key; empty text, nulls and people missing from persons link nobody.
    alone = [(700, "nurse_key", "555"), (701, "phone", " \t"), (702, "phone", ""), (703, "phone", None), (704, "phone", "X"),
             (705, "phone", "x"), (999, "phone", "bridge"), (706, "phone", "bridge"), (707, "language", "en"), (708, "language", "en")]
    people = [*range(40), *range(100, 601), *range(700, 710)]
    enrollments = [(1, 3, "mother", CREATED, "active"), (2, 3, "nurse", CREATED, "active"), (3, 250, "mother", CREATED, "active"),
                   (4, None, "mother", CREATED, "active"), (5, 709, "mother", CREATED, "active"), (6, 12345, "mother", CREATED, "active")]
    t = tables(spark, persons=[_person(i) for i in people], person_attributes=chain + crowd + alone, enrollments=enrollments)
    links = {}
    for person, attribute, value in chain:
        links.setdefault((attribute, value), set()).add(person)
    got = {r.entity_id: (r.person_id, r.members, r.enrollments) for r in P.link_duplicate_persons(t).collect()}
    want = {i: (i, 1, 0) for i in range(700, 710)} | {i: (100, 501, 1) for i in range(100, 601)}
    want[709] = (709, 1, 1)
    group = {i: {i} for i in range(40)}
    for holders in links.values():
        merged = set().union(*(group[i] for i in holders))
        for i in merged:
            group[i] = merged
    want |= {i: (min(group[i]), len(group[i]), 2 if 3 in group[i] else 0) for i in range(40)}
    assert max(len(g) for g in group.values()) > 10
    assert got == want


def test_no_persons_and_no_keys(spark):
    assert P.link_duplicate_persons(tables(spark)).collect() == []
    lone = tables(spark, persons=[_person(1)])
    assert [tuple(r) for r in P.link_duplicate_persons(lone).collect()] == [(1, 1, 1, 0)]


def _random_events(seed: int, stages: list[str], n: int = 400):
    rng = random.Random(seed)
    rows = []
    for event in range(n):
        when = ts("2019-10-01") + dt.timedelta(days=rng.randrange(-30, 280), hours=rng.choice([0, 0, 9]))
        unit = rng.choice([u for u, _ in UNITS] + [77])
        row = (event, rng.randrange(40), rng.choice(stages), unit, None if rng.random() < 0.05 else when, CREATED)
        rows += [row] * rng.choice([1, 1, 1, 2])
    return rows


def _province(unit: int) -> int | None:
    parents = dict(UNITS)
    path = []
    while unit in parents:
        path.append(unit)
        unit = parents[unit]
    return path[-2] if len(path) > 1 else None


def test_subscriber_numbers_follow_every_state_change(spark):
    rows = _random_events(5, ["registration", "public_subscription", "opt_out", "helpdesk"])
    enrollments = [(e, e, "mother", CREATED, "active") for e in range(35)]
    t = tables(spark, program_events=rows, enrollments=enrollments, org_units=_units())
    got = {(r.org_unit_id, r.month): r for r in P.active_subscribers(t, Params(as_of=dt.date(2020, 7, 15))).collect()}

    def active(at: dt.date):
        state = {}
        for e in sorted({r for r in rows if r[4] and r[1] < 35 and r[2] != "helpdesk"}, key=lambda r: (r[4], r[2] == "opt_out", r[0])):
            if e[4] < dt.datetime.combine(at, dt.time()):
                state[e[1]] = None if e[2] == "opt_out" else (_province(e[3]),)
        return {(enrollment, place[0]) for enrollment, place in state.items() if place}

    months = sorted({month for _, month in got})
    assert months[0] == dt.date(2014, 8, 1) and months[-1] == dt.date(2020, 6, 1) and len(got) == 4 * len(months)
    for unit in (2, 3, 9, None):
        for month, after in zip(months, [*months[1:], dt.date(2020, 7, 1)]):
            row = got[unit, month]
            opening, closing = ({e for e, place in active(at) if place == unit} for at in (month, after))
            assert (row.opening, row.closing) == (len(opening), len(closing))
            assert (row.joined, row.departed) == (len(closing - opening), len(opening - closing))
            if after in months:
                assert got[unit, after].opening == row.closing


def test_overdue_switches_at_equal_times_and_with_unusable_dates(spark):
    day = ts("2020-01-10")
    events = [
        (1, 1, "registration", 2000, day, CREATED),                                                  # overdue
        (2, 2, "registration", 2000, day, CREATED), (3, 2, "baby_switch", 2000, day, CREATED),       # switched at that very time
        (4, 3, "registration", 2000, day, CREATED), (5, 3, "opt_out", 2000, ts("2020-01-09"), CREATED),  # opted out before
        (6, 4, "registration", 2000, day, CREATED), (7, 4, "registration", 3000, day, CREATED),      # the higher id counts
        (8, 5, "registration", 2000, day, CREATED), (9, 5, "registration", 3000, ts("2020-02-01"), CREATED),  # the later date is unusable
        (10, 6, "registration", 2000, day, CREATED), (11, 7, "registration", 2000, day, CREATED),    # due today; two dates
        (12, 8, "registration", 2000, day, CREATED), (13, 8, "opt_out", 2000, ts("2020-07-15"), CREATED),  # stop not yet seen
        (14, 99, "registration", 2000, day, CREATED), (15, 1, "opt_out", 2000, None, CREATED)]
    values = [(1, "2020-05-01"), (1, "2020-05-01"), (2, "2020-05-01"), (4, "2020-05-01"), (6, "2020-05-01"), (7, "2020-06-01"),
              (8, "2020-05-01"), (9, "2020-02-31"), (10, "2020-07-15"), (11, "2020-05-01"), (11, None), (12, "2020-07-14"), (14, "2020-05-01")]
    t = tables(spark, program_events=events + events[:3], event_values=[(e, "due_date", v) for e, v in values],
               enrollments=[(e, e * 10 if e != 4 else None, "mother", CREATED, "active") for e in range(1, 9)])
    got = {tuple(r) for r in P.overdue_baby_switches(t, Params(as_of=dt.date(2020, 7, 15))).collect()}
    may, june = dt.date(2020, 5, 1), dt.date(2020, 6, 1)
    assert got == {(1, 10, 2000, may, 75), (3, 30, 2000, may, 75), (4, None, 3000, june, 44), (5, 50, 2000, may, 75),
                   (8, 80, 2000, dt.date(2020, 7, 14), 1)}


def test_every_event_is_written_once_with_placed_ones_moved(spark):
    rows = _random_events(8, ["registration", "opt_out"], n=150)
    outcomes, events = P.place_unallocated_events(tables(spark, program_events=rows, org_units=_units()))
    facilities = {}
    for row in rows:
        if row[3] in (2000, 2001, 3000):
            facilities.setdefault(row[1], set()).add(row[3])
    want = {}
    for event, enrollment, _, unit, _, _ in rows:
        if unit == 9:
            found = facilities.get(enrollment, set())
            want[event] = ("placed", *found) if len(found) == 1 else ("several" if found else "none", None)
    assert {r.event_id: (r.outcome, r.org_unit_id) for r in outcomes.collect()} == want
    assert {o for o, _ in want.values()} == {"placed", "several", "none"}
    moved = sorted((e, en, s, want.get(e, (None, None))[1] or u, w, c) for e, en, s, u, w, c in set(rows))
    assert sorted(tuple(r) for r in events.collect()) == moved


def test_the_written_event_table_keeps_its_rows(spark, sf001, tmp_path):
    outcomes = jobs.place_unallocated_events(spark, sf001, out=str(tmp_path / "placed"))
    written, read = spark.read.parquet(str(tmp_path / "placed")), spark.read.parquet(f"{sf001}/program_events.parquet")
    assert written.count() == read.select("event_id").distinct().count()
    placed = outcomes.where("outcome = 'placed'")
    moved = written.join(placed.select("event_id", F.col("org_unit_id").alias("to")), "event_id")
    assert moved.where("org_unit_id = to").count() == placed.count() > 0
