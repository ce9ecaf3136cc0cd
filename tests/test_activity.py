"""Silent facilities and opt-out lag bands on small built tables."""

from __future__ import annotations

import datetime as dt

from carewatch.config import Params
from carewatch.plans.event_reports import opt_out_lag_bands
from carewatch.plans.overviews import silent_facilities
from tests.helpers import tables, ts

D = dt.date(2020, 1, 1)
# Made-up tree: country 1 > province 2 > district 3 > sub-district 4 > facilities 5 and 6.
UNITS = [(1, "u1", None, "Country", None, False, D, False), (2, "u2", 1, "Province", None, False, D, False),
         (3, "u3", 2, "District", None, False, D, False), (4, "u4", 3, "Sub", None, False, D, False),
         (5, "u5", 4, "Clinic A", None, False, D, False), (6, "u6", 4, "Clinic B", None, False, D, False)]
AS_OF = dt.date(2020, 7, 15)


def test_silent_facilities(spark):
    events = [(1, 10, "registration", 5, ts("2020-02-10 08:00:00"), ts("2020-02-10 09:00:00")),
              (2, 11, "registration", 5, ts("2019-11-01 00:00:00"), ts("2019-11-01 09:00:00")),
              (3, 12, "registration", 6, ts("2020-05-01 00:00:00"), ts("2020-05-01 09:00:00")),
              (4, 13, "registration", 4, ts("2019-01-01 00:00:00"), ts("2019-01-01 09:00:00")),  # not a facility
              (5, 14, "opt_out", 6, ts("2019-01-01 00:00:00"), ts("2019-01-01 09:00:00")),       # not a registration
              (6, 15, "registration", 7, ts("2020-02-10 00:00:00"), ts("2020-02-10 09:00:00")),
              (7, 16, "registration", 7, ts("2020-07-10 00:00:00"), ts("2020-07-10 09:00:00"))]  # in the current month
    units = [*UNITS, (7, "u7", 4, "Clinic C", None, False, D, False)]
    t = tables(spark, org_units=units, program_events=events)
    got = sorted(tuple(r) for r in silent_facilities(t, Params(as_of=AS_OF)).collect())
    assert got == [(5, "Clinic A", dt.date(2020, 2, 10), 4), (7, "Clinic C", dt.date(2020, 7, 10), 0)]


def test_opt_out_lag_bands(spark):
    events = [(1, 10, "registration", 5, ts("2019-01-31 00:00:00"), ts("2019-01-31 00:00:00")),
              (2, 10, "registration", 5, ts("2019-06-01 00:00:00"), ts("2019-06-01 00:00:00")),
              (3, 10, "opt_out", 6, ts("2019-04-30 00:00:00"), ts("2019-05-01 00:00:00")),   # 2 whole months
              (4, 10, "opt_out", 6, ts("2019-10-31 00:00:00"), ts("2019-11-01 00:00:00")),   # 9 months
              (5, 11, "opt_out", 6, ts("2019-10-02 00:00:00"), ts("2019-10-03 00:00:00")),   # never registered
              (6, 12, "registration", 5, ts("2019-12-01 00:00:00"), ts("2019-12-01 00:00:00")),
              (7, 12, "opt_out", 6, ts("2019-10-05 00:00:00"), ts("2019-10-06 00:00:00")),   # before it: negative
              (8, 12, "opt_out", 6, ts("2019-10-07 00:00:00"), ts("2019-10-08 00:00:00"))]   # invalid reason
    values = [(3, "opt_out_reason", "1"), (4, "opt_out_reason", "4"), (5, "opt_out_reason", "6"),
              (7, "opt_out_reason", "2"), (8, "opt_out_reason", "3.0")]
    enrollments = [(e, e, "mother", ts("2019-01-01 00:00:00"), "active") for e in (10, 11, 12)]
    t = tables(spark, org_units=UNITS, program_events=events, event_values=values, enrollments=enrollments)
    got = sorted(tuple(r) for r in opt_out_lag_bands(t, Params(as_of=AS_OF, days=2300)).collect())
    assert got == [(6, dt.date(2019, 4, 1), "under_3", 1), (6, dt.date(2019, 10, 1), "9_plus", 1),
                   (6, dt.date(2019, 10, 1), "no_registration", 1), (6, dt.date(2019, 10, 1), "under_3", 1)]


def test_registration_languages(spark):
    from carewatch.plans.event_reports import registration_languages

    day = ts("2020-03-01 10:00:00")
    # Made-up people: language text in several forms, consent in several cases.
    attributes = [(100, "language", " Zulu "), (100, "consent", "TRUE"),
                  (101, "language", "zu"), (101, "consent", "false"),
                  (102, "language", ""),
                  (103, "language", None), (103, "consent", "true"),
                  (104, "language", "EN"), (104, "language", "EN"), (104, "consent", "True ")]
    enrollments = [(10, 100, "mother", day, "ACTIVE"), (11, 101, "mother", day, "ACTIVE"),
                   (12, 102, "mother", day, "ACTIVE"), (13, 103, "mother", day, "ACTIVE"),
                   (14, 104, "mother", day, "ACTIVE"), (15, 105, "mother", day, "ACTIVE"),
                   (16, None, "mother", day, "ACTIVE")]
    events = [(1, 10, "registration", 5, day, day), (1, 10, "registration", 5, day, day),   # a repeated export
              (2, 11, "registration", 6, day, day), (3, 12, "registration", 5, day, day),
              (4, 13, "registration", 4, day, day), (5, 14, "registration", 5, day, day),
              (6, 15, "registration", 5, day, day),                                         # person without rows
              (7, 16, "registration", 5, day, day),                                         # enrollment without person
              (8, 99, "registration", 5, day, day),                                         # unknown enrollment
              (9, 14, "registration", 1, day, day),                                         # on the country
              (10, 14, "registration", 5, ts("2020-07-15 00:00:00"), day),                  # after the window
              (11, 14, "opt_out", 5, day, day)]
    t = tables(spark, org_units=UNITS, program_events=events, enrollments=enrollments, person_attributes=attributes)
    got = sorted(tuple(r) for r in registration_languages(t, Params(as_of=AS_OF)).collect())
    # Province 2 holds 8 window registrations: zu 2, en 1 and unknown 5 (empty text, null, no rows, no
    # person, unknown enrollment).
    assert got == [(2, "en", 1, 1, 12.5), (2, "unknown", 5, 1, 62.5), (2, "zu", 2, 1, 25.0)]
