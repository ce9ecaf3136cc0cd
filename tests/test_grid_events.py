"""Typed events from exported grids, on built grids with odd rows."""

from __future__ import annotations

import datetime as dt

from carewatch.sources.grids import exported_events
from tests.helpers import frame, ts


def _grid(grid_id, exported, headers, rows, names=()):
    return grid_id, "helpdesk", ts(exported), [(h, h.title(), "TEXT") for h in headers], rows, 99, list(names)


def test_short_rows_reordered_headers_and_repeated_exports(spark):
    grids = frame(spark, "exported_grids", [
        _grid(1, "2020-01-01", ["psi", "eventdate", "ou", "ouname", "helpdesk_type"],
              [["a", "2020-01-05 00:00:00.0", "u1", "From row", "Complaint"], ["b", "2020-01-06"], ["c", "2020-02-30", "u2", "Two", ""],
               [" ", "2020-01-05"], [None, "2020-01-05"], ["d", "05/01/2020", "u3", None, "x", "beyond the headers"]],
              [("u1", "First entry"), ("u1", "Second entry")]),
        # The newest export of a: columns in another order, its own names; b twice, the later position counts.
        _grid(2, "2020-03-01", ["helpdesk_message", "ouname", "psi", "response_date", "ou", "psi"],
              [["m1", "Row name", "a", "2020-01-07 10:11:12", "u1", "zz"], ["old", "Row", "b", "", "u1", "zz"], ["new", "Row", "b", "2020-01-08", "u1", "zz"]]),
        _grid(3, "2020-02-01", ["psi"], []), _grid(4, "2020-03-01", ["psi", "due_date"], [["b", "2021-01-01 00:00:00.5"]]),
        _grid(5, "2019-01-01", ["psi", "due_date"], [["b", "2021-01-01"]])])
    got = {r.event_uid: r.asDict() for r in exported_events(grids).collect()}
    assert set(got) == {"a", "b", "c", "d"}
    assert (got["a"]["grid_id"], got["a"]["unit_name"], got["a"]["response_date"], got["a"]["event_date"]) == (2, "Row name", dt.date(2020, 1, 7), None)
    assert (got["b"]["grid_id"], got["b"]["due_date"], got["b"]["helpdesk_message"]) == (4, None, None)
    assert (got["c"]["event_date"], got["c"]["unit_name"], got["c"]["helpdesk_type"]) == (None, "Two", None)
    assert (got["d"]["event_date"], got["d"]["unit_name"], got["d"]["helpdesk_type"]) == (None, None, "x")


def test_newest_position_and_first_name_count(spark):
    grids = frame(spark, "exported_grids", [_grid(1, "2020-01-01", ["psi", "ou", "birth_date"],
                                                  [["a", "u1", "1990-01-01"], ["a", "u1", "1991-01-01 00:00:00"]],
                                                  [("u1", "First entry"), ("u1", "Second entry")])])
    row, = exported_events(grids).collect()
    assert (row.unit_name, row.birth_date) == ("First entry", dt.date(1991, 1, 1))
