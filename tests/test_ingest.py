"""Ingest keeps distinct rows, quarantines key breakers and accounts for every row read."""

from __future__ import annotations

import os
import tempfile

from carewatch.sources.ingest import ingest
from carewatch.sources.tables import read_table


def test_counts_add_up_and_tables_have_no_repeats(spark, odd):
    out = os.path.join(tempfile.mkdtemp(prefix="ingest-test-"), "canonical")
    report = {r.table: r for r in ingest(spark, odd, out).collect()}
    for name, r in report.items():
        raw = read_table(spark, odd, name)
        distinct = raw.distinct().count()
        kept = spark.read.parquet(os.path.join(out, name))
        assert r.rows_read == raw.count()
        assert kept.count() == kept.distinct().count() == r.rows_kept
        assert r.rows_kept + r.rows_quarantined <= r.rows_read
        assert r.rows_kept <= distinct
    events = spark.read.parquet(os.path.join(out, "program_events"))
    assert events.count() == events.select("event_id").distinct().count()


def _brute_split(rows: list[tuple], key_len: int):
    """Kept and quarantined distinct rows with copy counts, by plain counting."""
    from collections import Counter
    copies = Counter(rows)
    versions = Counter(r[:key_len] for r in copies if None not in r[:key_len])
    kept = {r: n for r, n in copies.items() if None in r[:key_len] or versions[r[:key_len]] == 1}
    quarantined = {r: n for r, n in copies.items() if r not in kept}
    return kept, quarantined


def test_split_matches_plain_counting(spark):
    from carewatch.sources.ingest import split_table
    from tests.helpers import frame, ts

    t1, t2 = ts("2019-03-01 08:00:00"), ts("2019-03-02 00:00:00")
    rows = [
        (1, 10, "registration", 5, t1, t2),
        (1, 10, "registration", 5, t1, t2),      # an exact copy
        (2, 11, "opt_out", 6, None, t2),
        (3, 12, "helpdesk", 7, t1, t2),
        (3, 12, "helpdesk", 7, None, t2),        # the same event once without a time
        (3, 12, "helpdesk", 8, t1, t2),
        (4, 13, "registration", 9, t1, t2),
        (4, 13, "registration", 9, t1, t1),      # received at another time
        (None, 14, "registration", 9, t1, t2),   # no event id: checked as a whole row
        (None, 14, "registration", 9, t1, t2),
        (None, 15, "opt_out", 9, t1, t2),
    ]
    kept, quarantined = split_table(frame(spark, "program_events", rows), ("event_id",))
    want_kept, want_quarantined = _brute_split(rows, 1)

    def as_dict(df):
        return {tuple(r[:-1]): r[-1] for r in df.collect()}

    assert as_dict(kept) == want_kept
    assert as_dict(quarantined) == want_quarantined


def test_counts_match_sql_on_odd_rows(spark, odd):
    import duckdb

    from carewatch.sources.ingest import CHECKED_KEYS

    out = os.path.join(tempfile.mkdtemp(prefix="ingest-test-"), "canonical")
    got = {r.table: (r.rows_read, r.rows_kept, r.rows_quarantined) for r in ingest(spark, odd, out).collect()}
    con = duckdb.connect()
    for name, counts in got.items():
        con.execute(f"CREATE OR REPLACE VIEW t AS SELECT * FROM read_parquet('{odd}/{name}.parquet')")
        read = con.execute("SELECT count(*) FROM t").fetchone()[0]
        key = CHECKED_KEYS.get(name)
        if key is None:
            kept = con.execute("SELECT count(*) FROM (SELECT DISTINCT * FROM t)").fetchone()[0]
            quarantined = 0
        else:
            cols = ", ".join(key)
            nulls = " OR ".join(f"{c} IS NULL" for c in key)
            con.execute(f"CREATE OR REPLACE VIEW v AS SELECT *, count(*) OVER (PARTITION BY {cols}) AS versions "
                        "FROM (SELECT DISTINCT * FROM t)")
            kept = con.execute(f"SELECT count(*) FROM v WHERE versions = 1 OR {nulls}").fetchone()[0]
            quarantined = con.execute(
                f"SELECT count(*) FROM t JOIN (SELECT DISTINCT {cols} FROM v WHERE versions > 1 AND NOT ({nulls})) "
                f"USING ({cols})").fetchone()[0]
        assert counts == (read, kept, quarantined), name
