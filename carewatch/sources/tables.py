"""Declared schemas of the platform extracts and a lazy reader for a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carewatch.session import file_version

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()
_D = T.DateType()
_B = T.BooleanType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in cols])


SCHEMAS: dict[str, T.StructType] = {
    "org_units": _schema(("org_unit_id", _L), ("uid", _S), ("parent_id", _L), ("name", _S),
                         ("code", _S), ("is_unallocated", _B), ("opened", _D), ("closed", _B)),
    "periods": _schema(("period_id", _L), ("period_type", _S), ("period_start", _D)),
    "metric_catalog": _schema(("metric", _S), ("category", _S), ("metric_id", _L), ("family", _S),
                              ("label", _S)),
    "persons": _schema(("entity_id", _L), ("uid", _S), ("created_ts", _TS),
                       ("last_updated_ts", _TS), ("deleted", _B)),
    "person_attributes": _schema(("entity_id", _L), ("attribute", _S), ("value", _S)),
    "enrollments": _schema(("enrollment_id", _L), ("entity_id", _L), ("program", _S),
                           ("enrolled_ts", _TS), ("status", _S)),
    "program_events": _schema(("event_id", _L), ("enrollment_id", _L), ("stage", _S),
                              ("org_unit_id", _L), ("event_ts", _TS), ("created_ts", _TS)),
    "event_values": _schema(("event_id", _L), ("field", _S), ("value", _S)),
    "metric_values": _schema(("metric", _S), ("category", _S), ("period_type", _S),
                             ("period_start", _D), ("org_unit_id", _L), ("value", _S),
                             ("stored_by", _S), ("created", _D), ("last_updated", _TS),
                             ("followup", _B), ("deleted", _B)),
    "exported_grids": _schema(
        ("grid_id", _L), ("report", _S), ("exported_ts", _TS),
        ("headers", T.ArrayType(T.StructType([T.StructField("name", _S), T.StructField("column", _S),
                                              T.StructField("value_type", _S)]))),
        ("rows", T.ArrayType(T.ArrayType(_S))), ("height", T.IntegerType()),
        ("names", T.ArrayType(T.StructType([T.StructField("key", _S), T.StructField("value", _S)])))),
}

# Key columns of each table: rows sharing a key must be identical.
KEYS: dict[str, tuple[str, ...]] = {
    "org_units": ("org_unit_id",),
    "periods": ("period_id",),
    "metric_catalog": ("metric", "category"),
    "persons": ("entity_id",),
    "person_attributes": ("entity_id", "attribute"),
    "enrollments": ("enrollment_id",),
    "program_events": ("event_id",),
    "event_values": ("event_id", "field"),
    "metric_values": ("metric", "category", "period_type", "period_start", "org_unit_id"),
    "exported_grids": ("grid_id",),
}

STORE_KEY = KEYS["metric_values"]


def table_path(location: str, name: str) -> str:
    return os.path.join(location, f"{name}.parquet")


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one extract with its declared schema (columns in the declared order)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


_SHARED: dict[tuple, DataFrame] = {}


class Tables:
    """Lazy access to the extracts of one location; each table is read at most once per instance."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.unique_events = False
        self._cache: dict[str, DataFrame] = {}
        self._overridden: set[str] = set()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.location, name)
        return self._cache[name]

    def derived(self, name: str, build) -> DataFrame:
        """A dimension built once from these tables (for example the org paths) and reused.

        Built from unmodified extracts, it is shared by every ``Tables`` of the same location in
        the same Spark application, so consecutive jobs do not rebuild it until org_units changes.
        """
        key = f"derived:{name}"
        if key not in self._cache:
            shared_key = None if self._overridden else (
                self.spark.sparkContext.applicationId, self.location, name, file_version(self.spark, table_path(self.location, "org_units")))
            if shared_key is not None and shared_key in _SHARED:
                self._cache[key] = _SHARED[shared_key]
            else:
                self._cache[key] = build(self)
                if shared_key is not None:
                    _SHARED[shared_key] = self._cache[key]
        return self._cache[key]

    def events(self, stages=None, start=None, end=None, cols=None, require_time: bool = False) -> DataFrame:
        """Distinct program events of some stages and window (see ``operators.events.distinct_events``)."""
        from carewatch.operators.events import EVENT_COLS, distinct_events
        return distinct_events(self.program_events, stages, start, end, cols or EVENT_COLS, require_time,
                               unique=self.unique_events)

    def copy(self) -> "Tables":
        other = Tables(self.spark, self.location)
        other._cache = dict(self._cache)
        other._overridden = set(self._overridden)
        other.unique_events = self.unique_events
        return other

    def with_unique_events(self, events: DataFrame) -> "Tables":
        """Use ``events``, which holds each event once, as the event table (no de-duplication needed)."""
        self._cache["program_events"] = events
        self.unique_events = True
        return self

    def override(self, name: str, df: DataFrame) -> "Tables":
        """Use ``df`` in place of the stored table (for example a freshly merged store)."""
        self._overridden.add(name)
        self._cache[name] = df
        return self
