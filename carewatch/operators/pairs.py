"""Counting event pairs inside an enrollment without materialising the pairs.

A registration converts every subscription event of the same enrollment, so the number of pairs
is a product of per-enrollment counts. Events are reduced to counts or running counts inside their enrollment: a
heavy enrollment contributes a few aggregated rows, never the cross product of its events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carewatch.functions.dates import MICROS_PER_DAY, month_index, offset_in_month

CROWDED = 100_000 # events of one enrollment above which they are spread over tasks
MONTH_BITS = 42   # a month has fewer than 2^42 microseconds
BLOCK_BITS = 13   # a block of time holds 2^13 smaller ones
BLOCK_SIZES = 3   # microseconds, blocks of 8 ms and of 67 s; a day has fewer than 2^13 of the largest


def per_enrollment_counts(events: DataFrame, by: str) -> DataFrame:
    """Events per enrollment and ``by`` value, as a wide row per enrollment would be: (enrollment_id, by, n)."""
    return events.groupBy("enrollment_id", by).agg(F.count(F.lit(1)).alias("n"))


def counts_within_day(origins: DataFrame, probes: DataFrame, slot: list[str], channels: list[str]) -> DataFrame:
    """For each probed offset ``w``, the origins of its day slot at or before it: (slot, w, c_<channel>).

    The day is cut into nested blocks of time: single microseconds, blocks of ``2 ** BLOCK_BITS`` of them,
    and blocks of as many of those. Up to a probed time lie the earlier blocks of each size beside its
    own, and the probed microsecond itself. Only blocks inside one larger block are ever put in order, so
    a day with any number of events is spread over many tasks.
    """
    time = F.col("w") - F.col("d") * F.lit(MICROS_PER_DAY)
    sizes = F.explode(F.array(*[F.struct(F.lit(i).alias("size"), F.shiftright(time.cast("bigint"), i * BLOCK_BITS).alias("block"))
                                for i in range(BLOCK_SIZES)])).alias("b")
    key = [*slot, "size", "block"]
    points = (origins.select(*slot, sizes, *[f"n_{ch}" for ch in channels]).select(*slot, "b.*", *[f"n_{ch}" for ch in channels])
              .groupBy(*key).agg(*[F.sum(f"n_{ch}").alias(f"n_{ch}") for ch in channels]))
    asked = probes.select(*slot, "w", sizes).select(*slot, "w", "b.*")
    # A probe comes before the points of its own block, but after those of its own microsecond.
    rows = (points.withColumn("place", F.lit(1))
            .unionByName(asked.select(*key).distinct().withColumn("place", F.when(F.col("size") == 0, 2).otherwise(0)), allowMissingColumns=True))
    beside = (Window.partitionBy(*slot, "size", F.shiftright("block", BLOCK_BITS)).orderBy("block", "place")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = (rows.select(*key, "place", *[F.coalesce(F.sum(f"n_{ch}").over(beside), F.lit(0)).alias(f"c_{ch}") for ch in channels])
              .filter("place <> 1").drop("place"))
    return asked.join(before, key).groupBy(*slot, "w").agg(*[F.sum(f"c_{ch}").alias(f"c_{ch}") for ch in channels])


def lag_threshold_counts(targets: DataFrame, origins: DataFrame, channels: list[str],
                         cuts: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """For each target time and cut ``k``, how many origin events lie ``k`` or more whole months before.

    ``targets``: (enrollment_id, ts) of the probing events; ``origins``: (enrollment_id, channel,
    ts). An origin O lies at least ``k`` whole months before T exactly when
    ``(month(T) - k, offset(T)) >= (month(O), offset(O))`` in lexicographic order, where month is
    ``12 * year + month`` and offset the time since the start of the month. With ``d`` the day
    slot of the offset (whole days since the month start), the count is split into origins in
    earlier (month, day) slots, a running count over the enrollment's slots (at most one row per
    calendar day), and origins in the probed slot at or before the probed offset (see
    ``counts_within_day``). No window partition holds more than one enrollment's calendar days or
    ``2 ** BLOCK_BITS`` blocks of time, however many events one enrollment has in one day.

    Returns (enrollment_id, t_month, t_offset, k, n_<channel> for each channel).
    """
    day_slot = F.floor(F.col("w") / F.lit(MICROS_PER_DAY)).alias("d")
    o = (origins.select("enrollment_id", month_index("ts").alias("m"), offset_in_month("ts").alias("w"),
                        *[F.when(F.col("channel") == ch, 1).otherwise(0).alias(f"n_{ch}") for ch in channels])
         .groupBy("enrollment_id", "m", "w").agg(*[F.sum(f"n_{ch}").alias(f"n_{ch}") for ch in channels])
         .select("enrollment_id", "m", day_slot, "w", *[f"n_{ch}" for ch in channels]))
    t = targets.select("enrollment_id", month_index("ts").alias("t_month"),
                       offset_in_month("ts").alias("t_offset")).distinct()
    cut_values = F.array(*[F.lit(k) for k in cuts])
    probes = (t.select("enrollment_id", "t_month", "t_offset", F.explode(cut_values).alias("k"))
              .select("enrollment_id", "t_month", "t_offset", "k",
                      (F.col("t_month") - F.col("k")).alias("m"), F.col("t_offset").alias("w"))
              .select("*", day_slot))
    probe_keys = probes.select("enrollment_id", "m", "d", "w").distinct()
    zero = [F.lit(0).cast("bigint").alias(f"n_{ch}") for ch in channels]

    # Origins in (month, day) slots strictly before the probed slot.
    o_slot = o.groupBy("enrollment_id", "m", "d").agg(*[F.sum(f"n_{ch}").alias(f"n_{ch}") for ch in channels])
    slot_rows = (o_slot.select("enrollment_id", "m", "d", F.lit(1).alias("is_origin"), *[f"n_{ch}" for ch in channels])
                 .unionByName(probe_keys.select("enrollment_id", "m", "d").distinct()
                              .select("enrollment_id", "m", "d", F.lit(0).alias("is_origin"), *zero)))
    by_slot = Window.partitionBy("enrollment_id").orderBy("m", "d", "is_origin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    earlier = (slot_rows.select("enrollment_id", "m", "d", "is_origin",
                                *[F.sum(f"n_{ch}").over(by_slot).alias(f"b_{ch}") for ch in channels])
               .filter(F.col("is_origin") == 0).drop("is_origin"))

    # Origins in the probed slot at or before the probed offset.
    within = counts_within_day(o, probe_keys, ["enrollment_id", "m", "d"], channels)

    counted = (probes.join(earlier, ["enrollment_id", "m", "d"], "inner")
               .join(within, ["enrollment_id", "m", "d", "w"], "inner"))
    return counted.select("enrollment_id", "t_month", "t_offset", "k",
                          *[(F.col(f"b_{ch}") + F.col(f"c_{ch}")).cast("bigint").alias(f"n_{ch}")
                            for ch in channels])


def crowded_enrollments(events: DataFrame) -> DataFrame:
    """Enrollments with more than ``CROWDED`` events: (enrollment_id). They are few, since each has so many."""
    return events.groupBy("enrollment_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > CROWDED).select("enrollment_id")


def lag_counts(targets: DataFrame, origins: DataFrame, channels: list[str], crowded: DataFrame,
               cuts: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """For each target and ``k``, how many origins of its enrollment lie ``k`` or more whole months before.

    ``targets``: (enrollment_id, ts, other columns); ``origins``: (enrollment_id, channel, ts). Row
    ``k = 0`` counts all origins of the enrollment, later ones too. Every event moves once, to its
    enrollment, where a running count answers all cuts. Enrollments in ``crowded`` are counted by
    ``spread_lag_counts``, so none of them has to fit one task.

    Returns (other columns, k, n_<channel> for each channel); equal targets may be one row with summed counts.
    """
    if not crowded.count():
        return _running_lag_counts(targets, origins, channels, cuts)
    crowded = F.broadcast(crowded)
    few = [df.join(crowded, "enrollment_id", "left_anti") for df in (targets, origins)]
    many = [df.join(crowded, "enrollment_id", "left_semi") for df in (targets, origins)]
    return _running_lag_counts(*few, channels, cuts).unionByName(spread_lag_counts(*many, channels, cuts))


def _running_lag_counts(targets: DataFrame, origins: DataFrame, channels: list[str], cuts: tuple[int, ...]) -> DataFrame:
    others = [c for c in targets.columns if c not in ("enrollment_id", "ts")]
    rows = (targets.unionByName(origins, allowMissingColumns=True).filter(F.col("enrollment_id").isNotNull())
            .repartition("enrollment_id"))
    # Months first, then the time within the month, in one number: k months earlier is a subtraction.
    at = F.shiftleft(month_index("ts").cast("bigint"), MONTH_BITS) + offset_in_month("ts")

    def asked(k, place):
        return F.struct(F.lit(k).cast("int").alias("k"), place.cast("bigint").alias("at"))

    probes = F.array(asked(0, F.lit((1 << 63) - 1)), *[asked(k, F.col("at") - F.lit(k << MONTH_BITS)) for k in cuts])
    points = (rows.select("enrollment_id", *others, "channel", at.alias("at"))
              .select("enrollment_id", *others, "channel",
                      F.explode(F.when(F.col("channel").isNull(), probes).otherwise(F.array(asked(None, F.col("at"))))).alias("p"))
              .select("enrollment_id", *others, "channel", "p.*"))
    until = Window.partitionBy("enrollment_id").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (points.select(*others, "k", *[F.count_if(F.col("channel") == ch).over(until).alias(f"n_{ch}") for ch in channels])
            .filter(F.col("k").isNotNull()))


def spread_lag_counts(targets: DataFrame, origins: DataFrame, channels: list[str], cuts: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """The rows of ``lag_counts`` for enrollments of any size, at the price of many more shuffles."""
    others = [c for c in targets.columns if c not in ("enrollment_id", "ts")]
    grouped = (targets.groupBy("enrollment_id", *others, month_index("ts").alias("t_month"), offset_in_month("ts").alias("t_offset"))
               .agg(F.count(F.lit(1)).alias("r"), F.first("ts").alias("ts")))
    totals = origins.groupBy("enrollment_id").agg(*[F.count_if(F.col("channel") == ch).alias(f"n_{ch}") for ch in channels])
    counts = lag_threshold_counts(grouped.select("enrollment_id", "ts"), origins, channels, cuts)
    cols = [*others, "k", *[(F.col(f"n_{ch}") * F.col("r")).alias(f"n_{ch}") for ch in channels]]
    return (grouped.join(totals, "enrollment_id").withColumn("k", F.lit(0)).select(*cols)
            .unionByName(grouped.join(counts, ["enrollment_id", "t_month", "t_offset"]).select(*cols)))
