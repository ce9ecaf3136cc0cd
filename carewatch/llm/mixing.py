"""Mixing sources to target token weights by entropy balancing.

Rates stay as close as possible, in relative entropy over words, to taking everything once, while
every source meets its word target. The optimum tilts each document exponentially by its source's
multiplier; Newton steps on the convex dual find all multipliers together. Rates become whole copies
within small groups of a source, largest documents first, so the rounding errors cancel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.operators.components import checkpointed

WEIGHTS = (3, 1, 2)      # of the sources in order, repeating
TOTAL, LIMIT = 1.5, 2.0  # words of the mix against all words; most copies of a document
GROUP = 500              # documents rounded together
STEPS, CLOSE = 50, 1e-9


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Word targets (source, source_size, items, target) from (source, source_size, items).

    Sources in code point order, null last, share ``TOTAL`` times all words by ``WEIGHTS``. A target
    stops at ``LIMIT`` times its source's size; the rest is shared by weight among the others. In
    order of size per weight, the full sources come first, so one level settles all. There is one
    row per source, which is what the unpartitioned windows read.
    """
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    order = Window.orderBy(F.col("source").asc_nulls_last())
    rows = sizes.withColumn("weight", F.element_at(weights, F.pmod(F.row_number().over(order) - 1, F.lit(len(WEIGHTS))) + 1))
    cap = LIMIT * F.col("source_size")
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full = F.coalesce(F.sum(cap).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (TOTAL * F.sum("source_size").over(everything) - full) / left
    return (rows.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "items", F.least(cap, F.col("weight") * F.col("level")).alias("target")))


def balanced_rates(targets: DataFrame) -> DataFrame:
    """Add ``rate``, the expected copies of a source's documents, by Newton steps on the dual.

    The dual is sum(size * exp(m)) - target * m over the sources' multipliers m. Every step is one
    pass over the sources; it ends when all targets are met to ``CLOSE``.
    """
    state = checkpointed(targets.withColumn("multiplier", F.lit(0.0)))
    reached = F.col("source_size") * F.exp("multiplier")
    for _ in range(STEPS):
        off = state.where("target > 0").agg(F.max(F.abs(reached / F.col("target") - 1)).alias("off")).first()["off"]
        if off is None or off < CLOSE:
            break
        step = F.try_divide(reached - F.col("target"), reached)
        state = checkpointed(state.withColumn("multiplier", F.when(F.col("target") > 0, F.col("multiplier") - F.greatest(step, F.lit(-2.0)))
                                              .otherwise(F.col("multiplier"))))
    return state.withColumn("rate", F.when(F.col("target") > 0, F.least(F.exp("multiplier"), F.lit(LIMIT))).otherwise(0.0)).drop("multiplier")


def whole_copies(items: DataFrame) -> DataFrame:
    """Round ``rate`` to whole copies so that each group's words stay next to their expected number.

    ``items`` has source, id, h, size, repeats (identical rows, which get the same copies) and rate.
    Groups hold about ``GROUP`` items, dealt by a hash, so a large source spreads over many tasks.
    """
    group = F.pmod(F.xxhash64("id", "h"), F.greatest(F.ceil(F.col("items") / GROUP), F.lit(1)))
    item = F.struct((-F.col("size") * F.col("repeats")).alias("order"), "id", "h", "size", "repeats")
    groups = (items.groupBy("source", "source_size", "target", "rate", group.alias("group"))
              .agg(F.array_sort(F.collect_list(item)).alias("items")))
    base = F.floor("rate")

    def step(state: Column, x: Column) -> Column:
        words = -x["order"]
        due = state["due"] + (F.col("rate") - base) * words
        more = (due * 2 >= words) & (words > 0) & (base < LIMIT)
        return F.struct(F.when(more, due - words).otherwise(due).alias("due"),
                        F.concat(state["copies"], F.array(base + more.cast("long"))).alias("copies"))

    start = F.struct(F.lit(0.0).alias("due"), F.array().cast("array<bigint>").alias("copies"))
    copies = F.aggregate("items", start, step, lambda s: s["copies"])
    return (groups.select("source", "source_size", "target", F.explode(F.arrays_zip("items", copies.alias("copies"))).alias("x"))
            .select("source", "source_size", "target", "x.items.*", "x.copies").drop("order"))


def mix_items(docs: DataFrame) -> DataFrame:
    """Copies of every distinct (doc_id, text, source) of ``docs``: id, h (hash of the text), size, repeats, copies, ..."""
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("h"), "source",
                       word_count(F.col("text")).alias("size"))
    items = checkpointed(rows.groupBy("source", "id", "h", "size").agg(F.count(F.lit(1)).alias("repeats")))
    sizes = items.groupBy("source").agg(F.sum(F.col("size") * F.col("repeats")).alias("source_size"), F.count(F.lit(1)).alias("items"))
    rates = balanced_rates(source_targets(sizes))
    joined = items.alias("i").join(rates.alias("r"), F.col("i.source").eqNullSafe(F.col("r.source"))).drop(F.col("r.source"))
    return whole_copies(joined)


def mixture_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of every row of ``docs``: doc_id, size, source_size, target, taken.

    Sizes are numbers of words; null and empty texts have size 0 and add nothing. Null sources form
    one source. Identical rows are taken equally often. The result depends on the rows only, not on
    their order, so reruns agree.
    """
    return (mix_items(docs).withColumn("one", F.explode(F.array_repeat(F.lit(1), F.col("repeats").cast("int"))))
            .select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it; all columns stay. Empty texts are left out."""
    copies = mix_items(docs).where("copies > 0").select(F.col("id").alias("__id"), F.col("h").alias("__h"), F.col("source").alias("__source"), F.col("copies").alias("__copies"))
    keyed = docs.withColumn("__h2", F.xxhash64(F.coalesce("text", F.lit(""))))
    same = (F.col("__h") == F.col("__h2")) & F.col("__id").eqNullSafe(F.col("doc_id")) & F.col("__source").eqNullSafe(F.col("source"))
    return (keyed.join(copies, same).withColumn("__one", F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))))
            .select(*docs.columns))
