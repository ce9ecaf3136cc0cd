"""Near-duplicate embeddings by tiled comparison in principal component order.

Vectors are turned so that the leading dimensions carry the most weight and cut into tiles along the
first of them. Two tiles are compared only if that dimension allows a link. Within a pair of tiles the
leading dimensions are multiplied first; what the others can add is bounded by the lengths of the
vectors' remainders, and pairs that cannot reach the threshold are dropped before the next dimensions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.operators.components import checkpointed, connected_components
from carewatch.operators.ordering import number_rows

TILE = 8192
STEPS = (16, 32)   # dimensions after which hopeless pairs are dropped
ROWS = 256         # rows of a tile multiplied at a time, which bounds memory
SLACK = 1e-9


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # so that very long or short vectors keep their precision
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes (columns) of the unit vectors in falling order of weight, from sums over all rows."""

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for frame in frames:
            if len(frame):
                x = _unit(frame["embedding"])
                total += x.T @ x
        i, j = np.indices((size, size))
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    found = vectors.select("embedding").mapInPandas(summed, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    total = np.zeros((size, size))
    total[found["i"], found["j"]] = found["v"]
    return np.linalg.eigh((total + total.T) / 2)[1][:, ::-1].copy()


def _bounded(turned: np.ndarray, stop: int) -> np.ndarray:
    """The leading dimensions, and the length of all others as one more: products of these are never too low."""
    return np.column_stack([turned[:, :stop], np.sqrt((turned[:, stop:] ** 2).sum(axis=1))])


def linked_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers (in a, in b) of all pairs of unit vectors with cosine >= ``least``, in portions."""
    turned_a, turned_b = a @ axes, b @ axes
    bounds = [(_bounded(turned_a, stop), _bounded(turned_b, stop)) for stop in STEPS if stop < a.shape[1]]
    for first in range(0, len(a), ROWS):
        rows, columns = np.arange(first, min(first + ROWS, len(a))), np.arange(len(b))
        for bound_a, bound_b in bounds:
            possible = bound_a[rows] @ bound_b[columns].T >= least - SLACK
            rows, columns = rows[possible.any(axis=1)], columns[possible.any(axis=0)]
            if not len(rows):
                break
        if len(rows):
            total = turned_a[rows] @ turned_b[columns].T
            i, j = np.nonzero(total >= least - SLACK)
            edge = np.abs(total[i, j] - least) <= SLACK  # decided by the vectors as they came
            sure = np.ones(len(i), bool)
            sure[edge] = (a[rows[i[edge]]] * b[columns[j[edge]]]).sum(axis=1) >= least
            yield rows[i[sure]], columns[j[sure]]


def _lowest(n: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Smallest row number that every row reaches through pairs, by spreading minima until they settle."""
    low = np.arange(n)
    while True:
        before = low.copy()
        for i, j in pairs:
            m = np.minimum(low[i], low[j])
            np.minimum.at(low, i, m)
            np.minimum.at(low, j, m)
        low = low[low]
        if (low == before).all():
            return low


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """Links of every row of ``vectors`` (vec_id, embedding) by cosine: vec_id, n_links, component_id, kept.

    Null, empty and zero vectors and those with null or non-finite numbers link with nothing. Vectors of
    every length are compared with each other, one length after the other. Equal vectors are compared once and counted as often
    as they occur. A component's id is the smallest vec_id in it.
    """
    rows = vectors.select("vec_id", "embedding")
    sound = (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    good = rows.where(F.coalesce(sound, F.lit(False)))
    single = rows.select("vec_id", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("embedding")).alias("h"))
    kinds = checkpointed(good.groupBy("embedding").agg(F.count(F.lit(1)).alias("n"), F.min("vec_id").alias("lowest"))
                         .withColumn("h", F.xxhash64("embedding")))
    sizes = sorted(r["size"] for r in kinds.select(F.size("embedding").alias("size")).distinct().collect())
    if not sizes:
        return single.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    found = checkpointed(reduce(DataFrame.unionByName, [_compared(kinds.where(F.size("embedding") == size), size, least) for size in sizes]))
    links = found.groupBy("h").agg(F.sum("linked").alias("linked"))
    parts = connected_components(found.select(F.col("h").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "h")
    named = (kinds.select("h", "n", "lowest").join(links, "h", "left").join(parts, "h", "left")
             .withColumn("component", F.coalesce("component", "h")))
    ids = named.groupBy("component").agg(F.min("lowest").alias("component_id"))
    named = named.join(ids, "component").select("h", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), "component_id")
    return (single.join(named, "h", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast("long").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def _compared(kinds: DataFrame, size: int, least: float) -> DataFrame:
    """Per pair of tiles: (h, linked: rows linked to it, root: one vector it is connected to)."""
    axes = principal_axes(kinds, size)

    @F.pandas_udf("double")
    def first_axis(vectors: pd.Series) -> pd.Series:
        return pd.Series(_unit(vectors) @ axes[:, 0] if len(vectors) else [], dtype="float64")

    placed = kinds.select("h", "n", "embedding", first_axis("embedding").alias("x"))
    tiled = number_rows(placed, ["x", "h"]).withColumn("tile", F.floor((F.col("row_no") - 1) / TILE).cast("int"))
    tiled = checkpointed(tiled.select("h", "n", "embedding", "x", "tile"))
    # Unit vectors with this cosine differ by at most ``reach`` in any dimension.
    reach = math.sqrt(max(0.0, 2 - 2 * least)) + SLACK
    bounds = tiled.groupBy("tile").agg(F.min("x").alias("low"), F.max("x").alias("high")).orderBy("tile").toPandas()
    last = np.searchsorted(bounds["low"].to_numpy(), bounds["high"].to_numpy() + reach, side="right") - 1
    first = np.searchsorted(last, np.arange(len(last)))
    spark = kinds.sparkSession
    partners = spark.createDataFrame([(int(t), int(t), int(m), int(f)) for t, (m, f) in enumerate(zip(last, first))], "tile int, own int, last int, first int")
    both = (tiled.drop("x").join(partners, "tile")
            .withColumn("other", F.explode(F.sequence("first", "last")))
            .select("h", "n", "embedding", "tile", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        i, j = int(group["i"].iloc[0]), int(group["j"].iloc[0])
        x, tile, n = _unit(group["embedding"]), group["tile"].to_numpy(), group["n"].to_numpy()
        left, right = np.flatnonzero(tile == i), np.flatnonzero(tile == j)
        linked, pairs = np.zeros(len(group), np.int64), []
        for a, b in linked_pairs(x[left], x[right], axes, least):
            a, b = left[a], right[b]
            a, b = (a[a != b], b[a != b]) if i == j else (a, b)
            np.add.at(linked, a, n[b])
            if i != j:
                np.add.at(linked, b, n[a])
            pairs.append((a.astype(np.int32), b.astype(np.int32)))
        root, some, h = _lowest(len(group), pairs), linked > 0, group["h"].to_numpy()
        return pd.DataFrame({"h": h[some], "linked": linked[some], "root": h[root[some]]})

    return both.groupBy("i", "j").applyInPandas(compare, "h long, linked long, root long")
