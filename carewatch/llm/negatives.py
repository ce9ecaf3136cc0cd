"""Hard negatives: rows of another label that score almost as high as an anchor's own positives.

Vectors are packed into R-trees by sort-tile-recursive: rows are sorted and cut along one coordinate
after the other until a leaf of neighbours is left. The box around a leaf gives an interval for every
product of a coordinate with the anchor's, and their sums bound all scores inside. A queue opens the
most promising box first; boxes outside the wanted scores, or strictly below the last place, stay shut.

The table is cut into tiles that each fit one task, and every block of anchors meets every tile that
can hold an answer. Tiles return their best rows, which are then ranked over all tiles.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.operators.components import checkpointed
from carewatch.operators.ordering import number_rows

TILE = 1 << 15     # rows of one tree
ANCHORS = 1 << 15  # anchors that meet a tile in one task
LEAF, FAN = 128, 16
LARGEST = 1 << 28  # bound of a scaled component; larger ones count as this


def tile_order(labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows and where each leaf of at most ``leaf`` rows starts; no leaf mixes labels."""
    wide = np.argsort(-vectors.astype(float).var(axis=0), kind="stable")[:3]
    parts = []
    for label in np.unique(labels):
        rows = np.flatnonzero(labels == label)
        slabs = int(np.ceil((len(rows) / leaf) ** (1 / len(wide))))
        pieces = [rows]
        for axis in wide:
            pieces = [cut for piece in pieces
                      for cut in np.array_split(piece[np.argsort(vectors[piece, axis], kind="stable")], min(slabs, len(piece)))]
        parts += [piece[i:i + leaf] for piece in pieces for i in range(0, len(piece), leaf)]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts[:-1])])


class BoxTree:
    """R-tree over rows (id, label, vector of whole numbers), with exact scores."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order, starts = tile_order(labels, vectors)
        self.ids, self.labels, rows = ids[order], labels[order], vectors[order]
        bound = LARGEST * int(np.abs(rows).max()) * rows.shape[1]
        self.rows = rows if bound >= 1 << 53 else rows.astype(float)  # floats are exact below 2^53
        self.starts, self.stops = starts, np.append(starts[1:], len(order))
        self.low, self.high = (f.reduceat(self.rows, starts) for f in (np.minimum, np.maximum))
        self.leaf_labels = self.labels[starts]
        self.groups = np.arange(0, len(starts), FAN)
        self.group_low, self.group_high = np.minimum.reduceat(self.low, self.groups), np.maximum.reduceat(self.high, self.groups)

    def best(self, anchor: int, label: int, vector: np.ndarray, same: bool, k: int, least=None, most=None) -> list[tuple[int, int]]:
        """The ``k`` best (-score, id) among other rows of the same or of other labels, with scores from ``least`` to ``most``."""
        plus, minus = np.maximum(vector, 0), np.minimum(vector, 0)
        least, most = (-np.inf if least is None else least), (np.inf if most is None else most)
        found: list[tuple[int, int]] = []
        queue: list[tuple[float, int, bool]] = []

        def offer(nodes: np.ndarray, low: np.ndarray, high: np.ndarray, is_leaf: bool) -> None:
            top, bottom = high @ plus + low @ minus, low @ plus + high @ minus
            for at in np.flatnonzero((top >= least) & (bottom <= most)).tolist():
                heapq.heappush(queue, (-min(top[at], most), int(nodes[at]), is_leaf))

        offer(np.arange(len(self.groups)), self.group_low, self.group_high, False)
        while queue:
            promise, node, is_leaf = heapq.heappop(queue)
            if len(found) == k and promise > found[-1][0]:
                break  # strictly below the last place; equal scores may still win by their id
            if not is_leaf:
                first = self.groups[node]
                leaves = np.arange(first, min(first + FAN, len(self.starts)))
                leaves = leaves[(self.leaf_labels[leaves] == label) == same]
                offer(leaves, self.low[leaves], self.high[leaves], True)
                continue
            rows = slice(self.starts[node], self.stops[node])
            scores = self.rows[rows] @ vector
            floor = max(least, -found[-1][0]) if len(found) == k else least
            hits = np.flatnonzero((scores >= floor) & (scores <= most))
            new = [(-int(s), i) for s, i in zip(scores[hits].tolist(), self.ids[rows][hits].tolist()) if i != anchor]
            if new:
                found = heapq.nsmallest(k, found + new)
        return found


def _trees(rows: pd.DataFrame) -> dict[int, BoxTree]:
    """One tree per length of vectors; vectors of unlike length have no score."""
    sizes = rows["vector"].map(len)
    return {size: BoxTree(own["vec_id"].to_numpy(), own["label"].to_numpy(), np.stack(own["vector"]).astype(np.int64))
            for size, own in rows.groupby(sizes)}


def _meet(tiles: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """``search(tree, anchor row)`` for every anchor and each tile it names (``tile``), split into blocks of anchors."""
    blocks = anchors.select("tile", "block").distinct()
    copies = tiles.join(blocks, "tile")
    copies = copies.select(*[F.col(c).alias(c) for c in copies.columns])  # both sides stem from the same rows

    def task(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            trees = _trees(rows)
            for anchor in asked.itertuples():
                tree = trees.get(len(anchor.vector))
                found += search(tree, anchor) if tree else []
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    return copies.groupBy("tile", "block").cogroup(anchors.groupBy("tile", "block")).applyInPandas(task, schema)


def _ranked(found: DataFrame, by: list[str], score: str, row_id: str, k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), row_id))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   most_percent: int = 100, scale: int = 256, tile: int = TILE, anchors: int = ANCHORS) -> DataFrame:
    """Hardest rows of other labels for every anchor and each of its best positives.

    ``rows`` has vec_id, label and embedding; other columns are ignored. Components are scaled and
    rounded down to whole numbers, so scores (inner products) are exact. An anchor's positives are the
    best other rows of its label. For each of them, rows of other labels that score from
    ``least_percent`` to ``most_percent`` of its score are ranked; equal scores go by vec_id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows without vec_id, label or vector, and vectors with missing or non-finite components, take no
    part. A repeated vec_id counts once, by its smallest label and vector. Vectors of unlike length are
    not compared. An anchor without positives or fitting negatives has no rows.
    """
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    taken = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
             .select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("r"))
             .groupBy("vec_id").agg(F.min("r").alias("r")).select("vec_id", "r.label", "r.vector"))
    numbered = number_rows(taken, ["label", F.col("vector")[0], "vec_id"], name="row")
    tiles = checkpointed(numbered.select("vec_id", "label", "vector", F.floor((F.col("row") - 1) / tile).cast("int").alias("tile")))
    asked = tiles.where(is_anchor).drop("tile")
    blocks = -(-asked.count() // anchors) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    def nearest(tree: BoxTree, a) -> list[tuple]:
        return [(a.vec_id, i, -s) for s, i in tree.best(a.vec_id, a.label, np.asarray(a.vector), True, positives)]

    own = asked.join(tiles.select("tile", "label").distinct(), "label")
    close = _ranked(_meet(tiles, own, nearest, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive_score", "positive_id", positives)
    wanted = (close.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list("positive_id").alias("ids"), F.collect_list("positive_score").alias("scores")))

    def hardest(tree: BoxTree, a) -> list[tuple]:
        found = {}
        for score in {int(s) for s in a.scores}:
            least, most = -(-least_percent * score // 100), most_percent * score // 100
            found[score] = tree.best(a.vec_id, a.label, np.asarray(a.vector), False, negatives, least, most)
        return [(a.vec_id, int(p), int(score), i, -s) for p, score in zip(a.ids, a.scores) for s, i in found[int(score)]]

    count = tiles.agg(F.coalesce(F.max("tile"), F.lit(0)).alias("last")).first()["last"]
    everywhere = checkpointed(asked.join(wanted, "vec_id")).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(count))))
    hard = _meet(tiles, everywhere, hardest, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
