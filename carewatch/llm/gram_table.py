"""N-gram tables of any size: the weightiest entries are broadcast, all others stay in Spark and are joined.

What is broadcast has an upper bound, but no entry is lost: a bit map of the others' hashes tells which
n-grams have to be looked up by a join. A false alarm of the map costs a joined row and changes no result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27


class GramTable:
    """Exact lookup from 64-bit hashes to numbers, with a bit map of the hashes kept elsewhere (or None)."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, elsewhere: np.ndarray | None = None):
        self.entries, self.elsewhere = (hashes, values), elsewhere
        self._keys = None  # filled where it is first read, so the driver only holds the entries

    def __reduce__(self):
        return GramTable, (*self.entries, self.elsewhere)

    def _fill(self) -> None:
        hashes, values = self.entries
        self._mask = (1 << (2 * len(hashes) + 1).bit_length()) - 1
        self._keys = np.zeros(self._mask + 1, np.int64)  # 0: free
        self._values = np.zeros(self._mask + 1, np.float32)
        slots = hashes & self._mask
        while len(hashes):
            free = self._keys[slots] == 0
            self._keys[slots[free]] = hashes[free]
            placed = self._keys[slots] == hashes
            self._values[slots[placed]] = values[placed]
            hashes, values, slots = hashes[~placed], values[~placed], (slots[~placed] + 1) & self._mask

    def find(self, h: int) -> float | None:
        """Value of one signed hash, None if it is not held here."""
        if self._keys is None:
            self._fill()
        slot = h & self._mask
        while key := self._keys.item(slot):
            if key == h:
                return self._values.item(slot)
            slot = (slot + 1) & self._mask
        return None

    def get(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Values of many hashes (0 where not held here), whether each is held here, and whether it may be elsewhere."""
        if self._keys is None:
            self._fill()
        slots = hashes & self._mask
        keys = self._keys.take(slots)
        known = keys == hashes
        values = np.where(known, self._values.take(slots), np.float32(0))
        todo = np.flatnonzero(~known & (keys != 0))
        while len(todo):
            slots[todo] = (slots[todo] + 1) & self._mask
            keys = self._keys.take(slots[todo])
            hit = keys == hashes[todo]
            values[todo[hit]], known[todo[hit]] = self._values.take(slots[todo[hit]]), True
            todo = todo[~hit & (keys != 0)]
        if self.elsewhere is None:
            return values, known, np.zeros(len(hashes), bool)
        return values, known, ~known & (self.elsewhere.take((hashes & BITS - 1) >> 6) >> (hashes & 63) & 1).astype(bool)

    def is_elsewhere(self, h: int) -> bool:
        return self.elsewhere is not None and bool(self.elsewhere.item((h & BITS - 1) >> 6) >> (h & 63) & 1)


def split_table(rows: DataFrame, most: int) -> tuple[GramTable, DataFrame | None]:
    """Table of the at most ``most`` weightiest of ``rows`` (hash, weight, value, ...), and the other rows, if any.

    ``rows`` is read several times and should be checkpointed. Weights are positive.
    """
    level = F.floor(F.log2("weight") * 8)
    least, total = None, 0
    for row in rows.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        least = row["level"]
    near = rows if total <= most else rows.where(level >= least) if least is not None else rows.limit(0)
    held = near.select("hash", F.col("value").cast("float").alias("value")).toArrow()
    hashes, values = (held[c].to_numpy() for c in ("hash", "value"))
    if total <= most:
        return GramTable(hashes, values), None
    rest = rows if least is None else rows.where(level < least)
    bits = (rest.select(F.col("hash").bitwiseAND(BITS - 1).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow())
    elsewhere = np.zeros(BITS >> 6, np.int64)
    elsewhere[bits["at"].to_numpy()] = bits["bits"].to_numpy()
    return GramTable(hashes, values, elsewhere), rest
