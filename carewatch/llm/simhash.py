"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

Two fingerprints that differ in at most ``distance`` bits differ, for any split of the 64 bits into
parts with thresholds t, in at most t bits within at least one part, as long as the sum of (t + 1)
exceeds ``distance``. Correlated bits share a part, so that the other parts tell more documents apart.
The number of parts and their unequal thresholds come from a dynamic programme over estimated probes
and candidates. Any choice finds every link; the estimate only decides how much work it takes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.operators.components import checkpointed, connected_components

BITS = 64
PROBE_COST = 20.0  # a shuffled probe costs as much as comparing this many candidates
_ONES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text: the majority, bit by bit, of the XXH64 (seed 42) of its word shingles.

    A-Z are lower-cased; words are separated by ASCII white space. A text with fewer words than
    ``shingle`` is one shingle; a text without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())],
                      np.uint64)
    # Eight bits are counted at a time, one per byte; 255 rows fit into a byte.
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[:len(hashes)] = hashes
    value = 0
    for shift in range(8):
        sums = ((padded >> np.uint64(shift)) & _ONES).reshape(-1, 255).sum(axis=1, dtype=np.uint64)
        counts = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(counts * 2 > len(hashes)).tolist():
            value |= 1 << (8 * byte + shift)
    return value


def with_fingerprint(docs: DataFrame, shingle: int) -> DataFrame:
    """Add ``fp``, the fingerprint as a signed 64-bit number, to every row; null texts count as empty."""

    @F.pandas_udf("long")
    def hashed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in series], np.uint64).view(np.int64))

    return docs.withColumn("fp", hashed(F.col("text").cast("binary")))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of fingerprints, share of ones per bit, and correlation of every two bits, over all rows."""

    def summed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        for frame in frames:
            for i in range(0, len(frame), 8192):
                raw = frame["fp"].to_numpy(np.int64)[i:i + 8192].view(np.uint8).reshape(-1, 8)
                ones = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
                total += ones.T @ ones
        i, j = np.triu_indices(BITS)
        yield pd.DataFrame({"i": i, "j": j, "both": total[i, j]})

    rows = (prints.select("fp").mapInPandas(summed, "i int, j int, both double")
            .groupBy("i", "j").agg(F.sum("both").alias("both")).toPandas())
    n = prints.count()
    both = np.zeros((BITS, BITS))
    both[rows["i"], rows["j"]] = both[rows["j"], rows["i"]] = rows["both"] / max(n, 1)
    share = np.diag(both).copy()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    return n, share, (both - np.outer(share, share)) / np.outer(spread, spread)


def grouped_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of nearly equal size, each grown by the bit most correlated with it."""
    strength = np.abs(correlation)
    free, out = set(range(len(strength))), []
    for part in range(parts, 0, -1):
        size = -(-len(free) // part)
        own = [max(sorted(free), key=lambda b: strength[b, sorted(free)].sum())]
        free.remove(own[0])
        while len(own) < size:
            own.append(max(sorted(free), key=lambda b: strength[b, own].sum()))
            free.remove(own[-1])
        out.append(sorted(own))
    return out


def allocate(n: int, share: np.ndarray, parts: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds (-1: part unused) whose (t + 1) sum to ``distance`` + 1, and their cost."""
    best = {0: (0.0, [])}
    for bits in parts:
        within = np.array([1.0])  # probability that two fingerprints differ in 0, 1, ... of these bits
        for b in bits:
            same = share[b] ** 2 + (1 - share[b]) ** 2
            within = np.convolve(within, [same, 1 - same])
        cost = [0.0]
        for t in range(min(distance, len(bits)) + 1):
            probes = sum(math.comb(len(bits), r) for r in range(t + 1))
            cost.append(n * probes * PROBE_COST + n * n / 2 * within[:t + 1].sum())
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for more in range(min(len(cost) - 1, distance + 1 - used) + 1):
                offer = (spent + cost[more], [*chosen, more - 1])
                if used + more not in step or offer < step[used + more]:
                    step[used + more] = offer
        best = step
    return best.get(distance + 1, (math.inf, []))


def plan_search(prints: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Parts (their bits) and thresholds of the cheapest search; unused parts are left out."""
    n, share, correlation = bit_statistics(prints)
    offers = []
    for count in range(2, distance + 2):
        parts = grouped_bits(correlation, count)
        cost, thresholds = allocate(n, share, parts, distance)
        offers.append((cost, [(p, t) for p, t in zip(parts, thresholds) if t >= 0]))
    return min(offers, key=lambda o: o[0])[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _mask(bits) -> int:
    return _signed(sum(1 << b for b in bits))


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Component of every distinct fingerprint (fp, n: rows with it) under links of at most ``distance`` bits.

    First, every fingerprint is compared with the most frequent one that agrees with it on a whole part;
    that ties a dense group of near copies together with one link each. The full search then only has
    to join fingerprints of different components, so such a group is never written out as pairs.
    """
    plan = plan_search(prints, distance)
    keyed = [prints.select(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(bits))).alias("key"), "fp", "n")
             for i, (bits, _) in enumerate(plan)]
    index = reduce(DataFrame.unionByName, keyed)
    hubs = index.groupBy("part", "key").agg(F.max(F.struct("n", "fp"))["fp"].alias("hub"), F.count(F.lit(1)).alias("size"))
    near = (index.join(hubs.where("size > 1"), ["part", "key"]).where((F.col("fp") != F.col("hub")) & (_apart("fp", "hub") <= distance))
            .select(F.col("fp").alias("a"), F.col("hub").alias("b")).distinct())
    near = checkpointed(near)
    first = connected_components(near).withColumnRenamed("node", "fp")
    grouped = checkpointed(prints.join(first, "fp", "left").select("fp", F.coalesce("component", "fp").alias("group")))

    found = []
    for i, (bits, threshold) in enumerate(plan):
        flips = [_mask(c) for r in range(threshold + 1) for c in combinations(bits, r)]
        key = F.col("fp").bitwiseAND(F.lit(_mask(bits)))
        left = grouped.select(F.lit(i).alias("part"), key.alias("key"), F.col("fp").alias("b"), F.col("group").alias("group_b"))
        right = grouped.select(F.col("fp").alias("a"), F.col("group").alias("group_a"), key.alias("own"),
                               F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip"))
        right = right.select(F.lit(i).alias("part"), F.col("own").bitwiseXOR(F.col("flip")).alias("key"), "a", "group_a")
        found.append((left, right))
    left = reduce(DataFrame.unionByName, [x for x, _ in found])
    right = reduce(DataFrame.unionByName, [x for _, x in found])
    across = (right.join(left, (left["part"] == right["part"]) & (left["key"] == right["key"]) & (F.col("a") < F.col("b"))
                         & (F.col("group_a") != F.col("group_b")) & (_apart("a", "b") <= distance))
              .select("a", "b"))
    links = near.unionByName(across)
    parts = connected_components(links).withColumnRenamed("node", "fp")
    return prints.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))


def _named_groups(docs: DataFrame, shingle: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Fingerprinted rows (doc_id, h: hash of the text, fp) and the group of every fingerprint (fp, component)."""
    hashed = checkpointed(with_fingerprint(docs.select("doc_id", "text"), shingle)
                          .select("doc_id", F.xxhash64("text").alias("h"), "fp"))
    prints = checkpointed(hashed.groupBy("fp").agg(F.count(F.lit(1)).alias("n")))
    return hashed, checkpointed(link_fingerprints(prints, distance).select("fp", "component"))


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked: (doc_id, fingerprint, component_id).

    One row per row of ``docs`` (doc_id, text). ``component_id`` is the smallest doc_id reachable through
    links, the row's own included (null only if no document of the group has an id). Null and empty
    texts have fingerprint zero and are linked like any other. Repeated rows stay.
    """
    hashed, groups = _named_groups(docs, shingle, distance)
    lowest = hashed.groupBy("fp").agg(F.min("doc_id").alias("lowest")).join(groups, "fp")
    ids = lowest.groupBy("component").agg(F.min("lowest").alias("component_id"))
    names = groups.join(ids, "component").select("fp", "component_id")
    return (hashed.join(names, "fp")
            .select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"))


def one_per_group(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The row with the smallest doc_id of every group of near duplicates, all columns unchanged.

    Of rows that share this doc_id, one stays. Rows without doc_id only stay for groups without any.
    """
    hashed, groups = _named_groups(docs, shingle, distance)
    key = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "h")
    chosen = (hashed.groupBy("fp", key.alias("key")).agg(F.count(F.lit(1)).alias("rows")).join(groups, "fp")
              .groupBy("component").agg(F.min(F.struct("key", "rows")).alias("best"))
              .select(F.col("best.key.doc_id").alias("__id"), F.col("best.key.h").alias("__h"), F.col("best.rows").alias("__rows")))
    chosen = checkpointed(chosen)
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    same = (F.col("__h") == F.col("__text")) & F.col("__id").eqNullSafe(F.col("doc_id"))
    single = keyed.join(chosen.where("__rows = 1"), same, "left_semi")
    repeated = keyed.join(chosen.where("__rows > 1"), same, "left_semi").dropDuplicates(["doc_id", "__text"])
    return single.unionByName(repeated).select(*docs.columns)
