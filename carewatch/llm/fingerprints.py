"""Order-independent document fingerprints: sums of vectors hashed from paragraphs, modulo powers of two.

A document's fingerprint is the sum of its paragraphs' vectors, so the order of paragraphs does not
matter, and a paragraph can be added to or taken from a fingerprint without the rest of the text. The
first numbers of a vector hash the whole paragraph and settle equality. The others are packed
counters: each run of words adds its hash bits to them, so two fingerprints also tell what share of
such runs their texts have in common. A run ends after a word whose last letter is one of a fixed set, so
a word put in or taken out changes the run around it and no other.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carewatch.operators.ordering import number_rows

EXACT = 4                 # numbers that hash whole paragraphs
HASHES, LANES, WIDTH = 2, 5, 12  # bit counters: five of twelve bits share a number
MODULUS = (1 << LANES * WIDTH) - 1
_LOW = sum(1 << WIDTH * i for i in range(LANES))
# Last letters that end a run: every eighth character of the alphabets with spaces between words.
ENDS = "".join(chr(c) for c in [*range(0x30, 0x250), *range(0x370, 0x700)] if c % 8 == 4 and chr(c).isalnum())
# A word's last letter is compared with the ends of its own block of 256 characters only: Java tries the members of a set in turn.
_GOES_ON = "|".join(rf"(?<=[\u{block:02x}00-\u{block:02x}ff])(?<![{''.join(ends)}])" for block, ends in groupby(ENDS, lambda c: ord(c) >> 8))
_RUNS = rf"(?:\S++(?:{_GOES_ON}|(?<![\u0000-\u06ff]))[\x20\t]++(?=\S)){{0,31}}+\S++"


def word_runs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_RUNS), F.lit(0))


def fingerprint_vector(text: Column, runs: Column | None = None) -> Column:
    """Vector of a text: EXACT paragraph sums, the number of word runs, then the packed bit counters.

    The runs are read several times. Give them as a column of their own, as ``with_vector`` does, and the
    text is cut once instead of once per reading.
    """
    runs = word_runs(text) if runs is None else runs
    paragraphs = F.split(text, "\n", -1)

    def paragraph_sum(seed: int) -> Column:
        return F.aggregate(paragraphs, F.lit(0).cast("long"), lambda s, p: (
            s + F.xxhash64(F.lit(seed), p).bitwiseAND(F.lit(MODULUS))).bitwiseAND(F.lit(MODULUS)))

    def run_hashes(seed: int) -> Column:
        return F.transform(runs, lambda r: F.xxhash64(r, F.lit(seed)))

    counters = []
    for seed in range(HASHES):
        zeros = F.array(*[F.lit(0).cast("long")] * WIDTH)
        counters.append(F.aggregate(run_hashes(seed), zeros, lambda s, h: F.transform(
            s, lambda x, i: (x + F.call_function("shiftright", h, i).bitwiseAND(F.lit(_LOW))).bitwiseAND(F.lit(MODULUS)))))
    return F.concat(F.array(*[paragraph_sum(i) for i in range(EXACT)], F.size(runs).cast("long")), *counters)


def with_vector(rows: DataFrame, text: str, name: str) -> DataFrame:
    """``rows`` with the fingerprint vector of their column ``text`` as column ``name``."""
    cut = rows.withColumn("__runs", word_runs(F.col(text)))
    return cut.withColumn(name, fingerprint_vector(F.col(text), F.col("__runs"))).drop("__runs")


def add_vectors(a: Column, b: Column) -> Column:
    """Fingerprint vector of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(MODULUS)))


def subtract_vectors(a: Column, b: Column) -> Column:
    """Fingerprint vector of ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(MODULUS)))


def centred_counters(v: Column) -> Column:
    """Bit counters of a fingerprint vector, one number each: twice the counter less the number of runs.

    Each is a random projection of the text's runs (a small number, so its remainder is enough).
    """
    size, full = EXACT + 1, F.lit(1 << WIDTH)

    def lane(shift: int) -> Column:
        return F.transform(F.slice(v, size + 1, HASHES * WIDTH),
                           lambda x: F.pmod(2 * F.shiftright(x, shift) - v[size - 1] + full, 2 * full) - full + 0.0)

    return F.concat(*[lane(k * WIDTH) for k in range(LANES)])


def likeness(a: Column, b: Column, x: Column | None = None, y: Column | None = None) -> Column:
    """Share of common word runs, 0 to 1, estimated from two fingerprint vectors; equal ones give 1.

    The cosine between the vectors' centred counters estimates the cosine between the texts. The counters are
    read several times; give them as the columns ``x`` and ``y``, and they are unpacked once.
    """
    x, y = centred_counters(a) if x is None else x, centred_counters(b) if y is None else y

    def dot(p: Column, q: Column) -> Column:
        return F.aggregate(F.zip_with(p, q, lambda i, j: i * j), F.lit(0.0), lambda s, i: s + i)

    cosine = F.try_divide(dot(x, y), F.sqrt(dot(x, x) * dot(y, y)))
    return F.when(a == b, 1.0).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.coalesce(cosine, F.lit(0.0)))))


def digest(vector: Column) -> Column:
    return F.sha2(F.array_join(vector, ","), 256)


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version that ends like the next document.

    The edit replaces the last half of a text's characters by as many from the start of the next
    document in descending doc_id (after the last: the first). Null texts are empty; a null doc_id
    comes last. Rows repeating both id and text count as one document in that order and give one
    result each. One row per row of ``docs``. ``vector`` is the fingerprint that paragraphs can be added to or
    taken from; ``fingerprint`` is its digest.
    """
    lowest = F.lit(-(1 << 63))
    text = F.coalesce("text", F.lit(""))
    base = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("id"), text.alias("text"))
    base = with_vector(base.select("id", F.xxhash64("text").alias("h"), "text"), "text", "vector")
    small = docs.select(F.coalesce(F.col("doc_id").cast("long"), lowest).alias("id"), F.xxhash64(text).alias("h"),
                        F.length(text).alias("n")).distinct()
    rows = number_rows(small, ["id", "h"])
    last = rows.agg(F.max("row_no").alias("last"))
    wanted = (rows.crossJoin(F.broadcast(last))
              .select(F.when(F.col("row_no") > 1, F.col("row_no") - 1).otherwise(F.col("last")).alias("row_no"),
                      F.col("id").alias("to_id"), F.col("h").alias("to_h"), F.floor(F.col("n") / 2).cast("int").alias("take")))
    wanted = wanted.join(rows.select("row_no", "id", "h"), "row_no").drop("row_no")
    given = (base.join(wanted, ["id", "h"])
             .select(F.col("to_id").alias("id"), F.col("to_h").alias("h"), F.expr("left(text, take)").alias("ending"),
                     F.col("vector").alias("next_vector"))
             .dropDuplicates(["id", "h"]))
    kept = F.length("text") - F.floor(F.length("text") / 2).cast("int")
    edited = base.join(given, ["id", "h"]).withColumn("edited", F.concat(F.left("text", kept), "ending"))
    edited = with_vector(edited, "edited", "edited_vector")
    edited = edited.withColumns({f"{name}_counters": centred_counters(F.col(name))
                                 for name in ("vector", "edited_vector", "next_vector")})

    def near(name: str) -> Column:
        return likeness(F.col("vector"), F.col(name), F.col("vector_counters"), F.col(f"{name}_counters"))

    return edited.select(F.nullif("id", lowest).alias("doc_id"), F.length("text").cast("long").alias("n_chars"),
                         F.sha2("edited", 256).alias("edited_sha256"), digest(F.col("vector")).alias("fingerprint"),
                         digest(F.col("edited_vector")).alias("edited_fingerprint"),
                         near("edited_vector").alias("near_edited"),
                         near("next_vector").alias("near_next"), "vector")
