"""Passages of benchmark questions and answers inside documents, found with one Aho-Corasick automaton.

A window is a number of consecutive words of an item. The automaton reads words, not characters: each
word that occurs in a benchmark is one letter of its alphabet and all other words share one more, so
a document is scanned once whatever the number of items, and a match's place is a word's number. From
there it is mapped to the original text, before letters were lower-cased and other characters dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carewatch.operators.components import checkpointed

WORDS = 10
ENTRIES = 100_000  # windows that one automaton holds at most, about 10 nodes of 32 bytes each; more take several
_KEPT = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")


def split_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "replace").lower().translate(_KEPT).split()


def item_windows(items: DataFrame, words: int = WORDS) -> DataFrame:
    """Distinct (window, item) of the rows (item_id, text): all runs of ``words`` words, or all words if there are fewer."""

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for item, text in zip(frame["item"], frame["text"]):
                found = [w.decode("utf-8", "replace") for w in split_words(text)]
                windows = [" ".join(found[i:i + words]) for i in range(max(len(found) - words, 0) + 1)] if found else []
                yield pd.DataFrame({"window": pd.Series(windows, dtype=object), "item": item})

    return (items.select(F.col("item_id").cast("string").alias("item"), "text")
            .mapInPandas(cut, "window string, item string").distinct())


class WindowFinder:
    """Finds windows in texts. It travels as plain lists; the automaton is built where it is first used."""

    def __init__(self, windows: list[str], items: list[str | None]):
        self.windows, self.items = windows, items
        self._automaton = None

    def __reduce__(self):
        return WindowFinder, (self.windows, self.items)

    def _build(self) -> None:
        self._letters: dict[bytes, str] = {}
        self._found: list[tuple[int, set[str]]] = []  # length and items of each window
        numbers: dict[str, int] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for window, item in zip(self.windows, self.items):
            number = numbers.setdefault(window, len(numbers))
            if number == len(self._found):
                words = window.encode().split(b" ")
                for word in words:
                    code = len(self._letters) + 1
                    self._letters.setdefault(word, chr(code if code < 0xD800 else code + 0x800))  # no surrogates
                self._automaton.add_word("".join([self._letters[w] for w in words]), number)
                self._found.append((len(words), set()))
            if item is not None:
                self._found[number][1].add(item)
        self._automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[list[int]], list[str]]:
        """Number of words, runs of hit words as [first, end, start, stop], and items with a window here.

        ``first`` and ``end`` count words, ``start`` and ``stop`` characters of ``text``; ends are exclusive.
        """
        words = split_words(text)
        if self._automaton is None:
            self._build()
        if not self._found or not words:
            return len(words), [], []
        letter = self._letters.get
        seen: dict[int, None] = {}
        hits = []
        for at, number in self._automaton.iter("".join([letter(w, "\0") for w in words])):
            seen[number] = None
            hits.append((at + 1 - self._found[number][0], at + 1))
        if not hits:
            return len(words), [], []
        places = [m.span() for m in _WORD.finditer(text)]
        runs = [[a, b, places[a][0], places[b - 1][1]] for a, b in merged(hits)]
        return len(words), runs, sorted(set().union(*(self._found[n][1] for n in seen)))


def merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    """Ranges (first, end) joined where they overlap or touch, in order."""
    out: list[list[int]] = []
    for first, end in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


_RESULT = "n_words long, runs array<array<int>>, items array<string>"


def _scanned(docs: DataFrame, finder: WindowFinder) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(finder)

    @F.pandas_udf(_RESULT)
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            yield pd.DataFrame([shared.value.scan(t) for t in series], columns=["n_words", "runs", "items"])

    return docs.withColumn("__found", scan("text"))


@F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
def _joined(runs: pd.Series) -> pd.Series:
    def join(found):
        starts, stops = {int(r[0]): int(r[2]) for r in found}, {int(r[1]): int(r[3]) for r in found}
        return [[a, b, starts[a], stops[b]] for a, b in merged([(int(r[0]), int(r[1])) for r in found])]

    return runs.map(join)


def find_passages(docs: DataFrame, items: DataFrame, words: int = WORDS, entries: int = ENTRIES) -> DataFrame:
    """Add what every document (text, ...) has in common with the benchmark ``items`` (item_id, text).

    New columns: ``n_words``, ``n_hit`` (words inside a window of an item), ``items`` (ids with such a window,
    as text in order) and ``passages`` (start and end of every hit stretch in the text). Columns of these
    names in ``docs`` are replaced. Null and empty texts have no words. Windows of items without an id
    are hit but list nothing. Repeated items and rows change nothing. Without items, nothing is hit.

    An automaton holds at most ``entries`` windows. A larger benchmark takes several, each of which scans
    all documents; their finds are then joined by text.
    """
    docs = docs.drop("n_words", "n_hit", "items", "passages")
    windows = checkpointed(item_windows(items, words))
    parts = -(-windows.count() // entries) or 1
    part = F.pmod(F.xxhash64("window", "item"), F.lit(parts))
    finds = []
    for number in range(parts):
        rows = windows.where(part == number).toPandas()
        finds.append(_scanned(docs, WindowFinder(rows["window"].tolist(), [i if isinstance(i, str) else None for i in rows["item"]])))
    found = finds[0]
    if parts > 1:
        text = F.sha2("text", 256).alias("__text")
        hits = [f.where("size(__found.runs) > 0").select(text, "__found").dropDuplicates(["__text"]) for f in finds]
        every = hits[0]
        for more in hits[1:]:
            every = every.unionByName(more)
        joined = every.groupBy("__text").agg(F.flatten(F.collect_list("__found.runs")).alias("runs"),
                                             F.array_sort(F.array_distinct(F.flatten(F.collect_list("__found.items")))).alias("items"))
        joined = joined.select("__text", _joined("runs").alias("runs"), "items")
        none = F.array().cast("array<array<int>>"), F.array().cast("array<string>")
        found = (found.withColumn("__text", text).join(joined, "__text", "left")
                 .withColumn("__found", F.struct("__found.n_words", F.coalesce("runs", none[0]).alias("runs"), F.coalesce("items", none[1]).alias("items")))
                 .drop("runs"))
    runs = F.col("__found.runs")
    return found.select(
        *docs.columns, "__found.n_words", F.aggregate(runs, F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0]).alias("n_hit"),
        "__found.items", F.transform(runs, lambda r: F.struct(r[2].alias("start"), r[3].alias("end"))).alias("passages"))
