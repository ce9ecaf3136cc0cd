"""Packing tokenised documents into sequences of a fixed length by bounded-space best fit.

Each document becomes its token ids and an end id. Only documents longer than a sequence are cut.
Pieces arrive longest first and go to the open sequence with the least free space that still holds
them. A fixed number of sequences is open at a time, found through a bitset of their free space; when
one more is needed, the fullest is closed.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE = 2048
END_ID = 0
OPEN = 1 << 15
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of a byte-level BPE tokenizer file, several times faster than its own library.

    ``definition`` is the JSON text of the file. Ids of merged tokens follow the order of the merges,
    so they serve as ranks. Special tokens written in a text get their own ids, as by default there.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._made = None

    def __getstate__(self):
        return {"definition": self.definition, "_made": None}

    def encode(self, text: str) -> list[int]:
        if self._made is None:
            symbols, file = byte_symbols(), json.loads(self.definition)
            special = {t["content"]: t["id"] for t in file["added_tokens"]}
            ranks = {bytes(symbols[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in special}
            self._made = (tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special), list(special))
        coder, special = self._made
        if any(s in text for s in special):
            return coder.encode(text, allowed_special="all")
        return coder.encode_ordinary(text)


def read_encoder(path: str | None = None) -> Encoder:
    """The encoder of a tokenizer file, by default byte_bpe_50k.json in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return Encoder(file.read())


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all but the first are full."""
    first = length % size or size
    return [(0, min(first, length)), *[(start, size) for start in range(first, length, size)]]


def tokenised_pieces(docs: DataFrame, encoder: Encoder, size: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Pieces of every document (doc_id, text): doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = shared.value.encode
        for frame in frames:
            for i in range(0, len(frame), 256):
                rows = []
                for doc_id, text in zip(frame["doc_id"].iloc[i:i + 256], frame["text"].iloc[i:i + 256]):
                    ids = np.array([*encode(text if isinstance(text, str) else ""), END_ID], "<u4")
                    for piece, (start, length) in enumerate(cut(len(ids), size)):
                        own = ids[start:start + length]
                        rows.append((doc_id, piece, start, length, zlib.crc32(own.tobytes())) + ((own.astype(np.int32),) if keep_ids else ()))
                made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids)
                yield made.assign(doc_id=made["doc_id"].astype("Int64"))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(pieces, schema)


class OpenSequences:
    """Sequences that still take pieces, by free space."""

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]
        self.spaces = 0  # bit f is set if a sequence with f free places is open
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        found = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece, and the piece's offset there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.size, self.made
            self.made += 1
        left = space - length
        if left:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.size - space


def place_pieces(pieces: DataFrame, size: int = SEQUENCE, open_sequences: int = OPEN) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, length, ...); each task fills its own sequences.

    Only lengths go to Python. Token ids stay in Spark, since a batch of long pieces takes much memory.
    """

    @F.pandas_udf("sequence_id long, offset long")
    def placed(lengths: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bins, first = OpenSequences(size, open_sequences), TaskContext.get().partitionId() << 32
        for series in lengths:
            places = [bins.place(n) for n in series.tolist()]
            yield pd.DataFrame({"sequence_id": [first + s for s, _ in places], "offset": [o for _, o in places]})

    # A place depends on the pieces before it: as a deterministic function, Spark could drop the order or call it twice.
    place = placed.asNondeterministic()("length")
    return (pieces.repartition("doc_id", "piece", "ids_crc32").sortWithinPartitions(F.desc("length"), "doc_id", "piece")
            .withColumn("__place", place).select(*pieces.columns, "__place.sequence_id", "__place.offset"))


def pack_documents(docs: DataFrame, encoder: Encoder, size: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``size`` tokens, one row per piece.

    Null and empty texts are one end id. Repeated rows are packed as often as they occur. An empty
    table gives an empty result. Offsets of a sequence start at 0 and have no gaps.
    """
    return place_pieces(tokenised_pieces(docs, encoder, size, keep_ids), size)
