"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.llm.storage import stored


class CachedTokenizer(dict):
    """Token ids, as little-endian 32-bit bytes, of pieces of text between white space.

    The tokenizer drops white space and never joins words across it, so a text's
    ids are those of its pieces in a row.  Each piece is tokenised once.  The new
    pieces of a text go through the tokenizer in one call, with a mark between
    them whose id no other text has.
    """

    MARK = "\x01"

    def __init__(self, path: str, most_pieces: int = 1_000_000) -> None:
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._most_pieces = most_pieces
        mark = self._ids(self.MARK)
        self._mark = mark[0] if len(mark) == 1 else None

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def __missing__(self, piece: str) -> bytes:
        return self._ids(piece).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        ids = self._ids(f" {self.MARK} ".join(pieces))
        ends = np.append(np.flatnonzero(ids == self._mark), len(ids)) * 4
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            self[piece] = data[start:end]
            start = end + 4

    def encode(self, text: str) -> bytes:
        if len(self) > self._most_pieces:
            self.clear()
        pieces = text.replace("\n", " ").split(" ")
        found = list(map(self.get, pieces))
        if None in found:
            new = {piece for piece, ids in zip(pieces, found, strict=True) if ids is None}
            new = [piece for piece in new if len(piece) <= 64 and self.MARK not in piece] if self._mark is not None else []
            for at in range(0, len(new), 10_000):
                self._learn(new[at : at + 10_000])
            found = map(self.__getitem__, pieces)
        return b"".join(found)


@lru_cache(1)
def cached_tokenizer(path: str) -> CachedTokenizer:
    """One tokenizer per Python worker, which keeps its pieces from task to task."""
    return CachedTokenizer(path)


def cuts(length: int, capacity: int, least_cut: int, waste: float) -> list[int]:
    """The lengths of a document's pieces, in order.

    Full sequences come first.  The rest stays whole if it nearly fills a
    capacity / k, or is shorter than ``least_cut``; otherwise its largest power
    of two fraction of the capacity is cut off, which fills bins without waste.
    """
    pieces = [capacity] * (length // capacity)
    rest = length % capacity
    while rest:
        bound = capacity // (capacity // rest)
        if rest < least_cut or rest >= (1 - waste) * bound:
            return [*pieces, rest]
        part = capacity
        while part > rest:
            part //= 2
        pieces.append(part)
        rest -= part
    return pieces


def tokenised_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, capacity: int, least_cut: int, waste: float
) -> DataFrame:
    """A row per piece of each document, dealt to its class ``per_bin`` and numbered within task and class."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end, dealt = cached_tokenizer(tokenizer_path), np.array([end_id], "<u4").tobytes(), {}
        task = TaskContext.get().partitionId()
        for batch in batches:
            rows, docs = [], []
            for n, text in enumerate(batch.column("text")):
                ids = tokenizer.encode(text.as_py() or "") + end
                start = 0
                for length in cuts(len(ids) // 4, capacity, least_cut, waste):
                    per_bin = capacity // length
                    nth = dealt[per_bin] = dealt.get(per_bin, -1) + 1
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    rows.append((start, length, crc, len(ids) // 4, per_bin, task, nth))
                    docs.append(n)
                    start += length
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 7
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(docs, pa.int64())), *columns], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "per_bin", "task", "nth"]
    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {key}, " + ", ".join(f"{x} long" for x in names[1:]))


def _fill(capacity: int):
    """Put the few pieces left over into sequences, longest first, each into the first that has room."""

    def work(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        room, found = np.zeros(0, np.int64), []
        for length in frame["length"]:
            fits = np.flatnonzero(room >= length)
            if not len(fits):
                room, fits = np.append(room, capacity), [len(room)]
            found.append((-1 - int(fits[0]), capacity - int(room[fits[0]])))
            room[fits[0]] -= length
        frame["sequence_id"], frame["offset"] = zip(*found, strict=True)
        return frame[["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]]

    return work


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    least_cut: int = 256,
    waste: float = 0.02,
) -> DataFrame:
    """Pack ``documents`` (doc_id, text) into sequences of at most ``capacity`` tokens; one row per piece.

    Each document is its tokens and ``end_id`` (alone if the text is null or
    empty), cut by ``cuts``.  Harmonic packing: pieces of length in
    (capacity / (k + 1), capacity / k] form class k, and each of its sequences
    takes exactly k of them.  Workers number their own pieces; the counts per
    worker and class then say where each worker's sequences begin.  At most
    k - 1 pieces of a class remain, whatever the input's size; they fill further
    sequences first-fit, with negative ids.  Repeated rows are packed as often
    as they come; other columns are ignored.
    """
    pieces = stored(tokenised_pieces(documents, tokenizer_path, end_id, capacity, least_cut, waste), "pieces")
    counts = pieces.groupBy("per_bin", "task").agg(F.count("*").alias("n"))
    by_class = Window.partitionBy("per_bin")
    before = F.sum("n").over(by_class.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(
        "per_bin", "task", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(by_class).alias("in_class")
    )
    slots = pieces.join(stored(starts, "class-starts"), ["per_bin", "task"])
    slots = slots.withColumn("slot", F.col("before") + F.col("nth")).withColumn("bin", F.expr("slot div per_bin"))
    full = F.expr("bin < in_class div per_bin")
    inside = Window.partitionBy("per_bin", "bin").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    packed = slots.where(full).select(
        *columns,
        (F.col("bin") * (capacity + 1) + F.col("per_bin")).alias("sequence_id"),
        F.coalesce(F.sum("length").over(inside), F.lit(0)).alias("offset"),
    )
    return packed.unionByName(slots.where(~full).select(*columns).groupBy().applyInPandas(_fill(capacity), packed.schema))
