"""Removal of passages that an earlier document has already: seed and extend."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.storage import stored
from roadstar.llm.wordhash import hashed_words, prefix_sums, span_hashes


class Seeds:
    """The winnowed anchors of a text.

    An anchor is a run of ``seed`` words whose hash is the least (the first, if
    tied) in some window of ``window`` words.  Equal windows choose the same
    anchor, so any repeat of a window shows as a repeated anchor.  ``first`` and
    ``last`` are the first and last window that chose each one.
    """

    def __init__(self, text: str, window: int, seed: int) -> None:
        words, _ = hashed_words(text.encode())
        self.window, n = window, len(words) - window + 1
        self.sums = prefix_sums(words)
        if n < 1:
            self.first = self.last = np.zeros(0, np.int64)
            self.hashes = np.zeros(0, np.uint64)
            return
        at = np.arange(len(words) - seed + 1)
        runs = span_hashes(self.sums, at, at + seed)
        chosen = np.lib.stride_tricks.sliding_window_view(runs, window - seed + 1).argmin(axis=1) + np.arange(n)
        change = np.flatnonzero(np.diff(chosen)) + 1
        self.first = np.concatenate(([0], change))
        self.last = np.concatenate((change - 1, [n - 1]))
        self.hashes = runs[chosen[self.first]]

    def contexts(self) -> np.ndarray:
        """A hash of all words in the windows that chose each anchor."""
        return span_hashes(self.sums, self.first, self.last + self.window)


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def _anchors(documents: DataFrame, window: int, seed: int) -> DataFrame:
    """(anchor, context, doc_id, text_key, first, last) for each anchor of each document."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Seeds(text.as_py(), window, seed) for text in batch.column("text")]
            owner = pa.array(np.repeat(np.arange(len(found)), [len(x.first) for x in found]))
            columns = [np.concatenate(x) for x in zip(*((s.hashes, s.contexts(), s.first, s.last) for s in found), strict=True)]
            if columns:
                anchor, context, first, last = map(_long, columns)
                ids = [batch.column(name).take(owner) for name in ("doc_id", "text_key")]
                yield pa.RecordBatch.from_arrays([anchor, context, *ids, first, last], names)

    names = ["anchor", "context", "doc_id", "text_key", "first", "last"]
    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(work, f"anchor long, context long, doc_id {key}, text_key long, first long, last long")


def _windows(opened: DataFrame, window: int) -> DataFrame:
    """(anchor, context, doc_id, nth, words): the hash of each window that chose one of a document's ``open`` anchors."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, anchors in zip(*(batch.column(x) for x in ("doc_id", "text", "open")), strict=True):
                sums = prefix_sums(hashed_words(text.as_py().encode())[0])
                anchors = anchors.as_py()
                sizes = np.array([x["last"] - x["first"] + 1 for x in anchors])
                nth = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                starts = nth + np.repeat([x["first"] for x in anchors], sizes)
                same = [pa.array(np.repeat(np.array([x[name] for x in anchors], np.int64), sizes)) for name in ("anchor", "context")]
                ids = pa.array([doc_id.as_py()] * len(nth), batch.column("doc_id").type)
                yield pa.RecordBatch.from_arrays(
                    [*same, ids, _long(nth), _long(span_hashes(sums, starts, starts + window))], names
                )

    names = ["anchor", "context", "doc_id", "nth", "words"]
    key = opened.schema["doc_id"].dataType.simpleString()
    return opened.mapInArrow(work, f"anchor long, context long, doc_id {key}, nth long, words long")


def _kept(rows: DataFrame, digest_only: bool) -> DataFrame:
    """Take the words in a document's ``spans`` out of its text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, result = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (text.as_py() or "").encode().split()
                n_words.append(len(words))
                if spans.is_valid:
                    covered = np.zeros(len(words) + 1, np.int64)
                    for span in spans.as_py():
                        covered[span["first"]] += 1
                        covered[span["end"]] -= 1
                    words = [words[n] for n in np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                kept = b" ".join(words)
                result.append(hashlib.sha256(kept).hexdigest() if digest_only else kept.decode())
            columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(result, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", name])

    name = "kept_sha256" if digest_only else "text"
    key = rows.schema["doc_id"].dataType.simpleString()
    return rows.select("doc_id", "text", "spans").mapInArrow(work, f"doc_id {key}, n_words long, n_removed long, {name} string")


def repeated_spans(documents: DataFrame, window: int = 50, seed: int = 10) -> DataFrame:
    """(doc_id, text_key, spans): the maximal runs of windows in each document that earlier documents have too.

    Documents meet on their winnowed anchors.  An anchor's context is the text
    of all windows that chose it; a document whose context an earlier one shares
    repeats all of them.  Where contexts differ, the match ends somewhere near:
    one document of each context is extended window by window.  So the work
    follows the number of different contexts, never the number of pairs.
    """
    anchors = stored(_anchors(documents.where("text is not null and doc_id is not null"), window, seed), "anchors")
    where = F.struct("doc_id", "text_key", "first", "last")
    contexts = anchors.groupBy("anchor", "context").agg(F.min(where).alias("own"), F.max("doc_id").alias("latest"))
    contexts = contexts.select("anchor", "context", "own", (F.col("latest") > F.col("own.doc_id")).alias("again"))
    several = contexts.groupBy("anchor").agg((F.min("context") < F.max("context")).alias("several"), F.max("again").alias("again"))
    several = stored(several.where("several or again"), "repeated-anchors")
    contexts = stored(contexts.join(several.select("anchor", "several"), "anchor"), "contexts")

    opened = contexts.where("several").select("own.*", "anchor", "context").groupBy("doc_id", "text_key")
    opened = stored(opened.agg(F.collect_list(F.struct("anchor", "context", "first", "last")).alias("open")), "open-anchors")
    texts = documents.join(opened, ["doc_id", "text_key"])
    windows = stored(_windows(texts, window), "windows")
    earliest = windows.groupBy("anchor", "words").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
    earliest = stored(earliest.where("earliest < latest").select("anchor", "words", "earliest"), "repeated-windows")
    partly = windows.join(earliest, ["anchor", "words"]).where("doc_id > earliest").groupBy("anchor", "context").agg(F.collect_list("nth").alias("hits"))

    known = contexts.join(partly, ["anchor", "context"], "left").where("again or hits is not null")
    known = stored(known.select("anchor", "context", F.col("own.doc_id").alias("owner"), "hits"), "repeated-contexts")
    rows = anchors.join(known, ["anchor", "context"])
    whole = F.array(F.struct("first", (F.col("last") + window).alias("end")))
    parts = F.transform("hits", lambda nth: F.struct((F.col("first") + nth).alias("first"), (F.col("first") + nth + window).alias("end")))
    rows = rows.select("doc_id", "text_key", F.when(F.col("doc_id") > F.col("owner"), whole).otherwise(parts).alias("spans"))
    rows = rows.where("spans is not null").groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return stored(rows, "repeated-spans")


def remove_repeats(documents: DataFrame, window: int = 50, seed: int = 10, digest_only: bool = False) -> DataFrame:
    """Take every word out of ``documents`` (doc_id, text) that lies in a repeat of at least ``window`` words.

    A repeat also starts in a document with a smaller doc_id; matches are judged
    on the texts as given.  Returns doc_id, n_words, n_removed and text, the kept
    words joined by one space (``digest_only``: kept_sha256, its SHA-256).
    ASCII white space separates words and letter case counts.  A null text has
    no words.  Rows with a null doc_id are neither searched nor changed, and
    rows with the same doc_id don't repeat each other.  Other columns are ignored.
    """
    if not 0 < seed <= window:
        raise ValueError("seed must be between 1 and window")
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    spans = repeated_spans(keyed, window, seed)
    return _kept(keyed.join(spans, ["doc_id", "text_key"], "left"), digest_only)
