"""Fingerprints of documents that survive edits: digests of chunks that the content itself delimits.

A rolling gear hash of the last 32 bytes decides where a chunk ends, so an edit
changes only the chunks around it and text that moves keeps its chunks.  Chunks are
normalised: a stricter condition holds before the usual size and a looser one after
it, which keeps their sizes close together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Chunk sizes in bytes; a length less one must fit into the last byte of an entry.
LEAST, USUAL, MOST = 16, 64, 256
# Bits of the gear hash that must be zero where a chunk ends, before and after the usual size.
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF8000000)
GEAR_BYTES = 32
GEARS = np.array([xxhash.xxh32_intdigest(bytes([x]), 7) for x in range(256)], np.uint32)
SEGMENT = 1 << 20

RESULT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def boundaries(text: bytes) -> tuple[list[int], list[int]]:
    """The places where a chunk may end by the strict and by the loose condition.

    The gear hash adds up the gear of each byte, shifted by its distance; sums over
    1, 2, 4 ... 32 bytes give it for all places at once.
    """
    strict, loose = [], []
    for at in range(0, len(text), SEGMENT):
        begin = max(0, at - GEAR_BYTES)
        sums = GEARS[np.frombuffer(text, np.uint8, min(at + SEGMENT, len(text)) - begin, begin)]
        width = 1
        while width < GEAR_BYTES:
            sums[width:] += sums[:-width] << np.uint32(width)
            width *= 2
        sums = sums[at - begin :]
        hits = np.flatnonzero((sums & LOOSE) == 0)
        loose += (hits + at + 1).tolist()
        strict += (hits[(sums[hits] & STRICT) == 0] + at + 1).tolist()
    return strict, loose


def chunk_ends(text: bytes) -> Iterator[int]:
    """Where each chunk of ``text`` ends."""
    strict, loose = boundaries(text)
    start = 0
    while len(text) - start > LEAST:
        near = bisect_left(strict, start + LEAST)
        if near < len(strict) and strict[near] < start + USUAL:
            start = strict[near]
        else:
            far = bisect_left(loose, start + USUAL)
            start = min(loose[far] if far < len(loose) else len(text), start + MOST, len(text))
        yield start
    if start < len(text):
        yield len(text)


def chunk_set(text: bytes) -> np.ndarray:
    """The different chunks of ``text``, sorted: 56 bits of a chunk's hash, then 8 bits of its length less one."""
    found, start, digest = set(), 0, xxhash.xxh64_intdigest
    for end in chunk_ends(text):
        found.add(digest(text[start:end]) & ~0xFF | end - start - 1)
        start = end
    return np.array(sorted(found), np.uint64)


def containment(chunks: np.ndarray, others: np.ndarray) -> float:
    """The share of ``chunks``, weighted by length, that ``others`` has too; of no chunks, 1 if both have none."""
    if not len(chunks):
        return float(not len(others))
    lengths = (chunks & np.uint64(0xFF)).astype(np.int64) + 1
    return float(lengths[np.isin(chunks, others, assume_unique=True)].sum() / lengths.sum())


def written(chunks: np.ndarray) -> str:
    """A fingerprint as text: 16 hexadecimal digits for each chunk."""
    return chunks.astype(">u8").tobytes().hex()


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``following``, or all it has."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The result rows of documents that come in order, each before the one that follows it."""
    before = None
    names = [column.split()[0] for column in RESULT.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    for batch in batches:
        rows = []
        for bucket, borrowed, doc_id, text in zip(*(batch.column(x) for x in ("bucket", "borrowed", "doc_id", "text")), strict=True):
            text = text.as_py() or ""
            chunks = chunk_set(text.encode())
            if before and before[0] == bucket.as_py():
                _, earlier_id, earlier, own = before
                edited = edited_text(earlier, text).encode()
                changed = chunk_set(edited)
                likeness = (containment(own, changed), containment(own, chunks))
                rows.append((earlier_id, len(earlier), sha256(edited).hexdigest(), written(own), written(changed), *likeness))
            before = None if borrowed.as_py() else (bucket.as_py(), doc_id.as_py(), text, chunks)
        columns = zip(*rows, strict=True) if rows else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types, strict=True)], names)


def _buckets(doc_ids: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """The bucket of each id: 0 for the largest ids, and the last for the smallest and for null."""
    ids = doc_ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
    return len(bounds) - np.searchsorted(bounds, ids, side="right")


def in_order(documents: DataFrame) -> DataFrame:
    """(bucket, borrowed, doc_id, text): the documents by descending doc_id, dealt into ranges of ids.

    The document that follows a bucket's last one opens another bucket, so it comes
    once more at the end of this bucket, as ``borrowed``.  The first document of all
    follows the last.  Only one bound and one id per bucket go through the driver.
    """
    spark = documents.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = documents.select("doc_id")
    quantiles = ids.approxQuantile("doc_id", [n / buckets for n in range(1, buckets)], 0.1 / buckets)
    bounds = np.unique(np.array(quantiles, np.int64))

    def first_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("doc_id")
            yield pa.RecordBatch.from_arrays([pa.array(_buckets(column, bounds), pa.int64()), column], ["bucket", "doc_id"])

    largest = ids.mapInArrow(first_ids, "bucket long, doc_id long").groupBy("bucket").agg(F.max("doc_id"))
    firsts = sorted(map(tuple, largest.collect()))
    # The id that opens a bucket, and the bucket before it.
    lent = {doc_id: firsts[n - 1][0] for n, (_, doc_id) in enumerate(firsts)}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("doc_id")
            own = pa.array(_buckets(column, bounds), pa.int64())
            yield pa.RecordBatch.from_arrays([own, pa.array([False] * len(own)), column, batch.column("text")], ["bucket", "borrowed", "doc_id", "text"])
            again = [(n, lent[x]) for n, x in enumerate(column.to_pylist()) if x in lent]
            if again:
                rows = batch.take(pa.array([n for n, _ in again]))
                to = pa.array([bucket for _, bucket in again], pa.int64())
                yield pa.RecordBatch.from_arrays([to, pa.array([True] * len(to)), rows.column("doc_id"), rows.column("text")], ["bucket", "borrowed", "doc_id", "text"])

    dealt = documents.select("doc_id", "text").mapInArrow(deal, "bucket long, borrowed boolean, doc_id long, text string")
    return dealt.repartition("bucket").sortWithinPartitions("bucket", "borrowed", F.desc_nulls_last("doc_id"), F.asc_nulls_first("text"))


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """The fingerprint of each document (doc_id, text), and how well it finds an edited text again.

    The edited text has its last half replaced by the start of the document with the
    next smaller doc_id (after the smallest: the largest).  ``near_edited`` is the
    share of the document's chunks, by length, that the edited text still has, and
    ``near_next`` the share that the next document has.

    A null text counts as empty; an empty text has an empty fingerprint, which is
    wholly like another empty one and unlike all else.  Documents without an id come
    last, and those that share an id follow one another in the order of their texts.
    A lone document follows itself.  Repeated rows stay, an empty table gives no
    rows, other columns are ignored.
    """
    return in_order(documents).mapInArrow(_compare, RESULT)
