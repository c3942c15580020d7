"""What each text filter removes, alone and in every order, from one pass over the documents.

Five filters have 32 subsets.  Each document becomes a 32-bit word with bit S set
if it survives all filters of subset S.  Adding the words up by bit position tells
how many documents survive each subset, and every figure of every filter order is
a difference of such counts; no order is ever run.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.storage import stored
from roadstar.llm.wordhash import SEGMENT, SPACES

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
EVERY = SUBSETS - 1
SHORT, FEW_DISTINCT, CAPITALS, SYMBOLS, COPY = (1 << n for n in range(len(FILTERS)))

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOL = re.compile(rb"[#$%&*|]")
A_TO_Z = bytes(range(ord("A"), ord("Z") + 1))

LABELS = ("any", "good", "toxic")
REPORT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def count_words(text: bytes) -> tuple[int, int]:
    """How many words ``text`` has, and how many different ones; worked through in pieces that end between words."""
    total, seen, at = 0, set(), 0
    while at < len(text):
        end = min(at + SEGMENT, len(text))
        while end < len(text) and not SPACES[text[end]]:
            end += 1
        words = text[at:end].split()
        total += len(words)
        seen.update(words)
        at = end
    return total, len(seen)


def failed_by_text(text: bytes, length: int) -> int:
    """The filters that a text of ``length`` code points fails by itself, as a sum of their bits."""
    words, distinct = count_words(text)
    failed = SHORT if words < LEAST_WORDS else 0
    if 100 * distinct < LEAST_DISTINCT_PERCENT * words:
        failed |= FEW_DISTINCT
    if 100 * (len(text) - len(text.translate(None, A_TO_Z))) > MOST_CAPITALS_PERCENT * length:
        failed |= CAPITALS
    return failed | (SYMBOLS if SYMBOL.search(text) else 0)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pc.fill_null(batch.column("text"), "")
        data = [x.as_py() for x in text.cast(pa.binary())]
        failed = [failed_by_text(x, n) for x, n in zip(data, pc.utf8_length(text).to_pylist(), strict=True)]
        digests = pa.array([sha256(x).digest() for x in data], pa.binary())
        columns = [batch.column("doc_id"), batch.column("part"), digests, pa.array(failed, pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "digest", "failed"])


# Bit S of SURVIVES[f]: a document that fails exactly the filters f survives subset S.
SURVIVES = np.array([sum(1 << s for s in range(SUBSETS) if not s & f) for f in range(SUBSETS)], np.uint32)


def positional_popcount(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set.

    A carry-save adder turns three words into one of sums and one of carries, for
    all bit positions at once; only what is left of each weight is counted bit by bit.
    """
    totals, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate((a ^ b ^ c, words[3 * third :]))
        bits = np.unpackbits(words.astype("<u4").view(np.uint8), bitorder="little").reshape(-1, 32)
        totals += weight * bits.sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return totals


def _count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("part").dictionary_encode()
        words = SURVIVES[batch.column("failed").to_numpy()]
        of_part = parts.indices.to_numpy()
        labelled = [np.ones(len(words), bool), *(batch.column(x).to_numpy(zero_copy_only=False) for x in LABELS[1:])]
        order = np.argsort(of_part, kind="stable")
        ends = np.searchsorted(of_part[order], np.arange(len(parts.dictionary) + 1))
        rows = [order[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
        counts = [np.concatenate([positional_popcount(words[x[label[x]]]) for label in labelled]) for x in rows]
        yield pa.RecordBatch.from_arrays([parts.dictionary, pa.array(counts, pa.list_(pa.int64()))], ["part", "survivors"])


def order_figures(survivors: np.ndarray) -> Iterator[tuple]:
    """The report rows of one part, from the survivors of every subset (a row each of all, good and toxic documents)."""
    everyone, good, toxic = survivors.tolist()
    bits = {name: 1 << n for n, name in enumerate(FILTERS)}
    rows, shapley = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            after = before | bits[name]
            removed = everyone[before] - everyone[after]
            failing = everyone[0] - everyone[bits[name]]
            alone = everyone[EVERY & ~bits[name]] - everyone[EVERY]
            shapley[name] += removed
            losses = (good[before] - good[after], toxic[before] - toxic[after])
            rows.append((name, "".join(order), step, everyone[after], removed, failing - removed, alone, *losses))
            before = after
    return ((*row, shapley[name]) for name, *row in rows)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in REPORT.split(", ")]
    for batch in batches:
        for part, survivors in zip(batch.column("part").to_pylist(), batch.column("survivors").to_pylist(), strict=True):
            rows = [(part, *row) for row in order_figures(np.array(survivors).reshape(len(LABELS), SUBSETS))]
            table = pa.table(dict(zip(names, zip(*rows, strict=True), strict=True)))
            yield from table.set_column(2, "step", table["step"].cast(pa.int32())).combine_chunks().to_batches()


def subset_survivors(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, survivors): how many documents of each ``part`` survive each subset of the filters.

    ``survivors`` holds 32 counts of all documents, 32 of good and 32 of toxic ones.
    """
    rows = documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    judged = stored(rows.mapInArrow(_judge, "doc_id long, part string, digest binary, failed int"), "failed-filters")
    marks = labels.groupBy(F.col("doc_id").alias("marked")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic")
    )
    copied = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1")
    marked = judged.join(marks, judged["doc_id"] == marks["marked"], "left").join(copied, "digest", "left")
    failed = F.col("failed") + F.when(F.col("doc_id") > F.col("first_id"), COPY).otherwise(0)
    words = marked.select("part", failed.alias("failed"), *(F.coalesce(x, F.lit(False)).alias(x) for x in LABELS[1:]))
    counted = words.mapInArrow(_count_survivors, "part string, survivors array<long>")
    sums = F.array(*(F.sum(F.col("survivors")[n]) for n in range(len(LABELS) * SUBSETS)))
    return counted.groupBy("part").agg(sums.alias("survivors"))


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """What every order of the five filters keeps and removes, step by step and per language.

    ``documents`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic.  A
    text fails A with under 200 words; B if under half of its words are different; C
    if over 3 % of its characters are capitals A-Z; D if it holds one of ``#$%&*|``;
    E if a document with a smaller id has the same text.  One row per part, order
    and step, of 120 orders:

    * kept, removed: documents left after this step, and removed by it;
    * redundant: documents that fail this filter but went earlier;
    * unique_fails: documents that fail no other filter;
    * good_lost, toxic_lost: removed documents labelled quality 1, and toxic 1;
    * shapley: what this filter removes, summed over all orders.

    A null text counts as empty and a null language as the part ''.  A document
    without an id is never a later copy, nor are rows that share both id and text.
    Repeated rows count each time; of several labels for one id, any that says 1
    counts.  An empty table gives no rows.  Other columns are ignored.
    """
    return subset_survivors(documents, labels).mapInArrow(_report, REPORT)
