"""Near-duplicate documents by SimHash, with pigeonring candidate filtering."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.components import connected_components
from roadstar.llm.storage import stored

BITS = 64
HASH_SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text: bit by bit, 1 if set in over half of its shingles' hashes.

    Words are separated by ASCII white space and A-Z are lower-cased.  A text of
    fewer words than a shingle is one shingle; one without words (or null) gets 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):  # a very long text needs no more memory than this
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, simhash) of each row of ``documents`` (doc_id, text), the hash as a signed long."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(hashes.view(np.int64))], ["doc_id", "simhash"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(work, f"doc_id {key}, simhash long")


def _segments(count: int) -> list[int]:
    """The bits of each of ``count`` consecutive segments of a fingerprint, as equal in length as can be."""
    edges = [BITS * n // count for n in range(count + 1)]
    return [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:], strict=False)]


def _chain(segments: list[int], start: int, length: int) -> int:
    """The bits of ``length`` consecutive segments on the ring, from segment ``start`` on."""
    return sum(segments[(start + n) % len(segments)] for n in range(length))


def _longest(allowed: int, most_bits: int, segments: int) -> int:
    """The length of the longest chain that may have no more than ``allowed`` differing bits."""
    return min(segments, ((allowed + 1) * segments - 1) // most_bits)


def chain_keys(most_bits: int, segments: int) -> list[tuple[int, int]]:
    """(start, bits): what two fingerprints within ``most_bits`` have in common, for one of these at least.

    Cut the bits into a ring of m segments.  If at most k bits differ in all,
    then from some segment on each chain of l segments has at most l * k / m
    differing bits.  So the t-th differing bit after that start lies in no
    chain whose budget is below t.  Each key leaves out one permitted choice of
    segments for these bits; the others are equal.
    """
    parts, keys = _segments(segments), set()
    for start in range(segments):
        for differing in combinations(range(segments - 1), max(0, most_bits - 1)):
            if all(place >= _longest(nth, most_bits, segments) for nth, place in enumerate(differing)):
                free = {(start + place) % segments for place in (*differing, segments - 1)} if most_bits else set()
                keys.add((start if most_bits else 0, sum(part for n, part in enumerate(parts) if n not in free)))
    return sorted(keys)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def ring_candidates(hashes: DataFrame, most_bits: int, segments: int = 7) -> DataFrame:
    """(a, b): the pairs a < b of the distinct ``hashes`` (simhash) with a chain that keeps within all of its budgets.

    They meet on ``chain_keys``, so that few bits are free in each group,
    however many copies a document has.  The bits that differ along the key's
    chain are then added up and held against the budget of each length.
    """
    if not 0 <= most_bits < segments <= BITS:
        raise ValueError("there must be more segments than most_bits, and no more than 64")
    shared = [
        F.struct(F.xxhash64(F.lit(n), F.col("simhash").bitwiseAND(F.lit(_signed(bits)))).alias("part"), F.lit(start).alias("start"))
        for n, (start, bits) in enumerate(chain_keys(most_bits, segments))
    ]
    keyed = hashes.select("simhash", F.explode(F.array(*shared)).alias("key")).select("simhash", "key.*")
    pairs = keyed.withColumnRenamed("simhash", "a").join(keyed.withColumnRenamed("simhash", "b"), ["part", "start"]).where("a < b")
    differing, parts = F.col("a").bitwiseXOR(F.col("b")), _segments(segments)
    for allowed in range(most_bits):
        length = _longest(allowed, most_bits, segments)
        chains = F.array(*(F.lit(_signed(_chain(parts, start, length))) for start in range(segments)))
        pairs = pairs.where(F.bit_count(differing.bitwiseAND(F.get(chains, F.col("start")))) <= allowed)
    return pairs.select("a", "b")


def linked_hashes(hashes: DataFrame, most_bits: int) -> DataFrame:
    """(a, b): the pairs a < b of the distinct ``hashes`` (simhash) that differ in at most ``most_bits`` bits.

    A pair may come several times.
    """
    return ring_candidates(hashes, most_bits).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)


def near_duplicates(documents: DataFrame, shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint and component_id of each row of ``documents`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``most_bits``
    bits; ``component_id`` is the smallest doc_id reachable over links, itself
    included.  All work on links is done per distinct fingerprint, so exact
    copies cost one row each.  Null and empty texts have fingerprint zero and
    are linked like any other.  A null doc_id never names a component (unless
    it has no other).  Other columns are ignored.
    """
    rows = stored(fingerprints(documents, shingle_words), "simhashes")
    hashes = stored(rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id")), "distinct-simhashes")
    groups = connected_components(linked_hashes(hashes.select("simhash"), most_bits))
    group = F.coalesce("component", "simhash")
    grouped = hashes.join(groups, hashes["simhash"] == groups["node"], "left").select("simhash", "first_id", group.alias("component"))
    grouped = stored(grouped, "grouped-simhashes")
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = stored(grouped.join(least, "component").select("simhash", "component_id"), "simhash-components")
    hex_digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return rows.join(names, "simhash").select("doc_id", hex_digits.alias("fingerprint"), "component_id")
