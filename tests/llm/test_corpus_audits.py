"""Filter audit, source divergence and content-defined fingerprints against plain restatements of their rules."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstar.llm import filter_audit, fingerprints, similar_lines, source_divergence

DOCUMENT = "doc_id long, text string, lang string, source string"
LABEL = "doc_id long, quality int, toxic int"


def words(random_: random.Random, n: int, vocabulary: int) -> str:
    return " ".join(f"{random_.choice('abcdXé')}{'qwrt'[x % 4]}{'ioue'[x // 4 % 4] * (x // 16 + 1)}" for x in (random_.randrange(vocabulary) for _ in range(n)))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents of two languages and one without: copies, capitals, symbols, and null, empty, blank and very long texts."""
    r = random.Random(3)
    rows = []
    for n in range(90):
        text = words(r, r.choice((5, 150, 260, 400)), r.choice((20, 900)))
        text += r.choice(("", "", " A&B $5", " LOUD WORDS " * 9))
        rows.append((1000 - n * 7, text, r.choice(("en", "en", "fr")), r.choice(("a", "a", "b", None, "ü"))))
    rows += [(2000 + n, rows[n % 4][1], "en", "c") for n in range(12)]
    rows += [(1, None, "en", "a"), (2, "", None, None), (3, " \n\t", "fr", "z"), (4, "", "xx", "only"), (5, "x", "xx", "other")]
    rows += [(None, "text without an id", "en", "a"), (None, None, "en", "a"), (6, words(r, 60_000, 900), "fr", "b")]
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    clash = ["part", "digest", "failed", "copies", "bucket", "term", "total", "kept", "n", "value", "rank"]
    return spark.createDataFrame(texts, DOCUMENT).select("*", *(F.lit("x").alias(x) for x in clash)).repartition(5)


def fails(doc_id, text, texts) -> set[str]:
    text = text or ""
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(found) < 200,
        "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and any(x[0] is not None and x[0] < doc_id and (x[1] or "") == text for x in texts),
    }
    return {name for name, failed in rules.items() if failed}


def test_filter_orders_match_running_each_order(spark, documents, texts):
    r = random.Random(8)
    labels = [(x[0], r.choice((0, 1, None)), r.choice((0, 1))) for x in texts if r.random() < 0.6] + [(texts[0][0], 1, 1), (77_777, 1, 1), (None, 1, 1)]
    good, toxic = ({x[0] for x in labels if x[n] == 1} - {None} for n in (1, 2))
    failed = [(lang or "", doc_id, fails(doc_id, text, texts)) for doc_id, text, lang, _ in texts]
    expected, shapley = {}, Counter()
    for part in {x[0] for x in failed}:
        for order in permutations("ABCDE"):
            left = [(doc_id, names) for where, doc_id, names in failed if where == part]
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                everything = [names for where, _, names in failed if where == part and name in names]
                shapley[part, name] += len(gone)
                losses = (sum(x[0] in good for x in gone), sum(x[0] in toxic for x in gone))
                expected[part, "".join(order), step] = (len(left), len(gone), len(everything) - len(gone), sum(len(x) == 1 for x in everything), *losses)
    expected = {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}
    rows = filter_audit.audit_filters(documents, spark.createDataFrame(labels, LABEL)).collect()
    assert {tuple(x)[:3]: tuple(x)[3:] for x in rows} == expected
    assert len(rows) == len(expected) == 600 * 4


@pytest.mark.parametrize("size", [0, 1, 2, 3, 64, 1001])
def test_carry_save_counts_match_plain_counts(size):
    numbers = np.random.default_rng(size).integers(0, 1 << 32, size, dtype=np.uint32)
    assert filter_audit.positional_popcount(numbers).tolist() == [int((numbers >> np.uint32(n) & np.uint32(1)).sum()) for n in range(32)]


def divergence(texts) -> set[tuple]:
    """The report in plain Python: shares of every kept term in every source."""
    used, holding, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in texts:
        lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        used[lang or "", source or ""].update(found)
        holding[lang or ""].update(set(found))
        groups[lang or ""].add(source or "")
    rows = set()
    for lang, sources in groups.items():
        kept = [x for x, n in holding[lang].items() if n >= 30]
        counts = {x: used[lang, x] for x in sources}
        whole = sum(counts.values(), Counter())

        def shares(n):
            return {x: 1 + 10**9 * (n[x] + 5) // (sum(n[y] for y in kept) + 5 * len(kept)) for x in kept}

        q = shares(whole)
        for source in sources:
            p = shares(counts[source])
            pairs = [(sum(abs(p[x] - other[x]) for x in kept), item) for item in sources - {source} for other in (shares(counts[item]),)]
            terms = [(p[x] - q[x], x) for x in kept if counts[source][x] and p[x] > q[x]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 50)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                rows |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return rows


def test_divergence_matches_plain_shares(documents, texts):
    rows = [tuple(x) for x in source_divergence.compare_sources(documents).collect()]
    expected = divergence(texts)
    assert len(rows) == len(expected) and set(rows) == expected
    assert {"pair", "term"} == {x[2] for x in rows} and ("xx", "only", "pair", "other", 0, 1) in expected


def test_divergence_is_the_same_for_small_blocks_and_early_hand_overs(spark, monkeypatch):
    """Blocks, panels and kept counts may have any size: here all are tiny, in one process."""
    r = np.random.default_rng(4)
    counts = r.integers(0, 40, (300, 7)) * r.integers(0, 2, (300, 7))
    totals = counts.sum(axis=0).tolist()
    prices = np.array([source_divergence.shares(counts[:, n].tolist(), totals[n], 300) for n in range(7)])
    expected = np.abs(prices[:, None] - prices[None]).sum(axis=2)
    for most in (8, 60, 1024):
        monkeypatch.setattr(source_divergence, "MOST_COLUMNS", most)
        assert (source_divergence.distances(counts, totals, 300) == expected).all()


def test_edited_texts_and_their_order(documents, texts):
    by_id = sorted((x for x in texts if x[0] is not None), key=lambda x: -x[0]) + sorted((x for x in texts if x[0] is None), key=lambda x: x[1] or "")
    expected = Counter()
    for (doc_id, text, *_), (_, following, *_) in zip(by_id, by_id[1:] + by_id[:1]):
        text = text or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + (following or "")[:half]
        expected[doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    rows = fingerprints.compare_with_edits(documents).collect()
    assert Counter(tuple(x)[:3] for x in rows) == expected
    assert len({x["fingerprint"] for x in rows}) == len({x[1] or "" for x in texts})
    for row in rows:
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
        if row["n_chars"] > 2000:
            assert 0.4 < row["near_edited"] < 0.65
    lone = fingerprints.compare_with_edits(documents.where("doc_id = 6")).collect()
    assert [x["near_next"] for x in lone] == [1.0]


def test_chunks_survive_shifts_and_segments(monkeypatch):
    text, unrelated = (" ".join(r.randbytes(3).hex() for _ in range(20_000)).encode() for r in (random.Random(1), random.Random(2)))
    chunks = fingerprints.chunk_set(text)
    assert b"".join(text[a:b] for ends in [[0, *fingerprints.chunk_ends(text)]] for a, b in zip(ends, ends[1:])) == text
    shifted = fingerprints.chunk_set(b"some words before it " + text[:40_000] + b" inserted " + text[40_000:])
    assert fingerprints.containment(chunks, shifted) > 0.97
    assert fingerprints.containment(chunks, fingerprints.chunk_set(unrelated)) < 0.01
    monkeypatch.setattr(fingerprints, "SEGMENT", 1000)
    assert (fingerprints.chunk_set(text) == chunks).all()
    assert {len(x) for x in map(fingerprints.chunk_set, (b"", b"a", b"a" * 16))} == {0, 1}


def test_similar_line_behind_many_near_misses(spark):
    """A line whose first candidates all fall just short of the similarity still finds the one that reaches it."""
    r = random.Random(6)
    words_of = [[f"u{topic}x{n}" for n in range(40)] for topic in range(6)]
    lines = []
    for own in words_of:
        # Each near miss lacks other words of the topic, so near misses are further from each other than from the last line.
        misses = [sorted(set(own) - set(r.sample(own, 5))) + [f"m{r.random()}" for _ in range(5)] for _ in range(40)]
        lines += misses + [own[:37] + ["other"], own]
    rows = [(n, " ".join(r.sample(line, len(line)))) for n, line in enumerate(lines)]
    found = {x["doc_id"]: x["n_removed"] for x in similar_lines.remove_similar_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    sets = [set(text.split()) for _, text in rows]
    expected = {n: int(any(5 * len(a & b) >= 4 * len(a | b) for b in sets[:n])) for n, a in enumerate(sets)}
    assert found == expected and 6 <= sum(expected.values()) < len(rows) / 2


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], DOCUMENT)
    assert filter_audit.audit_filters(empty, spark.createDataFrame([], LABEL)).count() == 0
    assert source_divergence.compare_sources(empty).count() == 0
    assert fingerprints.compare_with_edits(empty).count() == 0
