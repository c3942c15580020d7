"""How far the vocabularies of the sources of a language lie apart.

A smoothed share depends only on how often a source uses a term.  So each block of
terms becomes a 0/1 matrix with a column for every (source, count) that occurs in
it; this matrix's transpose times itself tells how many terms have count a in one
source and count b in another.  Each such cell is priced once, however many terms
fall into it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.llm.storage import stored

LEAST_DOCUMENTS = 30
SMOOTHING = 5
TERM_RANKS = 50
# Counts that a task keeps before it hands them on.
MOST_COUNTS = 400_000
# Terms per block, and columns that one dense product may have.
BLOCK_TERMS = 4_096
MOST_COLUMNS = 1_024

# Letters A-Z in lower case, bytes of other ASCII characters as spaces, and all else as it is.
TO_TERMS = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x > 127 else 32 for x in range(256))

COUNTS = "lang string, source string, term string, n long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term per language and source, and the documents that hold it.

    A null term stands for the source itself.  Counts are kept across documents and
    handed on when they grow too many; later steps add them up.
    """

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in counts.items():
            terms = pa.array(list(docs), pa.binary()).cast(pa.string())
            names = [pa.array([name] * len(terms), pa.string()) for name in (lang, source)]
            figures = [pa.array([n[x] for x in docs], pa.int64()), pa.array(list(docs.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays([*names, terms, *figures], ["lang", "source", "term", "n", "docs"])

    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts, strict=True):
            n, docs = counts.setdefault((lang, source), (Counter(), Counter({None: 0})))
            before, found = len(docs), Counter(text.as_py().translate(TO_TERMS).split())
            n.update(found)
            docs.update(found.keys())
            held += len(docs) - before
            if held > MOST_COUNTS:
                yield from hand_on()
                counts, held = {}, 0
    yield from hand_on()


def shares(counts: list[int], total: int, kept: int) -> np.ndarray:
    """The smoothed share of a term with each of ``counts`` occurrences, in units of a billionth; Python's integers keep it exact."""
    return np.array([1 + 10**9 * (n + SMOOTHING) // (total + SMOOTHING * kept) for n in counts], np.int64)


def share_column(count: str, total: str, kept: str) -> Column:
    """``shares`` of a count column; a decimal product, since it can pass 64 bits."""
    return F.expr(f"1 + cast({count} + {SMOOTHING} as decimal(20, 0)) * 1000000000 div ({total} + {SMOOTHING} * {kept})")


def level_blocks(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Cut the terms (rows) of ``counts`` into runs that have at most ``MOST_COLUMNS`` different (source, count) pairs."""
    levels = sum(len(np.unique(column)) for column in counts.T)
    if levels <= MOST_COLUMNS or len(counts) <= 16:
        yield counts
    else:
        yield from level_blocks(counts[: len(counts) // 2])
        yield from level_blocks(counts[len(counts) // 2 :])


def distances(counts: np.ndarray, totals: list[int], kept: int) -> np.ndarray:
    """The summed differences between the shares of every two sources over the terms of one block.

    ``counts`` has a row per term and a column per source.  The product is made in
    panels of whole sources, so no dense matrix grows with their number.  Its cells
    are at most the number of terms, so double precision holds them exactly.
    """
    sources = counts.shape[1]
    found = np.zeros((sources, sources), np.int64)
    for block in level_blocks(counts) if len(counts) else ():
        panels, columns, prices, starts = [], [], [], []
        for source in range(sources):
            levels, where = np.unique(block[:, source], return_inverse=True)
            starts.append(sum(map(len, prices)))
            prices.append(shares(levels.tolist(), totals[source], kept))
            columns.append(where + starts[-1])
            if sum(map(len, prices)) >= MOST_COLUMNS or source == sources - 1:
                marks = np.zeros((len(block), sum(map(len, prices))))
                for column in columns:
                    marks[np.arange(len(block)), column] = 1
                panels.append((source + 1 - len(columns), source + 1, marks, np.concatenate(prices), np.array(starts)))
                columns, prices, starts = [], [], []
        for a, a_end, a_marks, a_prices, a_starts in panels:
            for b, b_end, b_marks, b_prices, b_starts in panels:
                if a > b:
                    continue
                joint = (a_marks.T @ b_marks).astype(np.int64)
                priced = joint * np.abs(a_prices[:, None] - b_prices[None, :])
                sums = np.add.reduceat(np.add.reduceat(priced, a_starts, axis=0), b_starts, axis=1)
                found[a:a_end, b:b_end] += sums
                if a < b:
                    found[b:b_end, a:a_end] += sums.T
    return found


def _block_distances(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """(lang, source, item, value): ``distances`` over the terms of one block, for each source and each other one."""
    names, lists = sources["source"].combine_chunks(), terms["counts"].combine_chunks()
    counts = np.zeros((terms.num_rows, len(names)), np.int64)
    if terms.num_rows:
        cells = lists.flatten()
        where = pc.index_in(cells.field("source"), value_set=names).to_numpy(zero_copy_only=False)
        counts[pc.list_parent_indices(lists).to_numpy(zero_copy_only=False), where] = cells.field("n").to_numpy(zero_copy_only=False)
        # Terms of like frequency share counts, which makes for few columns.
        counts = counts[np.argsort(counts.sum(axis=1), kind="stable")]
    found = distances(counts, sources["total"].to_pylist(), sources["kept"][0].as_py())
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": sources["lang"].take(one), "source": names.take(one), "item": names.take(other), "value": found[one, other]})


def kept_terms(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The terms of each language that enough of its documents hold, and all its sources.

    (lang, term, total, counts): ``counts`` lists the sources that use the term, each
    with its occurrences.  (lang, source): every pair that occurs.
    """
    rows = documents.select(*(F.coalesce(x, F.lit("")).alias(x) for x in ("lang", "source")), "text")
    counted = stored(rows.mapInArrow(_count_terms, COUNTS), "term-counts")
    per_source = counted.where("term is not null").repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = per_source.groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = stored(terms.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), "kept-terms")
    return kept, counted.where("term is null").select("lang", "source").distinct()


def compare_sources(documents: DataFrame) -> DataFrame:
    """How much the vocabulary of each source differs from the others of its language, and by which terms.

    ``documents`` has text, lang and source.  Terms are runs of letters A-Z, without
    regard to their case, and characters beyond ASCII; each language keeps those in
    at least 30 of its documents.  A source's share of a term is smoothed by 5
    occurrences of every kept term and counted in billionths.  Each row has lang,
    source, part, item, value and rank, the largest value first:

    * part ``pair``: the summed difference of all shares from those of ``item``,
      another source of the language;
    * part ``term``: by how much the source's share of ``item`` passes that of the
      whole language, for the 50 terms with the largest excess.

    Null texts, languages and sources count as empty strings.  A source without kept
    terms still takes part, and a language without any has distances of 0.  Repeated
    rows count each time, an empty table gives no rows, other columns are ignored.
    The table of pairs grows with the square of a language's sources.
    """
    kept, sources = kept_terms(documents)
    cells = kept.select("lang", "term", "total", F.inline("counts"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("lang_total"))
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sizes = [F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("kept", "lang_total", "total")]
    sources = stored(sources.join(langs, "lang", "left").join(totals, ["lang", "source"], "left").select("lang", "source", *sizes), "term-sources")

    blocks = F.greatest(F.ceil(F.col("kept") / BLOCK_TERMS), F.lit(1)).cast("int")
    blocked = kept.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), blocks).cast("int")).select("lang", "block", "counts")
    repeated = sources.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    pairs = blocked.groupBy("lang", "block").cogroup(repeated.groupBy("lang", "block"))
    pairs = pairs.applyInArrow(_block_distances, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    own, whole = share_column("n", "total", "kept"), share_column("lang_n", "lang_total", "kept")
    terms = cells.withColumnRenamed("total", "lang_n").join(sources, ["lang", "source"])
    terms = terms.select("lang", "source", F.col("term").alias("item"), (own - whole).alias("value")).where("value > 0")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs, terms = (df.withColumn("rank", F.row_number().over(ranked)) for df in (pairs, terms))
    parts = (("pair", pairs), ("term", terms.where(F.col("rank") <= TERM_RANKS)))
    pairs, terms = (df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in parts)
    return pairs.unionByName(terms)
