"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstar.llm.storage import stored

BLOCK = 512
SIDE = 1000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The normalised Hadamard transform of each row; its length is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.concatenate((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(n, width)
        step *= 2
    return rows / math.sqrt(width)


def rotated(rows: np.ndarray, table: int) -> np.ndarray:
    """Three rounds of random signs and a Hadamard transform, which act like a random rotation; each table has its own."""
    random = np.random.default_rng(table)
    for _ in range(3):
        rows = hadamard(rows * random.choice((-1.0, 1.0), rows.shape[1]))
    return rows


def nearest_axes(rows: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each row after the table's rotation, nearest first."""
    turned = rotated(rows, table)
    both = np.concatenate((turned, -turned), axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def directions(rows: np.ndarray) -> np.ndarray:
    """Each row at length 1, padded with zeros to a power of two."""
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    return np.pad(unit, ((0, 0), (0, (1 << (rows.shape[1] - 1).bit_length()) - rows.shape[1])))


def _bucketed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """(rep, vector, bucket) for each bucket of each vector."""

    def work(frames):
        for frame in frames:
            for at in range(0, len(frame), 4096):
                part = frame.iloc[at : at + 4096]
                rows = directions(np.stack(part["vector"].to_numpy()).astype(float))
                axes = np.concatenate([nearest_axes(rows, t, probes) + t * 2 * rows.shape[1] for t in range(tables)], axis=1)
                yield pd.DataFrame({"rep": part["rep"], "vector": part["vector"], "buckets": list(axes)})

    found = vectors.select("rep", "vector").mapInPandas(work, "rep long, vector array<float>, buckets array<long>")
    return found.select("rep", "vector", F.explode("buckets").alias("bucket"))


def _score(most: int):
    """Within one share of a bucket: each query's ``most`` best candidates.

    They come with their negated scores, so that the natural order puts the
    best first and, among equals, the smallest id.
    """

    def work(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame([], columns=["query", "found"], dtype=object)
        candidates, ids, rows = np.stack(right["vector"].to_numpy()).astype(float), right["rep"].to_numpy(), []
        longest = np.linalg.norm(candidates, axis=1).max()
        for at in range(0, len(left), BLOCK):
            part = left.iloc[at : at + BLOCK]
            asked = np.stack(part["vector"].to_numpy()).astype(float)
            for query, vector, row in zip(part["rep"], asked, asked @ candidates.T, strict=True):
                slack = 1e-12 * longest * np.linalg.norm(vector)  # the matrix product rounds equal scores differently
                best = np.flatnonzero(row >= np.partition(row, -most)[-most] - slack) if len(row) > most else np.arange(len(row))
                scores = (candidates[best] * vector).sum(axis=1)  # added up alike in every bucket
                first = np.lexsort((ids[best], -scores))[:most]
                rows.append((query, [{"less": -x, "rep": n} for x, n in zip(scores[first].tolist(), ids[best][first].tolist(), strict=True)]))
        return pd.DataFrame(rows, columns=["query", "found"])

    return work


def _compared(looking: DataFrame, candidates: DataFrame, most: int) -> DataFrame:
    """(query, found): each query's ``most`` best candidates in each (bucket, part) that it looks into."""
    return looking.groupBy("bucket", "part").cogroup(candidates.groupBy("bucket", "part")).applyInPandas(
        _score(most), "query long, found array<struct<less:double,rep:long>>"
    )


def _all_compared(looking: DataFrame, candidates: DataFrame, most: int) -> DataFrame:
    """Like ``_compared``, of every query with every candidate, in blocks of about ``SIDE`` by ``SIDE``."""
    across, down = (F.lit(math.ceil(max(1, side.count()) / SIDE)) for side in (looking, candidates))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    block = lambda n: F.pmod(F.xxhash64("rep"), n).cast("int")
    looking = looking.select("rep", "vector", block(across).alias("bucket"), every(down).alias("part"))
    candidates = candidates.select("rep", "vector", block(down).alias("part"), every(across).alias("bucket"))
    return _compared(looking, candidates, most)


def _best(found: DataFrame, most: int) -> DataFrame:
    """(query, found): the ``most`` best of each query's lists together."""
    found = found.groupBy("query").agg(F.array_distinct(F.flatten(F.collect_list("found"))).alias("found"))
    return found.select("query", F.slice(F.array_sort("found"), 1, most).alias("found"))


def nearest(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 20, tables: int = 4, probes: int = 40, share: int = 20_000, longest: int = 500
) -> DataFrame:
    """The ``neighbours`` rows of ``vectors`` (vec_id, embedding) with the largest inner products with each of ``queries`` (vec_id).

    Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id, and a query isn't its own
    neighbour.  Vectors that are null, zero, or hold null or non-finite numbers
    take no part, nor do rows without an id; all others must have one length.
    Repeated rows count once.  Other columns are ignored.

    A candidate lies in one bucket per table, that of the signed axis nearest to
    its rotated direction; a query looks into its ``probes`` nearest.  Long
    vectors can have large inner products at wide angles, which hashing misses,
    so every query is compared with the longest fiftieth of the vectors, or the
    ``longest`` longest if that is more.  A query whose buckets hold too few vectors
    is compared with all others too.  What is found is ranked by exact inner
    products.  Equal vectors are searched once, and buckets of more than
    ``share`` vectors are split, so no common vector or bucket meets in one task.
    """
    good = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where("vec_id is not null").where(good).select("vec_id", F.col("embedding").cast("array<float>").alias("vector"))
    rows = rows.withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0).cast("float")))  # no negative zeros
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    distinct = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("rep")).withColumn("norm", norm), "distinct-vectors")
    size, bound = distinct.count(), 0.0
    if size > longest:
        bound = distinct.agg(F.percentile_approx("norm", 1 - max(longest / size, 0.02), 10_000)).first()[0]

    members = stored(rows.join(distinct.select("vector", "rep"), "vector").select("vec_id", "rep").distinct(), "vector-members")
    turn = F.row_number().over(Window.partitionBy("rep").orderBy("vec_id"))
    firsts = members.select("rep", "vec_id", turn.alias("turn")).where(F.col("turn") <= neighbours + 1).groupBy("rep").agg(F.collect_list("vec_id").alias("ids"))
    asked = stored(members.join(queries.select("vec_id").distinct(), "vec_id", "left_semi"), "query-members")
    asking = stored(distinct.join(asked.select("rep").distinct(), "rep", "left_semi"), "query-vectors")

    candidates = stored(_bucketed(distinct.where(F.col("norm") <= bound), tables, 1), "candidate-buckets")
    sizes = candidates.groupBy("bucket").agg(F.ceil(F.count("*") / share).cast("int").alias("shares"))
    sizes = stored(sizes, "bucket-sizes")
    candidates = candidates.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("rep"), F.col("shares")).cast("int"))
    shares = sizes.select(F.col("bucket").alias("bucket"), F.col("shares").alias("parts"))
    looking = _bucketed(asking, tables, probes).join(shares, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    # a query has at most tables * probes * shares lists of neighbours + 1
    near = stored(_best(_compared(looking, candidates, neighbours + 1), neighbours + 1), "near-vectors")
    enough = near.where(F.size("found") > neighbours).select(F.col("query").alias("rep"))
    short = stored(asking.join(enough, "rep", "left_anti"), "short-queries")
    found = near.unionByName(_all_compared(asking, distinct.where(F.col("norm") > bound), neighbours + 1))
    if not short.isEmpty():
        found = found.unionByName(_all_compared(short, distinct.where(F.col("norm") <= bound), neighbours + 1))

    best = _best(found, neighbours + 1).select("query", F.explode("found").alias("x")).select("query", "x.*")
    best = best.join(firsts, "rep").select("query", F.transform("ids", lambda i: F.struct("less", i.alias("id"))).alias("found"))
    best = best.groupBy("query").agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, neighbours + 1).alias("found"))
    best = stored(best, "neighbours")
    best = asked.join(best, F.col("rep") == F.col("query"))
    own = F.slice(F.filter("found", lambda x: x["id"] != F.col("vec_id")), 1, neighbours)
    return best.select(F.col("vec_id").alias("query_id"), F.posexplode(own).alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.id").alias("vec_id"), (0 - F.col("x.less")).alias("score")
    )
