"""Benchmark passages in training documents, found with a positional inverted index."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.llm.storage import stored

#: What separates words: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def split_words(text: Column) -> Column:
    """The words of a text in order; an empty string stands before a leading and after a trailing separator."""
    return F.split(text, SEPARATORS)


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def term_of(word: Column) -> Column:
    """The index's key of a word.  Words that are equal but for the case of A-Z share it; matches are verified later."""
    return F.xxhash64(F.lower(word))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item, words, item_ids): each distinct word sequence of ``benchmark`` (item_id, text) with those who have it."""
    words = F.filter(split_words(ascii_lower(F.col("text"))), lambda word: word != "")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    items = items.groupBy("words").agg(F.collect_set(F.col("item_id").cast("string")).alias("item_ids"))
    return stored(items.select(F.xxhash64("words").alias("item"), "words", "item_ids"), "benchmark-items")


def occurrences(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, doc_id, position) of every occurrence of ``terms`` (term) in ``documents`` (doc_id, text)."""
    tokens = documents.select("doc_id", F.posexplode(split_words(F.col("text"))).alias("position", "word"))
    return tokens.select(term_of(F.col("word")).alias("term"), "doc_id", "position").join(terms, "term", "left_semi")


def least_near(size: Column) -> Column:
    """How many of a window's ``size`` words a proximity match needs: four fifths."""
    return F.ceil(size * 4 / 5).cast("int")


def rarest_terms(items: DataFrame, frequencies: DataFrame, window: int) -> DataFrame:
    """(item, first, second, term, place, role): the two rarest terms of each window of ``window`` item words.

    ``first`` and ``second`` are their places in the item, one row for each of
    the two; role is 1 and 2, or 3 for the only term of a window.  Terms that no
    document has are passed over, and so are windows with too many of them for
    even a proximity match.
    """
    size = F.least(F.size("words"), F.lit(window))
    starts = items.select("item", "words", size.alias("size"), F.explode(F.sequence(F.lit(0), F.size("words") - size)).alias("start"))
    places = starts.select("item", "start", "size", F.posexplode(F.slice("words", F.col("start") + 1, F.col("size"))).alias("place", "word"))
    places = places.select("item", "start", "size", (F.col("start") + F.col("place")).alias("place"), term_of(F.col("word")).alias("term"))
    ranked = F.array_sort(F.collect_list(F.struct("n", "place", "term")))
    windows = places.join(frequencies, "term").groupBy("item", "start", "size").agg(ranked.alias("terms"))
    first, second = F.col("terms")[0], F.get("terms", F.lit(1))
    windows = windows.where(F.size("terms") >= least_near(F.col("size")))
    pairs = windows.select("item", first.alias("a"), F.coalesce(second, first).alias("b")).distinct()
    both = F.array(
        F.struct(F.col("a.term").alias("term"), F.col("a.place").alias("place"), F.when(F.expr("a.place = b.place"), 3).otherwise(1).alias("role")),
        F.struct(F.col("b.term").alias("term"), F.col("b.place").alias("place"), F.when(F.expr("a.place = b.place"), 3).otherwise(2).alias("role")),
    )
    rows = pairs.select("item", F.col("a.place").alias("first"), F.col("b.place").alias("second"), F.explode(both).alias("x"))
    return rows.select("item", "first", "second", "x.*").distinct()


def candidate_alignments(postings: DataFrame, rarest: DataFrame, slop: int) -> DataFrame:
    """(doc_id, item, starts): where an item would begin in a document if the two rarest terms of a window are in place.

    Each posting less its term's place in the item gives the item's start; the
    lists of the two terms are intersected on it, the second term being up to
    ``slop`` words off.  The starts of a stretch of text are the bits of one
    number for each term, so a term that fills a document takes few rows.
    """
    width = 64 - 2 * slop
    at = F.col("position") - F.col("place")
    block = lambda start: F.floor(start / width).cast("int")
    reach = F.when(F.col("role") == 2, F.array_distinct(F.array(block(at - slop), block(at + slop)))).otherwise(F.array(block(at)))
    lists = postings.join(rarest, "term").select("doc_id", "item", "first", "second", "role", at.alias("at"), F.explode(reach).alias("block"))
    bit = F.expr(f"shiftleft(1L, at - block * {width} + {slop})")
    starts = lambda role: F.coalesce(F.bit_or(F.when(F.col("role").bitwiseAND(role) > 0, bit)), F.lit(0).cast("long"))
    met = lists.groupBy("doc_id", "item", "first", "second", "block").agg(starts(1).alias("one"), starts(2).alias("two"))
    near = F.col("two")
    for n in range(1, slop + 1):
        near = near.bitwiseOR(F.shiftleft("two", n)).bitwiseOR(F.shiftrightunsigned("two", n))
    met = met.select("doc_id", "item", "block", F.col("one").bitwiseAND(near).alias("met")).where("met != 0")
    met = met.groupBy("doc_id", "item", "block").agg(F.bit_or("met").alias("met"))
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda n: F.getbit("met", n) == 1)
    found = met.select("doc_id", "item", F.transform(bits, lambda n: F.col("block") * width + n - slop).alias("starts"))
    return found.groupBy("doc_id", "item").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` or its loops refer to it."""
    return F.transform(F.array(value), use)[0]


def _verified(words: Column, window: int, slop: int) -> Column:
    """(places, near, item_ids) of each of the row's matches.

    ``places`` are the positions of ``words`` in windows that occur in full;
    without any, ``near`` says if most words of some window are near their place.
    """

    def aligned(match: Column) -> Column:
        return F.transform(match["starts"], lambda at: F.struct(at.alias("at"), match["words"].alias("words"), match["item_ids"].alias("item_ids")))

    def marks(match: Column, present: Callable[[Column, Column], Column]) -> Column:
        """A 1 for each word of the item that is ``present`` in the document at its place, and a 0 for any other."""
        return F.array_join(F.transform(match["words"], lambda word, n: F.when(present(word, match["at"] + n), "1").otherwise("0")), "")

    def nearby(word: Column, place: Column) -> Column:
        first = F.greatest(place - slop, F.lit(0))
        return F.array_contains(F.slice(words, first + 1, F.greatest(place + slop + 1 - first, F.lit(0))), word)

    def windows(marked: Column, size: Column, least: Column) -> Column:
        """Where windows of ``size`` words begin that have ``least`` marks or more."""
        ones = lambda n: F.length(F.replace(F.substr(marked, n + 1, size), F.lit("0"), F.lit("")))
        return F.filter(F.sequence(F.lit(0), F.length(marked) - size), lambda n: ones(n) >= least)

    def judged(match: Column) -> Column:
        size = F.least(F.size(match["words"]), F.lit(window))
        exact = windows(marks(match, lambda word, place: F.get(words, place) == word), size, size)
        places = F.flatten(F.transform(exact, lambda n: F.sequence(match["at"] + n, match["at"] + n + size - 1)))
        return F.struct(places.alias("places"), match.alias("match"), size.alias("size"))

    def completed(hit: Column) -> Column:
        near = F.size(windows(marks(hit["match"], nearby), hit["size"], least_near(hit["size"]))) > 0
        return F.struct(hit["places"].alias("places"), F.when(F.size(hit["places"]) > 0, False).otherwise(near).alias("near"), hit["match"]["item_ids"].alias("item_ids"))

    hits = F.transform(F.transform(F.flatten(F.transform("matches", aligned)), judged), completed)
    return F.filter(hits, lambda hit: hit["near"] | (F.size(hit["places"]) > 0))


def looked_up(documents: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``documents`` (doc_id, text) in two parts: those that may be in ``found`` (found_in), a few others among them, and the rest.

    The ids of ``found`` set bits in a map of at most 2**18 words, which every task
    gets, so the rest is told apart without a shuffle of its texts.
    """
    hashed = lambda name: (F.shiftrightunsigned(F.xxhash64(name), 46), F.xxhash64(name).bitwiseAND(F.lit(63)).cast("int"))
    word, bit = hashed("found_in")
    bits = found.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    word, bit = hashed("doc_id")
    marked = documents.join(F.broadcast(bits), word == F.col("word"), "left")
    known = F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))
    return marked.where(known).select("doc_id", "text"), marked.where(~known).select("doc_id", "text")


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 3) -> DataFrame:
    """What each row of ``documents`` (doc_id, text) shares with ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside an occurrence of ``window``
    consecutive words of an item, or of a whole shorter item), n_items,
    items_sha256 (of the sorted item_ids, comma-joined), contaminated, and
    near_items: the sorted ids of other items of which a document has most of
    a window, changed a little.  For these proximity matches, four fifths of the
    window's words, the two rarest known ones among them, must lie within
    ``slop`` words of their places; they don't make a document contaminated.

    Words are lower-cased in A-Z.  Null and empty texts have no words, an item
    without words or id is never named, and repeated rows get equal results.
    Other columns are ignored.

    Term frequencies are counted first, so that the index holds postings of only
    the terms that some window is looked up by.  It gives the alignments at which
    the two rarest terms of a window are in place; the words themselves then
    decide, within the document's row.  Only texts with such an alignment are
    shuffled to meet it.
    """
    items = benchmark_items(benchmark)
    terms = stored(items.select(F.explode("words").alias("word")).select(term_of(F.col("word")).alias("term")).distinct(), "terms")
    frequencies = stored(occurrences(documents, terms).groupBy("term").agg(F.count("*").alias("n")), "term-frequencies")
    rarest = stored(rarest_terms(items, frequencies, window), "rarest-terms")
    postings = stored(occurrences(documents, rarest.select("term").distinct()), "postings")
    found = candidate_alignments(postings, rarest, slop).join(items, "item")
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("starts", "words", "item_ids")).alias("matches"))
    found = stored(found, "alignments").withColumnRenamed("doc_id", "found_in")

    met, others = looked_up(documents.select("doc_id", "text"), found)
    met = met.join(found, F.col("doc_id").eqNullSafe(F.col("found_in")), "left").select("doc_id", "text", "matches")
    edges = lambda raw: (raw[0] == "").cast("int") + ((F.size(raw) > 1) & (F.element_at(raw, -1) == "")).cast("int")
    n_words = once(split_words(F.col("text")), lambda raw: F.size(raw) - edges(raw))
    hits = F.when(F.col("matches").isNotNull(), once(split_words(ascii_lower(F.col("text"))), lambda words: _verified(words, window, slop)))
    n_words = F.coalesce(n_words, F.lit(0)).cast("long").alias("n_words")
    judged = met.select("doc_id", n_words, F.coalesce(hits, F.array()).alias("hits"))
    none = F.array().cast(judged.schema["hits"].dataType).alias("hits")
    rows = judged.unionByName(others.select("doc_id", n_words, none))
    named = lambda near: F.array_distinct(F.flatten(F.filter("hits", lambda hit: hit["near"] == near)["item_ids"]))
    rows = rows.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(F.flatten("hits.places"))).cast("long").alias("n_hit"),
        F.array_sort(named(False)).alias("items"),
        named(True).alias("near"),
    )
    return rows.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.array_sort(F.array_except("near", "items")).alias("near_items"),
    )
