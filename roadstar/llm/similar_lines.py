"""Removal of lines that are much like an earlier line: an exact set-similarity join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.storage import stored
from roadstar.llm.wordhash import hashed_words, mix

#: Cells of the table of word counts, and of the bit table of wanted lines: fixed sizes, whatever the corpus.
COUNT_BITS = 18
WANTED_BITS = 24
CHUNK = 1 << 18
#: Buckets of more lines than this are worked through one by one.
LARGE_BUCKET = 1024
#: Earlier lines that a line keeps per bucket; a line that none of them decides meets all others too.
KEPT = 4


def line_id(line: bytes) -> int:
    return xxhash.xxh64_intdigest(line, 0) - (1 << 63)


def lines_of(text: str | None) -> list[bytes]:
    """A text's lines with A-Z lower-cased, without white space around them."""
    return [line.strip() for line in (text or "").encode().lower().split(b"\n")]


def word_rarity(documents: DataFrame) -> np.ndarray:
    """How common words are, by the first bits of their hashes: the logarithm of a count over all ``documents`` (text).

    Words that share a cell get a common count.  The order of words stays the
    same for all lines, which is all that the join needs to be exact.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            texts = [x.as_py().encode().lower() for x in batch.column("text") if x.is_valid]
            words, _ = hashed_words(b"\n".join(texts))
            counts += np.bincount((words >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    rows = documents.select("text").mapInArrow(work, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    rarity = np.zeros(1 << COUNT_BITS, np.uint64)
    rarity[rows["cell"]] = np.minimum(np.log2(rows["n"]) * 5, 255).astype(np.uint64)
    return rarity


def token_sets(lines: list[bytes], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """32 bits of each distinct word of each line, rarest first, in one array, and where each line's begin.

    One number holds a word's line, its rarity and as much of its hash as there
    is room for: 36 bits or more with up to ``CHUNK`` lines.
    """
    words, places = hashed_words(b"\n".join(lines))
    words = (rarity[(words >> np.uint64(64 - COUNT_BITS)).astype(np.int64)] << np.uint64(56)) | (mix(words) >> np.uint64(8))
    begins = np.cumsum([0] + [len(line) + 1 for line in lines])
    owner = np.searchsorted(begins, places, side="right") - 1
    room = np.uint64(len(lines).bit_length())
    words = np.sort((owner.astype(np.uint64) << (np.uint64(64) - room)) | (words >> room))
    new = np.ones(len(words), bool)
    new[1:] = words[1:] != words[:-1]
    words = words[new]
    begins = np.searchsorted(words >> (np.uint64(64) - room), np.arange(len(lines) + 1, dtype=np.uint64))
    return (words << room) >> np.uint64(24) & np.uint64(0xFFFFFFFF), begins


def signatures(tokens: np.ndarray, begins: np.ndarray) -> list[np.ndarray]:
    """Two 64-bit words per line in which each token flips one bit: lines differ in at least as many tokens as bits."""
    bit = np.uint64(1) << (tokens & np.uint64(63))
    found = []
    for half in (0, 64):
        flips = np.append(np.where((tokens & np.uint64(64)) == half, bit, np.uint64(0)), np.uint64(0))
        found.append(np.where(np.diff(begins) > 0, np.bitwise_xor.reduceat(flips, begins[:-1]), np.uint64(0)))
    return found


def _distinct_lines(documents: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    """(id, doc_id, line, size, low, high, prefix) of each line with words; a line that a task meets several times has two rows or more."""
    names = ["id", "doc_id", "line", "size", "low", "high", "prefix"]

    def rows(lines: list[bytes], owners: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        tokens, begins = token_sets(lines, rarity)
        sizes = np.diff(begins)
        lengths = sizes - np.ceil(similarity * sizes - 1e-9).astype(np.int64) + 1
        ends = np.cumsum(lengths)
        picks = np.arange(ends[-1]) - np.repeat(ends - lengths, lengths) + np.repeat(begins[:-1], lengths)
        prefix = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(tokens[picks].astype(np.uint32).view(np.int32)))
        ids, docs, places = zip(*owners, strict=True)
        low, high = (pa.array(x.view(np.int64)) for x in signatures(tokens, begins))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(docs, key), pa.array(places, pa.int32()), pa.array(sizes, pa.int32()), low, high, prefix], names
        )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, again = {}, set()
        for batch in batches:
            key = batch.column("doc_id").type
            lines, owners, size = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                for place, line in enumerate(lines_of(text.as_py())):
                    if line and ((number := line_id(line)) not in first or number not in again or (doc_id, place) < first[number]):
                        if number in first:
                            again.add(number)
                        first[number] = min(first.get(number, (doc_id, place)), (doc_id, place))
                        lines.append(line)
                        owners.append((number, doc_id, place))
                        size += len(line)
                        if size >= CHUNK:
                            yield rows(lines, owners, key)
                            lines, owners, size = [], [], 0
            if lines:
                yield rows(lines, owners, key)

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        work, f"id long, doc_id {key}, line int, size int, low long, high long, prefix array<int>"
    )


def _with_shares(lines: dict[str, np.ndarray], similarity: float) -> dict[str, np.ndarray]:
    """Adds each line's share of the common words that a pair needs, and how many its words from ``place`` on leave for the other's share."""
    share = similarity / (1 + similarity) * lines["size"]
    return lines | {"share": share, "spare": lines["size"] - lines["place"] - share + 1e-6}


def _passing(lines: dict[str, np.ndarray], one: np.ndarray, other: np.ndarray | int, similarity: float) -> np.ndarray:
    """Which of the lines ``one`` may be similar to ``other``, by their sizes, the common word's places and the signatures.

    Similar lines pass at the first word that they share: all others come after it in both.
    """
    size, spare, share = lines["size"], lines["spare"], lines["share"]
    passing = (spare[one] >= share[other]) & (spare[other] >= share[one])
    left = np.flatnonzero(passing)  # few lines get to the signatures
    one, other = one[left], other[left] if isinstance(other, np.ndarray) else other
    both = size[one] + size[other]
    differing = sum(np.bitwise_count(lines[half][one] ^ lines[half][other]).astype(np.int64) for half in ("low", "high"))
    passing[left] = both - differing >= 2 * np.ceil(similarity / (1 + similarity) * both - 1e-9)
    return passing


Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def _earliest_in_large(lines: dict[str, np.ndarray], begin: int, end: int, similarity: float) -> Iterator[Matches]:
    """As ``_earliest_matches`` for one large bucket: each line in turn meets all later ones that still look for matches."""
    left, found = np.arange(begin + 1, end), np.zeros(end - begin, np.int64)
    for one in range(begin, end - 1):
        left = left[np.searchsorted(left, one, side="right") :]
        if not len(left):
            return
        fits = left[_passing(lines, left, one, similarity)]
        if len(fits):
            yield fits, np.full(len(fits), one), found[fits - begin]
            found[fits - begin] += 1
            left = left[found[left - begin] <= KEPT]


def _earliest_matches(lines: dict[str, np.ndarray], similarity: float) -> Iterator[Matches]:
    """(lines, earlier, nth): for each line, the first earlier ones in its word's bucket that pass all filters, counted from 0.

    The last of ``KEPT + 1`` tells that there may be more.  ``lines`` are ordered by
    word and place.  All small buckets are worked through at once, each line against
    the one before it, then against the one before that, and so on.
    """
    edges = np.flatnonzero(np.diff(lines["token"])) + 1
    begins, ends = np.append(0, edges), np.append(edges, len(lines["token"]))
    sizes = ends - begins
    for n in np.flatnonzero(sizes > LARGE_BUCKET).tolist():
        yield from _earliest_in_large(lines, int(begins[n]), int(ends[n]), similarity)
    before = np.arange(len(lines["token"])) - np.repeat(begins, sizes)
    before[np.repeat(sizes > LARGE_BUCKET, sizes)] = 0
    # The last matches found, going back, are the earliest ones.
    last, count, back = np.zeros((KEPT + 1, len(before)), np.int64), np.zeros(len(before), np.int64), 1
    left = np.flatnonzero(before >= back)
    while len(left):
        found = left[_passing(lines, left, left - back, similarity)]
        last[count[found] % (KEPT + 1), found] = found - back
        count[found] += 1
        back += 1
        left = left[before[left] >= back]
    for nth in range(KEPT + 1):
        found = np.flatnonzero(count > nth)
        yield found, last[(count[found] - 1 - nth) % (KEPT + 1), found], np.full(len(found), nth)


def _prefix_tokens(lines: DataFrame) -> DataFrame:
    """A row per prefix token of each line, with its place among the line's tokens."""
    return lines.where("size > 0").select("id", "doc_id", "line", "size", "low", "high", F.posexplode("prefix").alias("place", "token"))


def _candidates(entries: DataFrame, similarity: float) -> DataFrame:
    """(id, earlier, nth): for each prefix token of a line, the first earlier lines that have it too and pass the filters."""

    def matches(table: pa.Table) -> pa.RecordBatch:
        lines = {name: table.column(name).to_numpy() for name in ("token", "id", "size", "place", "low", "high")}
        lines = _with_shares(lines | {half: lines[half].view(np.uint64) for half in ("low", "high")}, similarity)
        later, earlier, nth = (np.concatenate(x) for x in zip(*_earliest_matches(lines, similarity), strict=True))
        return pa.RecordBatch.from_arrays([pa.array(lines["id"][later]), pa.array(lines["id"][earlier]), pa.array(nth)], ["id", "earlier", "nth"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows < CHUNK or not batch.num_rows or batch.column("token")[0] == batch.column("token")[-1]:
                continue
            cut = int(np.searchsorted(batch.column("token").to_numpy(), batch.column("token")[-1].as_py()))
            yield matches(pa.Table.from_batches([*waiting[:-1], batch.slice(0, cut)]))
            waiting = [batch.slice(cut)]
            rows = waiting[0].num_rows
        if rows:
            yield matches(pa.Table.from_batches(waiting))

    dealt = entries.repartition("token").sortWithinPartitions("token", "doc_id", "line")
    return dealt.select("token", "id", "size", "place", "low", "high").mapInArrow(work, "id long, earlier long, nth long").distinct()


def _texts_of(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """(id, text): all lines in ``pairs`` (id, earlier), taken from the texts once more."""
    wanted = pairs.select(F.explode(F.array("id", "earlier")).alias("id")).distinct()
    cells = wanted.select(F.expr(f"shiftrightunsigned(id, {64 - WANTED_BITS + 6})").alias("cell"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - WANTED_BITS}) & 63 as int))").alias("bit"))
    cells = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()  # at most 2 MB
    table = np.zeros(1 << (WANTED_BITS - 6), np.int64)
    table[cells["cell"]] = cells["bits"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = set()
        for batch in batches:
            every = [line for text in batch.column("text") for line in lines_of(text.as_py()) if line]
            numbers = np.fromiter(map(line_id, every), np.int64, len(every))
            top = numbers.view(np.uint64) >> np.uint64(64 - WANTED_BITS)
            marked = np.flatnonzero((table[(top >> np.uint64(6)).astype(np.int64)] >> (top & np.uint64(63)).astype(np.int64)) & 1)
            found = {number: every[n] for n, number in zip(marked.tolist(), numbers[marked].tolist(), strict=True) if number not in given}
            given.update(found)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], ["id", "text"])

    lines = documents.select("text").mapInArrow(work, "id long, text binary").join(wanted, "id", "left_semi").dropDuplicates(["id"])
    return stored(lines, "line-texts")


def _similar(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(id): the lines of ``pairs`` (id, earlier) whose sets of words have the similarity to that of an earlier line."""

    def alike(one: bytes, other: bytes) -> bool:
        words, others = set(one.split()), set(other.split())
        common = len(words & others)
        return common >= similarity * (len(words) + len(others) - common) - 1e-9

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = map(alike, batch.column("text").to_pylist(), batch.column("other").to_pylist())
            yield batch.select(["id"]).filter(pa.array(found, pa.bool_()))

    both = pairs.join(texts, "id").join(texts.select(F.col("id").alias("earlier"), F.col("text").alias("other")), "earlier")
    return both.select("id", "text", "other").mapInArrow(work, "id long").distinct()


def _keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The place of each (token, size) in the bit table of wanted lines."""
    return (mix(tokens.astype(np.int64).view(np.uint64) << np.uint64(32) | sizes.astype(np.uint64)) >> np.uint64(64 - WANTED_BITS)).astype(np.int64)


def _near_undecided(lines: DataFrame, undecided: DataFrame, similarity: float) -> DataFrame:
    """``lines`` without the prefix tokens that no undecided line of a size near their own has, apart from some that collide.

    What is wanted fits into a bit table of 2 MB, whatever the corpus; lines without a wanted token stay out of later shuffles.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, sizes = (batch.column(name).to_numpy().astype(np.int64) for name in ("token", "size"))
            least = np.ceil(similarity * sizes - 1e-9).astype(np.int64)
            reach = np.floor(sizes / similarity + 1e-9).astype(np.int64) - least + 1
            near = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach) + np.repeat(least, reach)
            keys = np.unique(_keys(np.repeat(tokens, reach), near))
            yield pa.RecordBatch.from_arrays([pa.array(keys >> 6), pa.array(np.int64(1) << (keys & 63))], ["cell", "bit"])

    cells = undecided.select("token", "size").mapInArrow(mark, "cell long, bit long").groupBy("cell").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(1 << (WANTED_BITS - 6), np.int64)
    table[cells["cell"]] = cells["bits"]

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            owners, tokens = pc.list_parent_indices(prefix).to_numpy(), pc.list_flatten(prefix).to_numpy()
            keys = _keys(tokens, batch.column("size").to_numpy()[owners])
            found = np.flatnonzero((table[keys >> 6] >> (keys & 63)) & 1)
            places = found - np.searchsorted(owners, owners[found])
            rows = batch.select(["id", "doc_id", "line", "size", "low", "high"]).take(pa.array(owners[found]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(places.astype(np.int32)), pa.array(tokens[found])], [*rows.schema.names, "place", "token"])

    columns = ["id", "doc_id", "line", "size", "low", "high"]
    types = ", ".join(f"{x} {lines.schema[x].dataType.simpleString()}" for x in columns)
    return lines.where("size > 0").select(*columns, "prefix").mapInArrow(wanted, f"{types}, place int, token int")


def _earlier_lines(undecided: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """(id, earlier): every earlier line that shares a prefix token with an undecided one and passes the filters."""
    one, other = undecided.alias("one"), _near_undecided(lines, undecided, similarity).alias("other")
    need = f"ceil({similarity / (1 + similarity)!r} * (one.size + other.size) - 1e-9)"
    passing = F.expr(
        "one.token = other.token and (other.doc_id < one.doc_id or other.doc_id = one.doc_id and other.line < one.line)"
        f" and least(one.size - one.place, other.size - other.place) >= {need}"
        f" and one.size + other.size - bit_count(one.low ^ other.low) - bit_count(one.high ^ other.high) >= 2 * {need}"
    )
    return one.join(other, passing).select("one.id", F.col("other.id").alias("earlier")).distinct()


def repeated_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(id, doc_id, line): the first place of each line that occurs several times, and a null place for each that is similar to an earlier one.

    Lines are sets of words ordered from rare to common.  Similar ones share a
    word of their prefixes; the sizes, the word's positions and a bit signature
    then bound the possible overlap, and whole sets are compared for what is
    left.  A line first meets only the earliest line that passes the filters, so
    a group of similar lines costs one pair for each, not all pairs.  Where that
    fails the comparison, the next few follow, and only lines that have still
    more candidates meet every earlier one.
    """
    rarity = word_rarity(documents)
    rows = _distinct_lines(documents, rarity, similarity)
    first = F.min(F.struct("doc_id", "line", "size", "low", "high", "prefix")).alias("own")
    lines = stored(rows.groupBy("id").agg(first, F.count("*").alias("n")).select("id", "n", "own.*"), "distinct-lines")
    pairs = stored(_candidates(_prefix_tokens(lines), similarity), "line-candidates")
    texts = _texts_of(pairs, documents)
    similar = stored(_similar(pairs.where("nth = 0").select("id", "earlier").distinct(), texts, similarity), "similar-lines")

    rest = stored(pairs.where("nth > 0").join(similar, "id", "left_anti"), "further-line-candidates")
    if not rest.isEmpty():
        similar = similar.unionByName(stored(_similar(rest.select("id", "earlier").distinct(), texts, similarity), "further-similar-lines"))
    undecided = rest.where(F.col("nth") == KEPT).select("id").distinct().join(similar, "id", "left_anti")
    undecided = stored(_prefix_tokens(lines.join(undecided, "id", "left_semi")), "undecided-lines")
    if not undecided.isEmpty():
        more = stored(_earlier_lines(undecided, lines, similarity).join(rest, ["id", "earlier"], "left_anti"), "more-line-candidates")
        similar = similar.unionByName(_similar(more, _texts_of(more, documents), similarity))
    similar = similar.withColumn("similar", F.lit(True))
    place = [F.when(F.col("similar").isNull(), F.col(name)).alias(name) for name in ("doc_id", "line")]
    found = lines.select("id", "n", "doc_id", "line").join(similar, "id", "left").where("n > 1 or similar")
    return stored(found.select("id", *place), "lines-to-keep")


def remove_similar_lines(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``documents`` (doc_id, text and any others) without lines that resemble an earlier one; adds n_lines and n_removed.

    Two lines are similar if the Jaccard similarity of their sets of words (white
    space between, A-Z lower-cased) is at least ``similarity``.  A line goes if
    it is similar to a line of a smaller doc_id or further up in its text,
    whether that one stays or not.  Lines without words stay, and so does a null
    text.  Of rows with equal doc_id, equal lines at the same place all stay.
    Rows without a doc_id are left as they are.  Existing columns n_lines and
    n_removed are replaced.
    """
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be over 0 and at most 1")
    documents = documents.drop("n_lines", "n_removed")
    known = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    keep = repeated_lines(known, similarity)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(n, place, line_id(line)) for n, text in enumerate(batch.column("text")) for place, line in enumerate(lines_of(text.as_py())) if line]
            if rows:
                owners, lines, ids = zip(*rows, strict=True)
                columns = [batch.column("doc_id").take(pa.array(owners)), pa.array(lines, pa.int32()), pa.array(ids, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["own_id", "own_line", "id"])

    key = documents.schema["doc_id"].dataType.simpleString()
    rows = known.mapInArrow(places, f"own_id {key}, own_line int, id long").join(keep, "id")
    gone = rows.where(~(F.col("own_id").eqNullSafe(F.col("doc_id")) & F.col("own_line").eqNullSafe(F.col("line"))))
    gone = gone.groupBy("own_id").agg(F.collect_set("own_line").alias("gone"))
    lines = F.split("text", "\n", -1)
    kept = F.array_join(F.filter(lines, lambda line, n: ~F.array_contains("gone", n)), "\n")
    joined = documents.join(gone, F.col("doc_id") == F.col("own_id"), "left")
    columns = [F.when(F.col("gone").isNull(), F.col("text")).otherwise(kept).alias("text") if x == "text" else F.col(x) for x in documents.columns]
    return joined.select(*columns, F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).cast("long").alias("n_removed"))
