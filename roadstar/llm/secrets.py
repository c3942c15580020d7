"""Secrets in texts: fixed patterns, and long tokens that pass tests of randomness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.llm.decontamination import once
from roadstar.llm.storage import stored

#: Kind and pattern, in the order in which ties are listed.  A longest run of characters has the stated length or more.
PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
#: An assigned value's least length.  A shorter one still uses up its text, so this can't stand in the pattern.
LEAST_ASSIGNED = 12
TOKEN = "[A-Za-z0-9+/_=-]"
#: The characters of each encoding in order of their values; the first that has all of a token's is assumed.
ENCODINGS = (
    ("hex", "0123456789abcdef"),
    ("HEX", "0123456789ABCDEF"),
    ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
SPANS = "array<struct<start:int,end:int,value:string>>"
#: Stands for a blanked character.
MARK = "\x01"
BLOCK = 256
BINS = 8
STEPS = 100
#: From what p-value on a token counts as random, by the binary logarithm of its length, rounded down.  In a trial with
#: words joined by signs or capitals, under 3 % of those with 20 characters reached it, and none of those with 40.
LEAST_P = {4: 0.1}
LEAST_P_OF_LONG = 0.02


def spans(text: Column, pattern: str) -> Column:
    """(start, end, value) of the leftmost non-overlapping matches in ``text``; none if it is null.

    Positions are code points: the lengths of all that stands between and in
    the earlier matches, added up.  Sums run within blocks of matches and over
    the blocks, so the time grows with the number of matches, not its square.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    pieces = F.arrays_zip(between.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), 0).alias("value"))
    empty = F.array().cast(SPANS)
    length = lambda piece: piece["gap"] + F.coalesce(F.length(piece["value"]), F.lit(0))

    def after(starts: Column, block: Column) -> Column:
        return F.concat(starts, F.array(F.element_at(starts, -1) + F.aggregate(block, F.lit(0), lambda at, piece: at + length(piece))))

    def step(done: Column, piece: Column) -> Column:
        start, end = done["at"] + piece["gap"], done["at"] + length(piece)
        found = F.array(F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value")))
        return F.struct(end.alias("at"), F.concat(done["found"], found).alias("found"))

    def placed(block: Column) -> Column:
        return F.aggregate(block["pieces"], F.struct(block["start"].alias("at"), empty.alias("found")), step, lambda done: done["found"])

    in_blocks = lambda all_: F.transform(F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / BLOCK).cast("int")), lambda n: F.slice(all_, n * BLOCK + 1, BLOCK))
    with_starts = lambda blocks: F.arrays_zip(blocks.alias("pieces"), F.aggregate(blocks, F.array(F.lit(0)), after).alias("start"))
    blocks = F.filter(once(once(pieces, in_blocks), with_starts), lambda block: block["pieces"].isNotNull())
    found = F.filter(F.flatten(F.transform(blocks, placed)), lambda match: match["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(empty)


def assigned(match: Column) -> Column:
    """Whether a match of the pattern ``assign`` has a value that is long enough."""
    return F.length(F.regexp_extract(match, PATTERNS["assign"], 2)) >= LEAST_ASSIGNED


def free_tokens(text: Column, least_token: int) -> Column:
    """(start, end, value) of the longest runs of token characters, ``least_token`` or more, that no fixed pattern touches.

    Assignments are blanked out first with a mark that counts as a token
    character, so a run that one reaches into holds the mark and is left out.
    """
    pattern = PATTERNS["assign"]
    blank = lambda match: F.when(assigned(match), F.repeat(F.lit(MARK), F.length(match))).otherwise(match)
    plain = F.translate(text, MARK, " ")
    pieces = F.zip_with(F.split(plain, pattern, -1), F.regexp_extract_all(plain, F.lit(pattern), 0), lambda gap, match: F.concat(gap, F.coalesce(blank(match), F.lit(""))))
    marked = once(F.array_join(pieces, ""), lambda t: spans(t, f"[{MARK}{TOKEN[1:]}{{{least_token},}}"))
    found = F.when(text.rlike(pattern), marked).otherwise(spans(text, f"{TOKEN}{{{least_token},}}"))
    return F.filter(found, lambda t: ~t["value"].rlike(f"{MARK}|{PATTERNS['access']}|{PATTERNS['hex']}"))


def _upper_tail(z: Column) -> Column:
    """The normal distribution's upper tail, to about 0.0002."""
    return 1 / (1 + F.exp(F.least(0.07056 * z * z * z + 1.5976 * z, F.lit(700.0))))


def _count(values: Column, value: int) -> Column:
    return F.size(F.filter(values, lambda v: v == value))


def randomness(token: Column) -> Column:
    """The p-value of a token, were its characters drawn evenly and independently from its alphabet.

    ``token`` has size, the alphabet's, n, the token's length, parts, the eighth
    of the alphabet of each character, and pairs, the values a and b of each
    character and the next.  Three tests, the least of their p-values times
    three: chi-squared on the parts, the number of runs of one kind of character
    (capitals, small letters, digits and signs), and the correlation of
    neighbouring values.
    """
    n, size = token["n"], token["size"]
    squares = sum(F.pow(_count(token["parts"], part), F.lit(2)) for part in range(BINS))
    spread = 2 / (9 * (BINS - 1))
    chi = (F.pow(F.greatest(squares * BINS / n - n, F.lit(0.0)) / (BINS - 1), F.lit(1 / 3)) - (1 - spread)) / spread**0.5
    width = F.when(size == 16, 10).otherwise(26)  # the kinds lie side by side in the alphabets: ten digits and six letters, or 26 letters each
    shares = [F.greatest(F.least(width, size - kind * width), F.lit(0.0)) / size for kind in range(3)]
    two, three = (sum(F.pow(share, F.lit(power)) for share in shares) for power in (2, 3))  # that two or three characters are of one kind
    alike = F.size(F.filter(token["pairs"], lambda p: F.floor(p["a"] / width) == F.floor(p["b"] / width)))
    runs = F.abs(alike - (n - 1) * two) / F.sqrt((n - 1) * two * (1 - two) + 2 * (n - 2) * (three - two * two))
    middle = (size - 1) / 2
    product = F.aggregate(token["pairs"], F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
    serial = F.abs(product / ((size * size - 1) / 12)) / F.sqrt(n - 1)
    return F.least(3 * F.least(_upper_tail(chi), 2 * _upper_tail(runs), 2 * _upper_tail(serial)), F.lit(1.0))


def tested(tokens: Column) -> Column:
    """(start, end, class, id, p) of each of ``tokens`` (start, end, value): its encoding and length class, hash and p-value."""
    bodies = F.transform(tokens, lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), F.translate(F.rtrim(t["value"], F.lit("=")), "-_=", "+/").alias("body")))

    def encoded(token: Column) -> Column:
        name, alphabet = map(F.lit, ENCODINGS[-1])
        for encoding, characters in reversed(ENCODINGS[:-1]):
            fits = F.translate(token["body"], characters, "") == ""
            name, alphabet = F.when(fits, encoding).otherwise(name), F.when(fits, characters).otherwise(alphabet)
        length = F.length(token["body"])
        kind = F.concat_ws(":", name, F.floor(F.log2(F.greatest(length, F.lit(1)))))
        return F.struct(token["start"].alias("start"), token["end"].alias("end"), kind.alias("class"), F.xxhash64(token["body"]).alias("id"), alphabet.alias("alphabet"), F.split(token["body"], "").alias("characters"))

    def valued(token: Column) -> Column:
        values = F.transform(token["characters"], lambda c: F.instr(token["alphabet"], c) - 1.0)
        return F.struct(token["start"].alias("start"), token["end"].alias("end"), token["class"].alias("class"), token["id"].alias("id"), F.length(token["alphabet"]).cast("double").alias("size"), F.filter(values, lambda v: v >= 0).alias("values"))

    def paired(token: Column) -> Column:
        values = token["values"]
        parts = F.transform(values, lambda v: F.floor(v * BINS / token["size"]))
        pairs = F.transform(values, lambda v, n: F.struct(v.alias("a"), F.get(values, n + 1).alias("b")))
        return F.struct(
            token["start"].alias("start"), token["end"].alias("end"), token["class"].alias("class"), token["id"].alias("id"), token["size"].alias("size"),
            F.size(values).cast("double").alias("n"), parts.alias("parts"), F.filter(pairs, lambda p: p["b"].isNotNull()).alias("pairs"),
        )

    def judged(token: Column) -> Column:
        p = F.when(token["n"] > 2, randomness(token)).otherwise(0.0)
        return F.struct(token["start"].alias("start"), token["end"].alias("end"), token["class"].alias("class"), token["id"].alias("id"), p.alias("p"))

    for step in (encoded, valued, paired, judged):  # each step's results are computed once for the next
        bodies = F.transform(bodies, step)
    return bodies


def least_p_values(tokens: DataFrame, false_share: float) -> dict[str, float]:
    """For each class of ``tokens`` (class, p, id), from what p-value on a token counts as random.

    Each token is judged on its own: ``LEAST_P`` is the bound for its length.  The
    corpus can only raise it.  Random tokens have evenly spread p-values, others
    lie near zero, so those over one half tell how many random ones there are,
    and how many of the tokens from a bound on are false finds.  A class takes
    the least bound at which these are not clearly (by three standard
    deviations) more than ``false_share``; one without such a bound is left out.
    Copies of a token count once.
    """
    step = F.least(F.floor(F.col("p") * STEPS), F.lit(STEPS - 1))
    counts = tokens.distinct().groupBy("class", step.alias("step")).agg(F.count("*").alias("n"))
    above = F.sum("n").over(Window.partitionBy("class").orderBy(F.desc("step")))
    random = 2 * F.coalesce(F.sum(F.when(F.col("step") >= STEPS // 2, F.col("n"))).over(Window.partitionBy("class")), F.lit(0))
    counts = counts.select("class", "step", above.alias("found"), random.alias("random"))
    false = F.col("found") - F.col("random") * (1 - F.col("step") / STEPS)
    own = F.lit(LEAST_P_OF_LONG)
    for size, least in LEAST_P.items():
        own = F.when(F.substring_index("class", ":", -1).cast("int") <= size, least).otherwise(own)
    likely = (F.col("step") >= F.round(own * STEPS)) & (false <= false_share * F.col("found") + 3 * F.sqrt("found"))
    rows = counts.where(likely).groupBy("class").agg(F.min("step").alias("step"))
    return {row["class"]: row["step"] / STEPS for row in rows.collect()}  # a row for each encoding and power of two


def find_secrets(documents: DataFrame, least_token: int = 20, false_share: float = 0.1) -> DataFrame:
    """The secrets in each row of ``documents`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex, base_sha256 and spans.  ``spans``
    lists kind:start:end, by start and then kind, comma-joined, in code points
    with the end exclusive; ``base_sha256`` is the digest of those that the fixed
    patterns found.  Kind ``random`` are further tokens of at least
    ``least_token`` characters that pass the tests of randomness.  A null text
    has no secrets; repeated rows get equal results, and equal tokens weigh as one.
    Other columns are ignored.
    """
    def of_kind(found: str, kind: int) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    text = F.col("text")
    rows = documents.select("doc_id", *(spans(text, pattern).alias(kind) for kind, pattern in PATTERNS.items()), tested(free_tokens(text, least_token)).alias("tokens"))
    rows = rows.withColumn("assign", F.filter("assign", lambda s: assigned(s["value"])))
    rows = rows.select("doc_id", F.array_sort(F.concat(*(of_kind(kind, n) for n, kind in enumerate(PATTERNS)))).alias("base"), "tokens")
    rows = stored(rows, "secret-candidates")

    bounds = least_p_values(rows.select(F.explode("tokens").alias("x")).select("x.class", "x.p", "x.id"), false_share)
    is_random = lambda token: F.lit(False)
    if bounds:
        table = F.create_map(*(F.lit(x) for pair in sorted(bounds.items()) for x in pair))
        is_random = lambda token: F.coalesce(token["p"] >= table[token["class"]], F.lit(False))
    rows = rows.withColumn("more", F.filter("tokens", is_random))
    kinds = F.array(*(F.lit(kind) for kind in (*PATTERNS, "random")))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("base", lambda s: s["kind"] == F.lit(n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(PATTERNS)]
    every = F.array_sort(F.concat("base", of_kind("more", len(PATTERNS))))
    return rows.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(every).alias("spans"))
