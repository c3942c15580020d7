"""URL filter: host rules first, link-graph trust for every other page."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstar.llm.storage import stored

#: A link's target, up to its quote, space, query or fragment.
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*([^"'\s>?#]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits: it covers the host's subdomains and longer paths."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, _, rule_path = rule.partition("/")
        fits = (host == rule_host) | host.endswith(f".{rule_host}")
        found = F.when(fits & path.startswith(f"/{rule_path}"), rule).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """(src, dst, weight): links between the hosts of ``pages`` (host, html).

    Relative links stay on the page's own host.  Links of other schemes than
    http and https don't count.
    """
    links = pages.where("host != ''").select("host", F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("link"))
    link = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), F.col("link"))).otherwise(F.col("link"))
    web = F.lower(link).rlike("^https?://")
    other = link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:")
    target = F.when(web, host_of(link)).when(~other, F.col("host"))
    return (
        links.select(F.col("host").alias("src"), target.alias("dst"))
        .where("dst != ''")
        .groupBy("src", "dst")
        .agg(F.count("*").cast("double").alias("weight"))
    )


def propagate(links: DataFrame, seeds: DataFrame, tolerance: float = 1e-6, damping: float = 0.85) -> DataFrame:
    """(host, trust, distrust) of all hosts that any seed reaches.

    ``links`` has (src, dst, weight), ``seeds`` (host, trusted, blocked) with
    the weight of a host as either seed.  Trust follows the links from trusted
    seeds; distrust follows them backwards from blocked ones, to the hosts that
    link there.  Both are personalised PageRanks with restarts at their seeds,
    in one table that each step joins with the links and sums up, until all
    scores together change by ``tolerance`` at most.  Both kinds are measured on
    one scale, the weight of all seeds, so seeds elsewhere don't tip the balance of a
    host.  All scores add up to 1 or less, and each step shrinks the change to ``damping`` times the last
    or less, so the default takes at most about 90 steps.
    """
    kinds = (("trust", "src", "dst", "trusted"), ("distrust", "dst", "src", "blocked"))
    moves, starts = [], []
    for kind, here, there, weight in kinds:
        total = stored(links.groupBy(here).agg(F.sum("weight").alias("total")), "link-totals")
        share = links.join(total, here).select(
            F.lit(kind).alias("kind"), F.col(here).alias("host"), F.col(there).alias("to"), (F.col("weight") / F.col("total")).alias("share")
        )
        moves.append(share)
        starts.append(seeds.where(F.col(weight) > 0).select(F.lit(kind).alias("kind"), "host", F.col(weight).cast("double").alias("score")))
    step = stored(moves[0].unionByName(moves[1]), "link-shares")
    start = starts[0].unionByName(starts[1])
    total = start.agg(F.sum("score")).first()[0] or 1.0
    start = stored(start.withColumn("score", F.col("score") / total), "seeds")
    rank, change = start, 1.0
    while change > tolerance:
        none = F.lit(0.0)
        moved = rank.join(step, ["kind", "host"]).select("kind", F.col("to").alias("host"), (F.col("score") * F.col("share") * damping).alias("score"), none.alias("last"))
        again = start.select("kind", "host", (F.col("score") * (1 - damping)).alias("score"), none.alias("last"))
        last = rank.select("kind", "host", none.alias("score"), F.col("score").alias("last"))
        rank = moved.unionByName(again).unionByName(last).groupBy("kind", "host").agg(F.sum("score").alias("score"), F.sum("last").alias("last"))
        rank = stored(rank, "ranks")
        change = rank.agg(F.sum(F.abs(F.col("score") - F.col("last")))).first()[0] or 0.0
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: dict[str, str], tolerance: float = 1e-6, most_distrust: float = 1.0) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust of each row of ``pages`` (page_id, url, html).

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; the longest that
    fits decides.  Any other page is blocked if its host's distrust is over
    ``most_distrust`` times its trust.  The seeds are the hosts with ruled
    pages, weighted by how many; a host that no seed reaches has no evidence
    against it and is allowed, and so is a null or malformed url, whose host and
    path are empty.  Null html has no links.  Other columns are ignored.
    """
    allowed = [rule for rule, verdict in rules.items() if verdict == "allow"]
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("rule", rule_of(F.col("host"), F.col("path"), list(rules)))
    good = F.col("rule").isin(allowed)
    seeds = urls.where("rule is not null").groupBy("host").agg(F.count_if(good).alias("trusted"), F.count_if(~good).alias("blocked"))
    links = stored(host_links(pages.select(host_of(F.col("url")).alias("host"), "html")), "host-links")
    scores = stored(propagate(links, seeds, tolerance), "host-scores")
    by_host = F.when(F.col("distrust") > most_distrust * F.col("trust"), "block").otherwise("allow")
    verdict = F.when(F.col("rule").isNull(), by_host).when(good, "allow").otherwise("block")
    none = {"trust": 0.0, "distrust": 0.0}
    return urls.join(scores, "host", "left").na.fill(none).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust")
