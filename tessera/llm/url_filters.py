"""Allow and block urls by rules, and judge the rest by the links between hosts.

A rule names a host and a path; it covers the host with all its subdomains where the url's path
starts with the rule's, and the longest rule wins. Urls without a rule get their host's verdict:
trust flows from hosts with an allow rule along links, distrust from wholly blocked hosts against
them (to whoever links there), both as personalised PageRank over the host graph. A host is
blocked when its distrust reaches a threshold and exceeds its trust.

Defined results: null urls and urls without ``://`` have an empty host and path and are allowed;
hosts that no link reaches have neither trust nor distrust and are allowed; null html has no
links; repeated rows are each judged and don't change the graph; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import small_side


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


DEFAULT_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

#: Share of a score that is passed on along links.
DAMPING = 0.85
#: A blocked host alone scores 1 - DAMPING. A third of that is enough to block.
DISTRUST_THRESHOLD = (1 - DAMPING) / 3
#: How much any host's score may still lack when the propagation ends.
TOLERANCE = 1e-4

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    return _lower(F.regexp_extract(F.coalesce(url, F.lit("")), URL, 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL, 2)


def host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For every host under some rule, its ``rules``: (length, path, rule, verdict) in an array."""
    labels = F.split("host", r"\.")
    suffix = F.explode(
        F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    )
    name = F.concat("rule_host", "path")
    entry = F.struct(F.length(name).alias("length"), "path", name.alias("rule"), "verdict")
    return (
        hosts.select("host", suffix.alias("rule_host"))
        .join(small_side(rules.withColumnRenamed("host", "rule_host")), "rule_host")
        .groupBy("host")
        .agg(F.collect_set(entry).alias("rules"))
    )


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links (giver, taker) between different hosts, from the pages' absolute links."""
    return (
        pages.select("host", F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), 1))).alias("taker"))
        .select(F.col("host").alias("giver"), _lower(F.col("taker")).alias("taker"))
        .where("giver <> taker AND giver <> ''")
        .distinct()
    )


def propagate(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Scores (kind, host, score) after trust has followed the links and distrust gone against them.

    ``seeds`` has (kind, host) with kind ``trust`` or ``distrust``. Every seed is worth 1, whatever
    their number, so scores and thresholds mean the same in a small and a large graph.
    """
    flows = links.select(F.lit("trust").alias("kind"), "giver", "taker").union(
        links.select(F.lit("distrust"), F.col("taker"), F.col("giver"))
    )
    fan_out = flows.groupBy("kind", "giver").agg((F.lit(DAMPING) / F.count("*")).alias("share"))
    flows = flows.join(fan_out, ["kind", "giver"]).checkpoint()
    base = seeds.select("kind", "host", F.lit(1 - DAMPING).alias("score")).distinct().checkpoint()
    scores, total = base, base.agg(F.sum("score")).first()[0] or 0.0
    missing = total
    while missing > TOLERANCE:
        passed = flows.join(scores, (flows["kind"] == scores["kind"]) & (flows["giver"] == scores["host"]))
        passed = passed.select(flows["kind"], F.col("taker").alias("host"), (F.col("score") * F.col("share")).alias("score"))
        scores = base.union(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")).checkpoint()
        before, total = total, scores.agg(F.sum("score")).first()[0]
        # each round adds at most DAMPING times what the last one did; all of it may yet reach a single host
        missing = (total - before) * DAMPING / (1 - DAMPING)
    return scores


def host_verdicts(hosts: DataFrame, ruled: DataFrame, links: DataFrame) -> DataFrame:
    """Hosts with their ``rules`` and the ``verdict`` that urls without a rule get."""
    blocked = F.exists("rules", lambda r: (r["path"] == "/") & (r["verdict"] == "block"))
    allowed = F.exists("rules", lambda r: r["verdict"] == "allow")
    seeds = ruled.where(blocked | allowed).select(
        F.when(blocked, "distrust").otherwise("trust").alias("kind"), "host"
    )
    scores = propagate(links, seeds)
    by_host = scores.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")]
    )
    block = (F.col("distrust") >= DISTRUST_THRESHOLD) & (F.col("distrust") > F.col("trust"))
    joined = hosts.join(ruled, "host", "left").join(by_host, "host", "left")
    return joined.select("host", "rules", F.when(block, "block").otherwise("allow").alias("host_verdict"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Host, path, matching rule and verdict for every page (columns page_id, url, html)."""
    pages = pages.select("page_id", "html", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    links = host_links(pages).checkpoint()
    hosts = (
        pages.select("host").union(links.select("giver")).union(links.select("taker")).distinct().checkpoint()
    )
    table = pages.sparkSession.createDataFrame(list(rules), "host string, path string, verdict string")
    ruled = host_rules(hosts, table).checkpoint()
    judged = small_side(host_verdicts(hosts, ruled, links))
    fitting = F.array_max(F.filter("rules", lambda r: F.startswith(F.col("path"), r["path"])))
    return (
        pages.drop("html")
        .join(judged, "host", "left")
        .withColumn("best", fitting)
        .select(
            "page_id",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", "host_verdict").alias("verdict"),
        )
    )
