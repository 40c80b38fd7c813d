"""Allowing or blocking web pages by rules and by the link graph of their hosts.

A rule names a host, all its subdomains included, and the start of a path; the
longest rule that fits a page decides. Where none fits, links do: trust flows
along links from hosts with allowed pages, distrust flows against them from the
hosts that are blocked whole, as a host that links to bad ones is suspect. Both
are personalised PageRanks over host edges, computed with joins and sums.

Trust adds up over all trusted hosts that lead to a host. Distrust is a share: of
the walks along a host's own links, how many meet a blocked host. One bad link
among many weighs little, however few others link to the same bad host. The more
trust a host has, the larger the share that blocks it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.scratch import written

DAMPING = 0.85
#: Ranks have converged when a round adds less than this part of a seed's start to each.
TOLERANCE = 1e-4
#: Distrust above which a host without any trust is blocked.
SUSPECT_SHARE = 0.1
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)\shref\s*=\s*["']?\s*((?:https?:)?//[^\s"'>]+)"""


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z in lower case; empty if there is none."""
    after = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(after, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to a query or fragment; empty if there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, _, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_edges(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight``: each host's links to other hosts, as shares.

    ``pages`` needs ``host`` and ``html``. A page's repeated links count once.
    """
    links = pages.where("host != ''").select(
        F.col("host").alias("source"),
        F.explode(F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)),
                                               lambda u: F.regexp_replace(u, "^//", "http://")))).alias("url"),
    )
    edges = (
        links.select("source", url_host(F.col("url")).alias("target"))
        .where("target != '' and target != source")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )
    totals = edges.groupBy("source").agg(F.sum("links").alias("total"))
    return edges.join(totals, "source").select(
        "source", "target", (F.col("links") / F.col("total")).alias("weight")
    )


def personalised_rank(
    edges: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    rounds: int | None = None,
    start: float | None = None,
) -> DataFrame:
    """``host`` and ``rank``: the share of walks from ``seeds`` (``host``) that end there.

    A walk goes on with probability ``damping``. Every seed begins with ``start``,
    by default such that all ranks add up to 1 at most. Without a number of
    ``rounds``, they go on until the ranks have converged. Each round is written,
    so the plan stays short and lost executors repeat one round at most.
    """
    n = seeds.count()
    if start is None:
        start = (1 - damping) / max(n, 1)
    # A round moves on only what the one before it added.
    rank = seeds.select("host", F.lit(start).alias("rank"), F.lit(start).alias("added"))
    if not n or edges.isEmpty():
        return rank.drop("added")
    done = 0
    while rounds is None or done < rounds:
        moved = edges.join(rank.where("added > 0"), edges.source == rank.host).select(
            F.col("target").alias("host"), F.lit(0.0).alias("rank"), (F.col("weight") * F.col("added") * damping).alias("added")
        )
        sums = moved.union(rank.withColumn("added", F.lit(0.0))).groupBy("host")
        sums = sums.agg(F.sum("rank").alias("rank"), F.sum("added").alias("added"))
        rank = written(sums.select("host", (F.col("rank") + F.col("added")).alias("rank"), "added"), "host-rank")
        done += 1
        if rank.agg(F.max("added")).first()[0] < TOLERANCE * start:
            break
    return rank.drop("added")


def judge_pages(pages: DataFrame, rules: Mapping[str, str], damping: float = DAMPING) -> DataFrame:
    """Per page ``page_id, host, path, rule, verdict, trust, distrust``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; ``rules`` maps
    ``host/path`` to ``allow`` or ``block``. ``verdict`` is the rule's, or
    follows from the host's trust and distrust where ``rule`` is null: a trusted
    and a blocked host start with 1 each. Null
    urls and those without ``://`` have an empty host and path and are allowed.
    Null pages have no links. Repeated rows are all returned.
    """
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    judged = parts.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"))
    verdict = F.lit(None).cast("string")
    for rule, said in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(said)).otherwise(verdict)
    judged = judged.withColumn("verdict", verdict)
    forward = written(host_edges(parts), "host-edges")
    backward = forward.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    # Blocking a part of a host says nothing about the rest of it.
    whole = [rule for rule, said in rules.items() if said == "block" and rule.endswith("/") and rule.count("/") == 1]
    seeds = judged.where((F.col("verdict") == "allow") | F.col("rule").isin(whole)).groupBy("host")
    seeds = seeds.agg(F.min("verdict").alias("low"), F.max("verdict").alias("high"))
    # Blocked hosts are often known by links to them only.
    linked = forward.select(F.col("source").alias("host")).union(forward.select("target")).distinct()
    linked = linked.where(matching_rule(F.col("host"), F.lit("/"), rules).isin(whole)).join(seeds, "host", "left_anti")
    seeds = seeds.union(linked.select("host", F.lit("block"), F.lit("block")))
    seeds = written(seeds.where("low = high"), "host-seeds")
    trust = personalised_rank(forward, seeds.where("low = 'allow'"), damping, start=1.0)
    # Walks end at a blocked host, so no share is counted twice.
    blocked = seeds.where("low = 'block'")
    backward = backward.join(blocked.select(F.col("host").alias("target")), "target", "left_anti")
    distrust = personalised_rank(backward, blocked, damping, start=1.0)
    ranks = (
        trust.select("host", F.col("rank").alias("trust"), F.lit(0.0).alias("distrust"))
        .union(distrust.select("host", F.lit(0.0), "rank"))
        .groupBy("host")
        .agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
    )
    trust, distrust = (F.coalesce(F.col(c), F.lit(0.0)) for c in ("trust", "distrust"))
    by_links = F.when(distrust > (trust + SUSPECT_SHARE) / (trust + 1), "block").otherwise("allow")
    return judged.join(ranks, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", by_links).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"),
    )
