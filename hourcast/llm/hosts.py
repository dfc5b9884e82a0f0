"""URL filters: rules for hosts and paths, and trust that spreads over the link graph.

Urls that a rule fits are judged by it.  The hosts of the others are judged by
their neighbours: trust flows from hosts with allowed pages along their links
(personalised PageRank), distrust flows from hosts with blocked pages to the hosts
that link to them.  A host is blocked where distrust makes up too much of what
reaches it.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.text import stored


class Rule(NamedTuple):
    """Allows or blocks urls of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def fitting_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits as a struct (rule, allow), or null; of equally long ones that with the longer host."""
    fits = lambda r: ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), -len(r.host), r.host, r.path))
    return F.coalesce(
        *[F.when(fits(r), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow"))) for r in ordered],
        F.lit(None).cast("struct<rule:string,allow:boolean>"),
    )


def host_links(pages: DataFrame) -> DataFrame:
    """(host, to_host, links): how many links, or mentions of a host in the text, lead from one host to another.

    Links are counted for each pair of hosts before anything is shuffled by host,
    so a page or host with very many links is one row a pair.
    """
    named = F.regexp_extract_all("html", F.lit(r"(?i)(?:https?:)?//([a-z0-9-]+(?:\.[a-z0-9-]+)+)"), F.lit(1))
    shown = F.regexp_extract_all("html", F.lit(r"(?i)(?:^|[\s>])((?:[a-z0-9-]+\.){2,}[a-z]{2,})(?=[\s<&/]|$)"), F.lit(1))
    targets = F.explode(F.concat(named, shown)).alias("to_host")
    links = pages.select("host", targets).withColumn("to_host", F.lower("to_host"))
    return links.where("host != '' and to_host != host").groupBy("host", "to_host").agg(F.count("*").alias("links"))


def parent_links(hosts: DataFrame) -> DataFrame:
    """Links both ways between a host and the domain it belongs to, each as strong as one link.

    ``www.a.example.com`` belongs to ``a.example.com`` and that to ``example.com``;
    a top-level domain is no host.
    """
    labels = F.split("host", r"\.")
    depth = F.size(labels)
    chain = F.transform(F.sequence(F.lit(1), F.greatest(depth - 1, F.lit(1))), lambda k: F.array_join(F.slice(labels, k, depth), "."))
    chain = hosts.where("host like '%.%'").select(chain.alias("chain"))
    steps = chain.select(F.explode(F.arrays_zip(F.slice("chain", 1, F.size("chain") - 1).alias("host"), F.slice("chain", 2, F.size("chain")).alias("to_host"))).alias("s"))
    up = steps.select("s.host", "s.to_host").where("host is not null and to_host is not null").distinct()
    return up.union(up.select("to_host", "host")).withColumn("links", F.lit(1).cast("long"))


def spread_trust(edges: DataFrame, seeds: DataFrame, path: str, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """(host, trust, distrust): two personalised PageRanks, repeated until they settle.

    ``seeds`` has (host, trusted, blocked), numbers of pages.  Trust leaves a host
    along its links in proportion to their number; distrust leaves it against
    their direction.  What would leave a host without links is lost.  Scores only
    grow from turn to turn.  They have settled when five turns have reached no
    further host and added at most ``tolerance`` of the seeds' sum, so a host is
    scored however many links it is from a seed.  Each turn is one join and one
    sum for both; every fifth is stored.
    """
    total = seeds.agg(F.sum("trusted"), F.sum("blocked")).first()
    share = lambda c, n: (F.col(c) * ((1 - damping) / n) if n else F.lit(0.0)).cast("double")
    start = seeds.select("host", share("trusted", total[0]).alias("trust"), share("blocked", total[1]).alias("distrust"))
    start = stored(start, f"{path}/seeds")
    out = edges.groupBy("host").agg(F.sum("links").alias("n"))
    back = edges.groupBy("to_host").agg(F.sum("links").alias("n"))
    none = F.lit(0.0)
    flows = edges.join(out, "host").select(F.col("host").alias("from"), F.col("to_host").alias("to"), (F.col("links") / F.col("n")).alias("t"), none.alias("d"))
    against = edges.join(back, "to_host").select(F.col("to_host").alias("from"), F.col("host").alias("to"), none.alias("t"), (F.col("links") / F.col("n")).alias("d"))
    flows = stored(flows.union(against).groupBy("from", "to").agg(F.sum("t").alias("t"), F.sum("d").alias("d")), f"{path}/flows")
    scores, turn, before = start, 0, (0, 0, 0.0)
    while True:
        for _ in range(5):
            moved = flows.join(scores, F.col("from") == F.col("host")).select(
                F.col("to").alias("host"), (damping * F.col("t") * F.col("trust")).alias("trust"), (damping * F.col("d") * F.col("distrust")).alias("distrust")
            )
            scores = moved.union(start).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        turn += 5
        scores = stored(scores, f"{path}/turn={turn}")
        sums = F.coalesce(F.sum(F.col("trust") + F.col("distrust")), none)
        now = tuple(scores.agg(F.count_if(F.col("trust") > 0), F.count_if(F.col("distrust") > 0), sums).first())
        if now[:2] == before[:2] and now[2] - before[2] <= tolerance:
            return scores
        before = now


def judge_urls(pages: DataFrame, rules: list[Rule], path: str, max_distrust: float = 0.5) -> DataFrame:
    """(page_id, host, path, rule, allowed, by_rule, trust, distrust) for every row of ``pages``.

    A url without a fitting rule is blocked if distrust is over ``max_distrust``
    of the sum of trust and distrust at its host.  Hosts that neither reaches, and
    urls without a host, are allowed.  A null url or page has no host or links.
    """
    host, url_path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), url_path.alias("path"), "html")
    judged = pages.select("page_id", "host", "path", fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"))
    judged = stored(judged, f"{path}/judged")
    seeds = judged.where("host != ''").groupBy("host").agg(
        F.count_if("fit.allow").alias("trusted"), F.count_if(~F.col("fit.allow")).alias("blocked")
    )
    links = host_links(pages).union(parent_links(seeds.select("host")))
    edges = stored(links.groupBy("host", "to_host").agg(F.sum("links").alias("links")), f"{path}/links")
    scores = spread_trust(edges, seeds, path)
    scores = scores.select(F.col("host").alias("of"), "trust", "distrust")
    trusted = F.coalesce(F.col("distrust") <= max_distrust * (F.col("trust") + F.col("distrust")), F.lit(True))
    return judged.join(scores, F.col("host") == F.col("of"), "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.allow", trusted).alias("allowed"),
        F.col("fit").isNotNull().alias("by_rule"), "trust", "distrust",
    )
