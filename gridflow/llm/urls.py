"""URL filter: explicit rules first, then trust and distrust carried over the host graph.

A rule names a host and the start of a path, and fits the host's subdomains too.
Pages without a rule are judged by their host. Trust flows from the hosts of
allowed pages along links (a host vouches for what it links to); distrust flows
from the hosts of blocked pages against them (who links to a bad host is suspect).
Both are personalised PageRanks. A host and its parent domain count as linked both
ways, so a host without links is judged by its domain.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridflow.llm.common import stage
from gridflow.sources.tables import read_table

#: ``host/path start`` and the verdict on what it fits.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}

#: Share of the rank that a host passes on, rounds, and rounds between written tables.
DAMPING, ROUNDS, WRITE_EVERY = 0.85, 12, 4

#: A host is blocked if distrust is more than this share of its trust and distrust.
MOST_DISTRUST = 2 / 3

#: The host after the first ``://``, and the path up to the query or fragment.
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"

#: The host of a link that names one.
LINKED_HOST = r"""(?i)\shref\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Both are empty if the URL is null or has no ``://``; A-Z in the host become a-z."""
    part = lambda i: F.coalesce(F.regexp_extract(url, URL_PARTS, i), F.lit(""))
    return F.translate(part(1), ascii_uppercase, ascii_lowercase), part(2)


def domains(host: Column, first: int) -> Column:
    """The host's domains from label ``first`` on: for 2, all but the host itself."""
    labels = F.split(host, r"\.")
    starts = F.when(F.size(labels) >= first, F.sequence(F.lit(first), F.size(labels))).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``host, rules``: the rules that fit each host, the longest first."""
    entries = [F.struct(F.lit(r.partition("/")[0]).alias("domain"), F.lit(len(r)).alias("length"), F.lit("/" + r.partition("/")[2]).alias("start"), F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules.items()]
    table = hosts.sparkSession.range(1).select(F.inline(F.array(*entries)))
    fitting = hosts.select("host", F.explode(domains(F.col("host"), 1)).alias("domain")).join(F.broadcast(table), "domain")
    return fitting.groupBy("host").agg(F.sort_array(F.collect_list(F.struct("length", "rule", "start", "verdict")), asc=False).alias("rules"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, weight``: links between hosts in ``host, html``, counted before
    the shuffle, and those between each host and its parent domains."""
    found = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))).alias("target"))
    links = found.select("source", F.translate("target", ascii_uppercase, ascii_lowercase).alias("target"))
    links = links.where("source <> '' AND source <> target").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select("host").where("host <> ''").distinct().select(F.explode(domains(F.col("host"), 1)).alias("source")).distinct()
    up = hosts.select("source", F.explode(F.slice(domains(F.col("source"), 2), 1, 1)).alias("target"), F.lit(1.0).alias("weight"))
    return links.union(up).union(up.select("target", "source", "weight"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host, trust, distrust`` from ``links`` and the seeds' ``host, trust, distrust``,
    which count the pages that speak for and against a host."""
    both = links.select(F.lit("trust").alias("kind"), "source", "target", "weight").union(links.select(F.lit("distrust"), "target", "source", "weight"))
    totals = both.groupBy("kind", "source").agg(F.sum("weight").alias("total"))
    edges = stage(both.join(totals, ["kind", "source"]).select("kind", "source", "target", (F.col("weight") / F.col("total")).alias("share")), "host-links")
    start = stage(seeds.select(F.inline(F.expr("array(struct('trust' AS kind, host, trust AS rank), struct('distrust' AS kind, host, distrust AS rank))"))).where("rank > 0"), "host-seeds")
    restart = start.withColumn("rank", F.col("rank") * (1 - DAMPING))
    ranks = start
    for i in range(ROUNDS):
        passed = ranks.withColumnRenamed("host", "source").join(edges, ["kind", "source"])
        passed = passed.select("kind", F.col("target").alias("host"), (DAMPING * F.col("rank") * F.col("share")).alias("rank"))
        ranks = passed.union(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if i % WRITE_EVERY == WRITE_EVERY - 1:
            ranks = stage(ranks, "host-ranks")
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for each row of ``pages``.

    ``verdict`` is that of the longest rule that fits, else the host's: ``block`` if
    distrust clearly outweighs trust. Hosts that neither reaches, and pages without a
    host, are allowed. Null html has no links; repeated rows are kept.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    by_host = rules_by_host(parsed.select("host").distinct(), RULES if rules is None else rules)
    fits = F.filter("rules", lambda r: F.startswith(F.col("path"), r["start"]))
    ruled = parsed.select("page_id", "host", "path").join(by_host, "host", "left").withColumn("fitting", F.get(fits, F.lit(0))).drop("rules")

    of = lambda verdict: F.count(F.when(F.col("fitting.verdict") == verdict, 1))
    seeds = ruled.groupBy("host").agg(of("allow").alias("trust"), of("block").alias("distrust"))
    scores = spread(host_links(parsed), seeds)
    suspect = F.col("distrust") > MOST_DISTRUST * (F.col("trust") + F.col("distrust"))
    return ruled.join(scores, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fitting.rule").alias("rule"),
        F.coalesce("fitting.verdict", F.when(suspect, "block").otherwise("allow")).alias("verdict"),
        "trust",
        "distrust",
    )


def run_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page."""
    return judge_pages(read_table(spark, folder, "pages"))
