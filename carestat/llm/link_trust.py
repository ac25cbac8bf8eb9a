"""URL filtering: address rules first, then trust and distrust along links between hosts.

A url that no rule fits is judged by its host. Trust flows from trusted hosts to the hosts they
link to; distrust flows from blocked hosts back to the hosts that link to them. In both directions
a link weighs as much as its share of the links of the host that sets it. So a host's distrust says
how much of what it links to is blocked, however many other hosts link there too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm.tables import stored

#: (verdict, host, path): a rule fits its host and all hosts below it, if the path starts with its own.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
#: Part of a host's rank that it passes on in each step.
DAMPING = 0.85
#: Steps go on until five of them change no rank by more than this.
SETTLED = 1e-3 * (1 - DAMPING)
#: A host is blocked from this distrust on, if it has less trust. It is a quarter of a blocked seed's,
#: which a host has if about 30% of its links lead to such seeds.
BLOCKED_FROM = 0.25 * (1 - DAMPING)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a url; both empty if it is null or has no ``://``."""
    after = F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.char_length(url))).otherwise("")
    after = F.coalesce(after, F.lit(""))
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null.

    The rules are a short list kept by hand and become one expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``source``, ``target`` between different hosts.

    They come from addresses in the ``html`` of each page with a ``host``, with or without a scheme
    before ``//``. A host is also linked with the host right above it, if that has pages too:
    ``www.a.org`` with ``a.org``.
    """
    addresses = F.regexp_extract_all("html", F.lit(r"""(?i)(?:href|src)\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""), F.lit(1))
    linked = pages.where("html is not null").select(F.col("host").alias("source"), F.explode(F.array_distinct(addresses)).alias("target"))
    linked = linked.withColumn("target", F.translate("target", _UPPER, _LOWER))
    hosts = pages.select("host").distinct()
    below = hosts.select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]*\.(.*)$", 1).alias("target"))
    below = below.join(hosts.withColumnRenamed("host", "target"), "target", "left_semi").select("source", "target")
    above = below.select(F.col("target").alias("source"), F.col("source").alias("target"))
    return linked.unionByName(below).unionByName(above).where("source <> '' and target <> '' and source <> target").distinct()


def trust_ranks(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host`` with its ``trust`` and ``distrust``.

    ``seeds`` has ``host`` and ``kind``, ``trust`` or ``distrust``, without repeated rows. Seeds of
    distrust keep the distrust they start with. They take no trust and so pass none on. Ranks are
    passed on until they settle, however long the way from a seed.
    """
    start = stored(seeds.select("kind", "host", F.lit(1 - DAMPING).alias("rank")), "seeds")
    links = links.join(links.groupBy("source").agg((DAMPING / F.count("*")).alias("part")), "source")
    back = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"), F.col("source").alias("next"), "part")
    edges = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "part").unionByName(back)
    settled = start.where("kind = 'distrust'").select(F.col("host").alias("next"))
    edges = stored(edges.join(settled, "next", "left_anti"), "host-links")
    ranks, change = start, 1.0
    while change > SETTLED:
        before = ranks.withColumnRenamed("rank", "before")
        for _ in range(5):
            moved = edges.join(ranks, ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("rank") * F.col("part")).alias("rank"))
            ranks = moved.unionByName(start).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        ranks = ranks.checkpoint()
        changed = ranks.join(before, ["kind", "host"], "left").select(F.abs(F.col("rank") - F.coalesce("before", F.lit(0.0))).alias("by"))
        change = changed.agg(F.max("by")).first()[0] or 0.0
    both = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind) for kind in ("trust", "distrust")]
    return ranks.groupBy("host").agg(*both)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, blocked: DataFrame | None = None) -> DataFrame:
    """Allows or blocks each page by the longest fitting rule, or else by its host's rank.

    ``pages`` has ``page_id``, ``url`` and ``html``. Returns one row per input row: ``page_id``,
    ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``. Blocked seeds are hosts of
    whose pages the rules block more than half, and those of the table ``blocked`` (``host``, in
    lower case), which may have no page. Trusted seeds are other hosts with more pages that the rules allow than block. A host without
    rank is allowed, and so is a url that is null or has no host. Ids may be null or repeated.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), "html").withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules))
    blocks, allows = (F.count_if(F.coalesce(F.col("fits.verdict") == verdict, F.lit(False))) for verdict in ("block", "allow"))
    hosts = pages.where("host <> ''").groupBy("host").agg(blocks.alias("blocked"), allows.alias("allowed"), F.count("*").alias("n"))
    kind = F.when(2 * F.col("blocked") > F.col("n"), "distrust").when(F.col("allowed") > F.col("blocked"), "trust")
    seeds = hosts.select("host", kind.alias("kind")).where("kind is not null")
    if blocked is not None:
        blocked = blocked.where("host <> ''").select("host", F.lit("distrust").alias("kind")).distinct()
        seeds = seeds.join(blocked, "host", "left_anti").unionByName(blocked)
    ranks = trust_ranks(host_links(pages.select("host", "html")), seeds)
    refused = ranks.where((F.col("distrust") >= BLOCKED_FROM) & (F.col("distrust") > F.col("trust"))).select("host", F.lit("block").alias("by_host"))
    judged = pages.drop("html").join(stored(refused, "blocked-hosts"), "host", "left")
    verdict = F.coalesce("fits.verdict", "by_host", F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("fits.rule").alias("rule"), verdict.alias("verdict"))


def judge_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the urls of all ``pages``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
