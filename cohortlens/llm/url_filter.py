"""Judge pages by their urls: fixed rules first, then a tree of path templates.

Pages that a rule judges also teach. Each host's paths are reduced to
templates: variable segments become wildcards, and branches that differ only
in a name and are blocked about equally often are merged. A template whose
judged pages are nearly all blocked is rejected, and with it the pages that
no rule covers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.corpus import read_corpus

#: Host, start of the path, verdict. A rule holds for subdomains too; the longest that fits wins.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

ANY = "*"
#: A node with this many children that have few pages each is a variable segment.
LEAST_CHILDREN, PAGES_PER_CHILD = 20, 3
#: Judged pages' worth of the share that a template starts with, before its own pages are known.
PRIOR_PAGES = 5
#: The share of blocked pages of a host that nothing is known about. What siblings and the host
#: are like moves a template's start halfway from here to their share, which is never enough to
#: reject it: that takes judged pages of its own.
NEUTRAL = 0.5
REJECTED_SHARE = 0.8
#: Standard deviations within which a branch's share of blocked pages counts as that of its siblings.
SAME_SHARE = 2


def url_host(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The rule that judges a page, as a struct of rule and verdict, or null."""
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    by_length = sorted(rules, key=lambda r: len(r[0] + r[1]))

    def choose(shorter: Column, rule: tuple[str, str, str]) -> Column:
        fits = ((host == rule[0]) | host.endswith("." + rule[0])) & path.startswith(rule[1])
        return F.when(fits, F.struct(F.lit(rule[0] + rule[1]).alias("rule"), F.lit(rule[2]).alias("verdict"))).otherwise(shorter)

    return reduce(choose, by_length, none)


def _templates(paths: DataFrame) -> DataFrame:
    """The template of each distinct (host, segments), from fan-out below each node of a host's tree."""
    nodes = paths.select("host", "segments", "pages", F.posexplode("segments").alias("depth", "segment")).withColumn(
        "parent", F.slice("segments", 1, F.col("depth")))
    children = nodes.groupBy("host", "parent", "segment").agg(F.sum("pages").alias("pages"))
    variable = children.groupBy("host", "parent").agg(F.count("*").alias("children"), F.sum("pages").alias("pages")).where(
        (F.col("children") >= LEAST_CHILDREN) & (F.col("pages") < PAGES_PER_CHILD * F.col("children"))).select(
        "host", "parent", F.lit(True).alias("variable"))
    named = nodes.join(variable, ["host", "parent"], "left").select(
        "host", "segments", "depth", F.when(F.col("variable"), ANY).otherwise(F.col("segment")).alias("segment"))
    return named.groupBy("host", "segments").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("depth", "segment"))), lambda s: s["segment"]).alias("template"))


def _family(template: Column) -> Column:
    """A template with its last named segment made a wildcard: what its siblings have in common."""
    named = F.transform(template, lambda s: ~s.startswith(ANY) & (s != ""))
    last = F.size(template) - F.array_position(F.reverse(named), True).cast("int")
    return F.when(F.array_contains(named, True), F.transform(template, lambda s, i: F.when(i == last, ANY).otherwise(s))).otherwise(template)


def _smoothed(blocked: str, judged: str, above: Column) -> Column:
    """Share of blocked pages, starting halfway between neutral and the share ``above``."""
    return (F.col(blocked) + PRIOR_PAGES * (above + NEUTRAL) / 2) / (F.col(judged) + PRIOR_PAGES)


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """A verdict for every row of ``pages`` (page_id, url).

    Returns page_id, host, path, rule, verdict, template and blocked_share,
    the smoothed share of blocked pages of the page's template. It rests on the
    template's judged pages, then its siblings', then its host's; pages of other
    hosts have no part in it. A url that is
    null or has no ``://`` has an empty host and path, which share a template.
    Repeated rows are judged one by one.
    """
    segment = F.transform(F.split(F.col("path"), "/"), lambda s: F.regexp_replace(s, "^[^.]*[0-9][^.]*", ANY))
    seen = (pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
            .withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("segments", segment))
    blocked = F.count_if(F.col("ruled.verdict") == "block")
    paths = seen.groupBy("host", "segments").agg(
        F.count("*").alias("pages"), F.count("ruled").alias("judged"), blocked.alias("blocked"))

    branches = paths.join(_templates(paths), ["host", "segments"])
    sums = [F.sum("judged").alias("judged"), F.sum("blocked").alias("blocked")]
    templates = branches.groupBy("host", "template").agg(*sums).withColumn("family", _family(F.col("template")))
    families = templates.groupBy("host", "family").agg(F.sum("judged").alias("all_judged"), F.sum("blocked").alias("all_blocked"))
    expected = F.col("judged") * F.col("all_blocked") / F.col("all_judged")
    spread = F.sqrt(expected * (1 - F.col("all_blocked") / F.col("all_judged")))
    alike = (F.col("judged") > 0) & (F.abs(F.col("blocked") - expected) <= SAME_SHARE * spread)
    merged = templates.join(families, ["host", "family"]).withColumn("alike", F.coalesce(F.when(F.col("judged") > 0, alike), F.lit(False)))
    pooled = merged.where("alike").groupBy("host", "family").agg(F.sum("judged").alias("pool_judged"), F.sum("blocked").alias("pool_blocked"))
    hosts = templates.groupBy("host").agg(F.sum("judged").alias("host_judged"), F.sum("blocked").alias("host_blocked"))
    siblings = _smoothed("all_blocked", "all_judged", _smoothed("host_blocked", "host_judged", F.lit(NEUTRAL)))
    rated = merged.join(pooled, ["host", "family"], "left").join(hosts, "host").select(
        "host", "template", siblings.alias("siblings"), F.when(F.col("alike"), F.col("family")).otherwise(F.col("template")).alias("branch"),
        F.when(F.col("alike"), F.col("pool_judged")).otherwise(F.col("judged")).alias("judged"),
        F.when(F.col("alike"), F.col("pool_blocked")).otherwise(F.col("blocked")).alias("blocked"))
    verdicts = branches.select("host", "segments", "template").join(rated, ["host", "template"]).select(
        "host", "segments", F.array_join("branch", "/").alias("template"),
        _smoothed("blocked", "judged", F.col("siblings")).alias("blocked_share"))
    by_tree = F.when(F.col("blocked_share") > REJECTED_SHARE, "block").otherwise("allow")
    return seen.join(verdicts, ["host", "segments"]).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", by_tree).alias("verdict"), "template", "blocked_share")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return judge_urls(read_corpus(spark, tables_dir, "pages"))
