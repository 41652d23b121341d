"""URL filter: fixed rules first, then path templates that turned out bad.

Each host has a tree of path segments. A segment on few pages that looks like an id, a date or one of many names is
variable and becomes the wildcard ``*``. A node at any level whose share of bad pages cannot be told from that of the pages
beside it is merged with them. What is left are groups of templates, each with its labelled pages. A group is rejected if
the smoothed share of bad ones among them is high; its unlabelled pages are then rejected with it.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailycast.sources.workspace import ensure_checkpoint_dir

#: Labelled pages that tell a bad section from an even mix: all of ten are bad by chance once in a thousand times.
ENOUGH = 10
#: More segments than this side by side, each on a few pages, are names of things rather than sections.
MANY = 50
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host, in lower case, and path of a url; both empty where it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def longest_rule(host: str, path: str, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, such as ``example.org/en/``, and its verdict; null where none fits.

    ``rules`` are pairs of verdict and rule. A rule fits its host and all subdomains if the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = text.partition("/")
        fits = ((F.col(host) == domain) | F.endswith(F.col(host), F.lit(f".{domain}"))) & F.startswith(F.col(path), F.lit(slash + start))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def mentions(url: str, words: Sequence[str]) -> Column:
    """Whether a url has one of the words, in any case, between signs other than letters and digits; null for a null url."""
    return F.arrays_overlap(F.split(F.lower(url), "[^a-z0-9]+"), F.array(*map(F.lit, words)))


def path_templates(pages: DataFrame) -> DataFrame:
    """``pages`` (host, path, bad) with ``template``, the generalised path.

    A segment is kept if ``ENOUGH`` labelled pages with the same template before it have it. With fewer it is kept if it is
    on several pages, has no digit, and is one of at most ``MANY`` such segments there; else it is an id, a date or a name.
    Templates end at the level that fewer than ``ENOUGH`` labelled pages of any host reach.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    lengths = pages.filter("bad is not null").groupBy("host", F.size(segments).alias("length")).count()
    reached = lengths.withColumn("n", F.sum("count").over(Window.partitionBy("host").orderBy(F.desc("length"))))
    levels = reached.filter(F.col("n") >= ENOUGH).agg(F.max("length")).first()[0] or 0
    ended, rows = [], pages.withColumn("template", F.lit(""))
    for depth in range(levels):
        rows = rows.withColumn("_next", F.get(segments, F.lit(depth)))
        ended.append(rows.filter("_next is null").drop("_next"))
        rows = rows.filter("_next is not null")
        sizes = rows.groupBy("host", "template", "_next").agg(F.count("*").alias("_n"), F.count("bad").alias("_labelled"))
        few = (F.col("_n") > 1) & (F.col("_labelled") < ENOUGH) & ~F.rlike("_next", F.lit("[0-9]"))
        crowded = sizes.filter(few).groupBy("host", "template").count().filter(F.col("count") > MANY).select("host", "template")
        named = sizes.filter(few).join(crowded, ["host", "template"], "left_anti")
        fixed = sizes.filter(F.col("_labelled") >= ENOUGH).union(named).select("host", "template", "_next", F.lit(True).alias("_fixed"))
        segment = F.when(F.col("_fixed"), F.concat(F.lit("/"), "_next")).otherwise("/*")
        rows = rows.join(fixed, ["host", "template", "_next"], "left").withColumn("template", F.concat("template", segment)).drop("_fixed", "_next").checkpoint()
    return functools.reduce(DataFrame.unionByName, ended, rows)


def purity(templates: DataFrame, weight: float = 1.0, difference: float = 3.0) -> DataFrame:
    """The smoothed share of bad pages, ``purity``, for each ``host`` and ``template``.

    From the deepest level up, a node of the template tree joins its parent unless its share of bad pages lies more than
    ``difference`` standard errors from that of the parent's other pages; then it is judged alone. ``weight`` is how many
    pages of average quality each node is given for a start.
    """
    counts = templates.groupBy("host", "template").agg(F.count("bad").cast("double").alias("n"), F.count_if("bad").cast("double").alias("bad"))
    nodes = counts.withColumn("node", F.col("template"))
    depth = F.size(F.split("node", "/")) - 1
    for level in range(nodes.agg(F.max(depth)).first()[0] or 0, 0, -1):
        above = F.when(depth == level, F.regexp_replace("node", "/[^/]*$", "")).otherwise(F.col("node"))
        nodes = nodes.withColumn("above", above)
        around, own = Window.partitionBy("host", "above"), Window.partitionBy("host", "above", "node")
        nodes = nodes.withColumns({"all_n": F.sum("n").over(around), "all_bad": F.sum("bad").over(around), "own_n": F.sum("n").over(own), "own_bad": F.sum("bad").over(own)})
        pooled = (F.col("all_bad") + 0.5) / (F.col("all_n") + 1)
        # difference of the two shares and its standard error, both times the pages of either side
        error = F.sqrt(pooled * (1 - pooled) * F.col("own_n") * (F.col("all_n") - F.col("own_n")) * F.col("all_n"))
        apart = F.abs(F.col("own_bad") * F.col("all_n") - F.col("all_bad") * F.col("own_n")) > difference * error
        nodes = nodes.select("host", "template", "n", "bad", F.when(apart, F.col("node")).otherwise(F.col("above")).alias("node"))
    average = counts.agg(((F.sum("bad") + 0.5) / (F.sum("n") + 1)).alias("average"))
    group = Window.partitionBy("host", "node")
    share = (F.sum("bad").over(group) + weight * F.col("average")) / (F.sum("n").over(group) + weight)
    return nodes.crossJoin(F.broadcast(average)).select("host", "template", share.alias("purity"))


def judge(pages: DataFrame, rules: Sequence[tuple[str, str]], threshold: float = 0.5) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for every row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``bad`` (true, false, or null where the page is not labelled). Where no rule fits,
    a page is blocked if the ``purity`` of its template, the smoothed share of bad pages there, is at least ``threshold``.
    """
    host, path = host_and_path("url")
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "bad")
    templates = path_templates(parsed)
    rule, says = longest_rule("host", "path", rules)
    own = F.when(F.col("purity") >= threshold, "block").otherwise("allow")
    judged = templates.join(purity(templates), ["host", "template"], "left")
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(says, own).alias("verdict"), "template", "purity")
