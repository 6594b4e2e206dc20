"""Allowing and blocking pages by their address.

A short curated list of host and path rules comes first; the longest fitting
rule decides. The pages that it blocks are labels for all others: address parts,
and combinations of them that FP-growth mines, become rules of their own if
enough pages have them and nearly all of those are blocked. Only pages on hosts
that a curated rule names are counted. What the rules allow or leave open there
speaks against a combination, which keeps out parts that are merely common, such
as a top-level domain. Hosts without any rule say nothing about their pages,
however many they have. A combination that nearly always meets the same curated
rule only repeats that rule and is left out.

The number of combinations doubles with every part of an address, so mining only
sees parts that can add something. Rare parts can't, parts of which nearly all
pages are blocked decide alone, and parts that occur on exactly the same pages
count as one. An inverted index matches the mined rules: each is listed under
its rarest part, so an address only meets the rules that it may satisfy.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import or_

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelcast.llm.common import written
from fuelcast.sources.tables import read_table

#: Host, path and verdict of the curated rules.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Share and number of the counted pages that a mined rule must block.
LEAST_SUPPORT = 0.01
LEAST_PAGES = 5
LEAST_CONFIDENCE = 0.9
BLOCKED = "blocked"
BLOCKED_BY = "blocked by "


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def belongs_to(host: Column, name: str) -> Column:
    """Whether ``host`` is ``name`` or a subdomain of it."""
    return (host == name) | host.endswith("." + name)


def curated(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The ``rule`` and ``verdict`` of the longest rule that fits, or null.

    A rule fits its host and all subdomains, if the path starts with its own.
    """
    longest_first = sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0])), reverse=True)
    return F.coalesce(*(
        F.when(belongs_to(host, name) & path.startswith(start),
               F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for name, start, verdict in longest_first))


def address_parts(host: Column, path: Column) -> Column:
    """The distinct parts of an address: host labels, and path segments and words that are not numbers."""
    def tagged(parts: Column, tag: str) -> Column:
        return F.transform(F.filter(parts, lambda p: p.rlike("[^0-9]")), lambda p: F.concat(F.lit(tag), p))

    return F.array_sort(F.array_distinct(F.concat(
        tagged(F.split(host, r"\."), "host "), tagged(F.split(path, r"[/.]"), "path "))))


def part_statistics(pages: DataFrame) -> DataFrame:
    """Per address part: ``pages``, how many are ``blocked``, the most that ``one_rule`` blocks, and a ``mark``.

    Parts with equal marks and counts occur on the same pages.
    """
    blocked = F.when(F.col("blocked_by").isNotNull(), F.col("n"))
    return pages.select("blocked_by", F.explode("parts").alias("part"), F.xxhash64("page").cast("decimal(20,0)").alias("mark")).groupBy(
        "part", "blocked_by").agg(F.count(F.lit(1)).alias("n"), F.sum("mark").alias("mark")).groupBy("part").agg(
        F.sum("n").alias("pages"), F.coalesce(F.sum(blocked), F.lit(0)).alias("blocked"), F.max(blocked).alias("one_rule"),
        F.sum("mark").alias("mark"))


def mine_rules(labelled: DataFrame, least_support: float = LEAST_SUPPORT, least_confidence: float = LEAST_CONFIDENCE,
               least_pages: int = LEAST_PAGES) -> DataFrame:
    """Address parts and combinations of them that go with blocked addresses.

    ``labelled`` has ``parts`` and ``blocked_by``, the curated rule that blocks
    the address, or null. Returns ``needs``, a list of alternatives: an address
    fits if it has at least one part of each. The alternatives of the fewest
    pages come first. The support bound also limits the number of rules,
    whatever the input's size.
    """
    pages = written(labelled.withColumn("page", F.monotonically_increasing_id()), "address-parts")
    total = pages.count()
    least = max(least_pages, ceil(least_support * total))
    known = written(part_statistics(pages).where(F.col("blocked") >= least), "address-part-counts")
    decisive = F.col("blocked") / F.col("pages") >= least_confidence
    alone = known.where(decisive & (F.col("one_rule") / F.col("pages") < least_confidence)).select(
        F.array(F.array("part")).alias("needs"))

    classes = known.where(~decisive).groupBy("pages", "mark").agg(F.array_sort(F.collect_list("part")).alias("alike")).withColumn(
        "item", F.col("alike")[0])
    classes = written(classes, "address-part-classes")
    if classes.isEmpty():
        return alone
    marks = F.when(F.col("blocked_by").isNotNull(), F.array(F.lit(BLOCKED), F.concat(F.lit(BLOCKED_BY), "blocked_by")))
    baskets = pages.select("page", "blocked_by", F.explode("parts").alias("item")).join(classes, "item").groupBy("page").agg(
        F.collect_set("item").alias("items"), F.first(marks).alias("marks")).select(
        F.concat("items", F.coalesce("marks", F.array().cast("array<string>"))).alias("items"))
    baskets = written(baskets, "address-baskets")
    model = FPGrowth(minSupport=min((least - 0.5) / max(baskets.count(), 1), 1.0), minConfidence=least_confidence).fit(baskets)
    found = model.associationRules.where(~F.exists("antecedent", lambda part: part.startswith(BLOCKED)))
    repeats = found.where(F.col("consequent")[0].startswith(BLOCKED_BY)).select(F.array_sort("antecedent").alias("antecedent"))
    rules = found.where(F.col("consequent")[0] == BLOCKED).select(F.array_sort("antecedent").alias("antecedent")).join(
        repeats, "antecedent", "left_anti")
    together = rules.select("antecedent", F.explode("antecedent").alias("item")).join(classes, "item").groupBy("antecedent").agg(
        F.array_sort(F.collect_list(F.struct("pages", "alike"))).alias("found"))
    return alone.union(together.select(F.col("found.alike")))


def rule_index(mined: DataFrame) -> Column:
    """The ``mined`` rules as one map, listed by each part that can meet their first need."""
    listed = mined.select("needs", F.explode(F.col("needs")[0]).alias("anchor")).groupBy("anchor").agg(
        F.collect_list("needs").alias("rules"))
    return listed.agg(F.map_from_entries(F.collect_list(F.struct("anchor", "rules")))).scalar()


def fits_index(parts: Column, index: Column) -> Column:
    """Whether an address with ``parts`` satisfies one of the rules in ``index``."""
    return F.exists(F.array_intersect(parts, F.map_keys(index)), lambda anchor: F.exists(
        F.element_at(index, anchor), lambda needs: F.forall(needs, lambda alike: F.arrays_overlap(alike, parts))))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """The verdict on every page's ``url``.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (the curated one that decided, else null) and ``verdict``. Null and
    malformed addresses have an empty host and path and are allowed unless a
    mined rule fits. Addresses may have any length. Columns other than
    ``page_id`` and ``url`` are not read.
    """
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parsed = parsed.withColumns({
        "decided": curated(F.col("host"), F.col("path"), rules), "parts": address_parts(F.col("host"), F.col("path"))})
    named = reduce(or_, (belongs_to(F.col("host"), name) for name in sorted({name for name, _, _ in rules})))
    labelled = parsed.where(named).select(
        "parts", F.when(F.col("decided.verdict") == "block", F.col("decided.rule")).alias("blocked_by"))
    mined = written(mine_rules(labelled), "mined-rules")
    return parsed.withColumn("index", rule_index(mined)).select(
        "page_id", "host", "path", F.col("decided.rule").alias("rule"),
        F.coalesce("decided.verdict", F.when(fits_index(F.col("parts"), F.col("index")), "block").otherwise("allow")).alias("verdict"))


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page with its address and verdict."""
    return judge_pages(read_table(spark, data_dir, "pages"))
