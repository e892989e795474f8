"""Judging web addresses by rules and by a tree of path templates learned for each host.

The tree's branches are the segments of a host's paths.  Where a place holds many values
with few pages each, they become one wildcard; branches whose share of blocked pages does
not differ from that of their parent's are judged together with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litspark.llm.storage import stored

#: Path segments that are looked at one by one; deeper ones follow 2, 4, 8 and so on at a time.
SINGLE = 4

#: A place with more values than this, each of fewer pages than that on average, is a wildcard.
WILDCARD_VALUES, WILDCARD_PAGES = 3, 20

#: Pages that the prior counts for, and the smoothed share of blocked pages from which a template is rejected.
PRIOR_PAGES, REJECTED = 5.0, 0.5

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """The part after ``://`` up to a slash, question mark or hash; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), _CAPITALS, _SMALL)


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (a host and the start of a path) that fits; null if none does.

    A rule fits its host and all subdomains.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        own, slash, start = rule.partition("/")
        inside = (host == own) | F.endswith(host, F.lit("." + own))
        fits = F.when(inside & F.startswith(path, F.lit(slash + start)), F.lit(rule)).otherwise(fits)
    return fits


def with_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` and its ``parent`` to rows with host and path; the whole path counts, however deep."""
    rows = pages.withColumn("segments", F.split(F.regexp_replace("path", "^/", ""), "/"))
    deepest = rows.agg(F.max(F.size("segments"))).first()[0] or 0
    rows = rows.withColumns({"template": F.lit(""), "parent": F.lit("")})
    at, width = 0, 1
    while at < deepest:
        segment = F.when(F.size("segments") > at, F.array_join(F.slice("segments", at + 1, width), "/"))
        values = rows.where(segment.isNotNull()).groupBy("host", "template").agg(F.approx_count_distinct(segment).alias("values"), F.count("*").alias("n"))
        wild = values.where((F.col("values") > WILDCARD_VALUES) & (F.col("n") < F.col("values") * WILDCARD_PAGES))
        wild = stored(wild.select("host", "template", F.lit(True).alias("wild")), "url-wildcards")
        branch = F.concat_ws("/", "template", F.when(F.col("wild"), "*").otherwise(segment))
        rows = rows.join(wild, ["host", "template"], "left").withColumns(
            {"parent": F.when(segment.isNull(), F.col("parent")).otherwise(F.col("template")), "template": F.when(segment.isNull(), F.col("template")).otherwise(branch)}
        )
        rows = rows.drop("wild")
        at, width = at + width, 1 if at + width < SINGLE else 2 * width
    return rows.drop("segments")


def rejected_templates(pages: DataFrame) -> DataFrame:
    """(host, template) whose smoothed share of blocked pages is REJECTED or more.

    ``pages`` has host, template, parent and ``blocked``; rows where it is null tell nothing.
    Branches within two standard errors of their siblings' common share are merged and
    judged by that share.  A template without a labelled page is not rejected.
    """
    labelled = pages.where("blocked is not null").groupBy("host", "parent", "template")
    own = stored(labelled.agg(F.count("*").alias("n"), F.count_if("blocked").alias("bad")), "url-templates")
    common = own.groupBy("host", "parent").agg(F.sum("n").alias("all_n"), F.sum("bad").alias("all_bad"))
    prior = own.agg(F.sum("bad") / F.sum("n")).first()[0] or 0.0
    share = F.col("all_bad") / F.col("all_n")
    alike = F.abs(F.col("bad") / F.col("n") - share) <= 2 * F.sqrt(share * (1 - share) / F.col("n"))
    purity = lambda bad, n: (F.col(bad) + PRIOR_PAGES * prior) / (F.col(n) + PRIOR_PAGES)
    return (
        own.join(stored(common, "url-branches"), ["host", "parent"])
        .where(F.when(alike, purity("all_bad", "all_n")).otherwise(purity("bad", "n")) >= REJECTED)
        .select("host", "template")
        .distinct()
    )


def judge(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url") -> DataFrame:
    """Per row: key, host, path, the rule that fits and the verdict, allow or block.

    ``rules`` maps each rule to its verdict.  Pages that no rule fits are judged by their
    path template, which learns from those that one fits; a template without blocked pages
    is allowed.  A null address, or one without ``://``, has an empty host and path.
    """
    rows = pages.select(F.col(key).alias("key"), host(F.col(url)).alias("host"), path(F.col(url)).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None).cast("map<string,string>")
    rows = rows.withColumn("verdict", F.element_at(verdicts, F.col("rule")))
    rows = stored(with_templates(rows.withColumn("blocked", F.col("verdict") == "block")), "url-pages")
    rejected = stored(rejected_templates(rows).withColumn("rejected", F.lit("block")), "url-rejected")
    return rows.join(rejected, ["host", "template"], "left").select(
        F.col("key").alias(key), "host", "path", "rule", F.coalesce("verdict", "rejected", F.lit("allow")).alias("verdict"), "template"
    )
