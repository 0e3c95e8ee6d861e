"""URL filter: explicit rules first, then a learnt tree of path templates.

The tree groups the paths of a host by template.  Numbers and other segments
that vary freely become ``*``.  URLs that a rule decides are the labels.  Each
node of the tree knows how many labelled URLs below it are blocked.

Branches with the same path on different hosts are merged unless they differ:
from the root down, the share of blocked URLs is first that of the path on all
hosts, and a host's own branch keeps its own share only if it differs from that
beyond chance.  So what is known of ``/ads/`` on some hosts counts on hosts
without any label.  A template is blocked when its smoothed share reaches PURITY.

URLs are reduced to distinct paths with counts before anything is grouped, so
a host that holds most pages costs no more than its distinct templates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A segment varies freely if its parent has more than this many different ones and it is rare there.
CHILDREN = 32
RARE = 0.02
#: Labelled URLs that a parent's share counts for in each branch.
PRIOR = 4.0
#: Standard errors by which a branch must differ from what is known so far to keep its own share.
DIFFERENT = 2.0
#: Smoothed share of blocked URLs from which a template is blocked.
PURITY = 0.8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null or without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest of ``rules`` (host, path, verdict) that fits; null if none does.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    rule = verdict = F.lit(None).cast("string")
    for own, start, says in sorted(rules, key=lambda r: (len(r[0]) + len(r[1]), r)):
        fits = ((host == own) | F.endswith(host, F.lit("." + own))) & F.startswith(path, F.lit(start))
        rule = F.when(fits, F.lit(own + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def path_templates(paths: DataFrame) -> DataFrame:
    """Replace freely varying segments by ``*``.

    ``paths`` has ``host``, ``segments`` and the counts ``n``, ``labelled`` and
    ``blocked``.  Adds ``template``, an array with the host first.
    """
    parts = (paths.select("host", "segments", "n", F.posexplode("segments").alias("at", "segment"))
             .withColumn("parent", F.xxhash64("host", F.slice("segments", 1, F.col("at")))))
    seen = parts.groupBy("parent", "segment").agg(F.sum("n").alias("held"))
    around = seen.groupBy("parent").agg(F.count(F.lit(1)).alias("children"), F.sum("held").alias("all"))
    free = (seen.join(around, "parent").filter((F.col("children") > CHILDREN) & (F.col("held") < RARE * F.col("all")))
            .select("parent", "segment", F.lit("*").alias("star")))
    rebuilt = (parts.join(free, ["parent", "segment"], "left")
               .groupBy("host", "segments")
               .agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("star", "segment").alias("name"))))
                    .alias("named")))
    template = F.concat(F.array("host"), F.coalesce("named.name", F.array().cast("array<string>")))
    return paths.join(rebuilt, ["host", "segments"], "left").withColumn("template", template).drop("named")


def template_purity(templates: DataFrame) -> DataFrame:
    """Smoothed share of blocked URLs per ``template``, from the root of the tree down."""
    distinct = (templates.groupBy("template")
                .agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")))
    every = distinct.agg(F.coalesce(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(0.0))).scalar()
    depths = F.sequence(F.lit(0), F.size("template") - 1)
    # a path on all hosts, then the same path on this host
    path = F.slice("template", 2, F.col("depth"))
    host = F.when(F.col("own"), F.element_at("template", 1))
    nodes = (distinct.withColumn("depth", F.explode(depths))
             .withColumn("own", F.explode(F.array(F.lit(False), F.lit(True)))).filter("own or depth > 0")
             .withColumn("node", F.xxhash64("depth", "own", host, path)))
    counts = (nodes.groupBy("node").agg(F.sum("labelled").cast("double").alias("labelled"),
                                        F.sum("blocked").cast("double").alias("blocked")))
    chains = (nodes.select("template", "depth", "own", "node").join(counts, "node").groupBy("template")
              .agg(F.sort_array(F.collect_list(F.struct("depth", "own", "labelled", "blocked"))).alias("chain")))

    def step(share: Column, node: Column) -> Column:
        own = node["blocked"] / node["labelled"]
        chance = F.sqrt((share * (1 - share) + 0.01) / node["labelled"])
        smoothed = (node["blocked"] + PRIOR * share) / (node["labelled"] + PRIOR)
        return F.when((node["labelled"] > 0) & (F.abs(own - share) > DIFFERENT * chance), smoothed).otherwise(share)

    return (chains.withColumn("every", every)
            .select("template", F.aggregate("chain", F.col("every"), step).alias("purity")))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Host, path, fitting rule and verdict of every URL.

    ``pages`` needs ``page_id`` and ``url``; ``rules`` are (host, path, "allow"
    or "block").  Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none
    fits), ``verdict`` and ``blocked_share`` of the URL's template.

    A null URL or one without ``://`` has an empty host and path and is judged
    like any other.  Repeated rows are judged alike.  Without any labelled URL
    everything that no rule blocks is allowed.  Other columns are ignored.
    """
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    plain = F.regexp_replace("path", r"[0-9]+", "*")
    segments = F.filter(F.split(plain, "/"), lambda s: s != "")
    urls = urls.withColumns({"rule": rule, "says": says, "segments": segments})
    paths = urls.groupBy("host", "segments").agg(
        F.count(F.lit(1)).alias("n"), F.count("says").alias("labelled"),
        F.count(F.when(F.col("says") == "block", 1)).alias("blocked"))
    templates = path_templates(paths)
    judged = templates.join(template_purity(templates), "template").select("host", "segments", "purity")
    learnt = F.when(F.col("purity") >= PURITY, "block").otherwise("allow")
    return (urls.join(judged, ["host", "segments"], "left")
            .select("page_id", "host", "path", "rule", F.coalesce("says", learnt).alias("verdict"),
                    F.col("purity").alias("blocked_share")))
