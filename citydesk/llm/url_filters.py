"""Allow or block web pages by rules on their address, and by the links between hosts where no rule fits.

Rules name a host (with all its subdomains) and the start of a path; the
longest one that fits decides. For other pages the host decides: trust spreads
from hosts whose pages the rules all allow to the hosts they link to
(personalised PageRank), distrust from hosts whose pages are all blocked back
to the hosts that link to them. A host with more distrust than trust is
blocked. All steps are joins and aggregations over host links, which are
summed per pair of hosts first, so a host with very many pages or links is
reduced where its rows are read.

Defined results: a null address, or one without ``://``, has an empty host and
path, fits no rule and is allowed; null pages have no links; a repeated row is
judged each time; other columns are not read.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.sources.tables import materialize, read_table


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]
DAMPING = 0.85
STEPS = 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host of every absolute link in a page.
LINKED_HOST = r"""(?i)\bhref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_and_path(url: str) -> tuple[F.Column, F.Column]:
    """The lower-case host and the path of an address column."""
    scheme = F.substring_index(F.col(url), "://", 1)
    rest = F.coalesce(F.expr(f"substring(`{url}`, length(substring_index(`{url}`, '://', 1)) + 4)"), F.lit(""))
    rest = F.when(scheme == F.col(url), "").otherwise(rest)
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def fitting_rule(rules: list[Rule]) -> F.Column:
    """The longest rule that fits columns host and path, as a struct of rule and verdict (null if none does)."""
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    ]
    none = F.lit(None).cast("struct<rule:string,verdict:string>")
    return F.coalesce(*fits, none)


def host_links(pages: DataFrame) -> DataFrame:
    """Directed steps (kind, host, to, share): trust follows links, distrust goes against them."""
    linked = F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINKED_HOST), F.lit(1))))
    pairs = (
        pages.select("host", linked.alias("to"))
        .select("host", F.translate("to", UPPER, LOWER).alias("to"))
        .filter((F.col("host") != F.col("to")) & (F.col("host") != ""))
        .groupBy("host", "to")
        .agg(F.count("*").alias("links"))
    )
    pairs = materialize(pairs, "host-links")
    both = pairs.select(F.lit("trust").alias("kind"), "host", "to", "links").unionByName(
        pairs.select(F.lit("distrust").alias("kind"), F.col("to").alias("host"), F.col("host").alias("to"), "links")
    )
    totals = both.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    shares = both.join(totals, ["kind", "host"]).select("kind", "host", "to", (F.col("links") / F.col("total")).alias("share"))
    return materialize(shares, "host-links")


def propagate(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """Score per kind and host after ``STEPS`` damped steps along the links, starting anew at the seeds."""
    start = seeds.withColumn("score", F.lit(1 - DAMPING))
    scores = start
    if links.isEmpty():
        return scores
    for _ in range(STEPS):
        moved = scores.join(links, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score")
        )
        scores = materialize(start.unionByName(moved).groupBy("kind", "host").agg(F.sum("score").alias("score")), "ranks")
    return scores


def judge_pages(
    pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """id, host, path, rule and verdict of every page."""
    host, path = host_and_path("url")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = rows.select("id", host.alias("host"), path.alias("path"), "html")
    ruled = rows.drop("html").withColumn("fit", fitting_rule(rules))
    count = {v: F.count_if(F.col("fit.verdict") == v) for v in ("allow", "block")}
    hosts = ruled.groupBy("host").agg(F.count("*").alias("pages"), *[c.alias(v) for v, c in count.items()])
    seeds = hosts.select(
        F.when(F.col("allow") == F.col("pages"), "trust").when(F.col("block") == F.col("pages"), "distrust").alias("kind"),
        "host",
    ).filter("kind is not null")
    scores = propagate(materialize(seeds, "seeds"), host_links(rows))
    blocked = (
        scores.groupBy("host")
        .agg(F.sum(F.when(F.col("kind") == "distrust", F.col("score")).otherwise(-F.col("score"))).alias("distrust"))
        .filter("distrust > 0")
        .select("host", F.lit("block").alias("by_links"))
    )
    return ruled.join(blocked, "host", "left").select(
        "id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "by_links", F.lit("allow")).alias("verdict"),
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict."""
    return judge_pages(read_table(spark, folder, "pages"), RULES).withColumnRenamed("id", "page_id")
