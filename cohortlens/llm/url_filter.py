"""Judge URLs by pattern rules without running every pattern on every URL.

A rule is indexed by the rarest of its literal tokens, counted over the URLs
themselves.  A URL's own tokens fetch the rules that could match, and only
those run their regular expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Above this number of rules Spark chooses the join itself.
BROADCAST_RULES = 100_000


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a host and the start of a path.

    ``*`` stands for any characters, a final ``$`` for the end of the path.  The
    rule also fits all subdomains.  Rules of a higher ``rank`` win, then
    longer ones.
    """

    pattern: str
    verdict: str
    rank: int = 1

    def regex(self) -> str:
        body = ".*".join(map(re.escape, self.pattern.removesuffix("$").split("*"))) + "$" * self.pattern.endswith("$")
        return f"^{body}" if self.pattern.startswith("*") else rf"^(?:[^/]*\.)?{body}"

    def tokens(self) -> list[str]:
        """Runs of letters and digits that every matching URL has as whole runs."""
        fixed = re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", self.pattern)
        return sorted(set(fixed)) or [""]


# Pages that hold no text worth keeping, by the usual names of their paths.
DEFAULT_RULES = [
    *(UrlRule(f"*/{name}/", "block", 0) for name in
      ("casino", "porn", "xxx", "viagra", "login", "signin", "signup", "cart", "checkout", "wp-admin", "cgi-bin")),
    *(UrlRule(f"*.{name}$", "block", 0) for name in ("jpg", "jpeg", "png", "gif", "zip", "exe", "mp3", "mp4", "css", "js")),
]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: list[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``rank`` of the winning rule.

    They replace columns of the same names.  Where no rule fits, ``rule`` and
    ``rank`` are NULL and ``verdict`` is ``default``; so it is for a NULL url
    and one without ``://``, whose host and path are empty.  Of equal rules that
    disagree, the verdict that comes first in the alphabet holds.
    """
    added = ("host", "path", "rule", "verdict", "rank")
    own = [c for c in pages.columns if c not in added]
    urls = pages.select(F.col(f"`{url_col}`").alias("_url")).where("_url IS NOT NULL").distinct()
    target = F.concat(url_host(F.col("_url")), url_path(F.col("_url")))
    words = F.array_distinct(F.concat(F.split(target, "[^A-Za-z0-9]+"), F.array(F.lit(""))))
    tokens = urls.select("_url", target.alias("_target"), F.explode(words).alias("token"))

    few = F.broadcast if len(rules) <= BROADCAST_RULES else lambda df: df
    table = pages.sparkSession.createDataFrame(
        [(r.pattern, r.verdict, r.rank, r.regex(), r.tokens()) for r in rules],
        "rule string, verdict string, rank int, regex string, tokens array<string>").distinct()
    by_token = table.select("rule", "verdict", "rank", "regex", F.explode("tokens").alias("token"))
    counts = tokens.join(few(by_token.select("token").distinct()), "token").groupBy("token").count()
    index = (by_token.join(counts, "token", "left").groupBy("rule", "verdict", "rank", "regex")
             .agg(F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token")))

    matches = tokens.join(few(index), "token").where(F.expr("_target RLIKE regex"))
    best = matches.groupBy("_url").agg(F.min(F.struct(
        (-F.col("rank")).alias("a"), (-F.length("rule")).alias("b"), "rule", "verdict", "rank")).alias("_best"))
    joined = (pages.select(F.struct(*(F.col(f"`{c}`") for c in own)).alias("_own"), F.col(f"`{url_col}`").alias("_url"))
              .join(best, "_url", "left"))
    return joined.select(
        *(F.col("_own").getField(c).alias(c) for c in own),
        url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"), F.col("_best.rank").alias("rank"))


HOST_RULES = [UrlRule("com/", "allow"), UrlRule("example.com/en/", "block"), UrlRule("www.example.com/en/", "allow"),
              UrlRule("net/es/", "block"), UrlRule("net/fr/", "block")]


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every page by rules for hosts, then by the usual names of textless pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    judged = filter_urls(pages, HOST_RULES + DEFAULT_RULES)
    return judged.select("page_id", "host", "path", F.when(F.col("rank") > 0, F.col("rule")).alias("rule"), "verdict")
