"""Judge URLs by rules for hosts and paths, with a sort-merge range join.

Host labels are reversed (``com.example.shop``), so that a host and all its
subdomains form one interval of keys.  Rules and URLs are sorted by key and cut
into ranges of about equal size; a sweep through a range keeps the rules whose
intervals are open on a stack.  Rules that reach into later ranges go to each of
them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.tables import read_table

# Hosts and paths that are judged unless a caller brings its own table of rules.
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
DEFAULT_VERDICT = "allow"
URLS_PER_RANGE = 200_000
SAMPLED_KEYS = 50_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path; both empty for null and without ``://``."""
    whole = F.coalesce(url, F.lit(""))
    rest = F.regexp_extract(whole, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    """Reversed labels, each closed by a character below all others, so subdomains follow their host at once."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "\x01"), F.lit("\x01"))


def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Give each URL of one sorted range its longest fitting rule; rules come before URLs of the same key."""
    stack: list[tuple[str, str, str, str]] = []
    for batch in batches:
        rules, verdicts = [], []
        for key, is_url, host, path, verdict in zip(batch.key, batch.is_url, batch.host, batch.path, batch.verdict, strict=True):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                stack.append((key, host, path, verdict))
                continue
            fitting = [rule for rule in stack if path.startswith(rule[2])]
            best = max(fitting, key=lambda r: (len(r[1]) + len(r[2]), len(r[1]), r[3]), default=None)
            rules.append(best and best[1] + best[2])
            verdicts.append(best and best[3])
        out = batch[batch.is_url][["page_id", "host", "path"]]
        if len(out):
            yield out.assign(rule=rules, verdict=verdicts)


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, ...): page_id, host, path, rule, verdict.

    ``rules`` holds host, path and verdict (allow or block).  A rule fits its host
    and all subdomains if the URL's path starts with the rule's; the longest host
    and path win, then the longer host, then block.  URLs without a fitting rule
    get a null rule and ``allow``.  Rules with a null are left out.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("key", host_key(F.col("host")))
    # A tail of its own for each URL lets a host with very many pages spread over ranges.
    urls = urls.withColumn("place", F.concat("key", F.hex(F.xxhash64("page_id", "path")))).withColumn("is_url", F.lit(True))
    count = urls.count()
    ranges = -(-count // URLS_PER_RANGE) if count else 1
    share = min(1.0, SAMPLED_KEYS / max(count, 1))
    sampled = sorted(r.place for r in urls.where(F.pmod(F.xxhash64("place"), F.lit(1 << 20)) < share * (1 << 20)).select("place").collect())
    cuts = [sampled[len(sampled) * k // ranges] for k in range(1, ranges)] if sampled else []

    def first_range(place: Column) -> Column:
        return F.size(F.filter(F.lit(cuts).cast("array<string>"), lambda cut: cut <= place))

    known = rules.dropna(subset=["host", "path", "verdict"]).select("host", "path", "verdict").withColumn("key", host_key(F.lower("host")))
    reached = F.sequence(first_range(F.col("key")), first_range(F.concat("key", F.lit("\U0010ffff"))))
    known = known.select(F.explode(reached).alias("range"), "key", "host", "path", "verdict", F.lit(False).alias("is_url"))
    both = urls.withColumn("range", first_range(F.col("place"))).drop("place").unionByName(known, allowMissingColumns=True)
    dealt = both.repartition(max(1, len(cuts) + 1), "range").sortWithinPartitions("range", "key", "is_url")
    # Ids pass as text: rules have none, and pandas would turn the others into doubles.
    judged = dealt.select("key", "is_url", "host", "path", "verdict", F.col("page_id").cast("string")).mapInPandas(
        sweep, "page_id string, host string, path string, rule string, verdict string")
    return judged.select(F.col("page_id").cast(pages.schema["page_id"].dataType), "host", "path", "rule",
                         F.coalesce("verdict", F.lit(DEFAULT_VERDICT)).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the URL of every row of ``pages``."""
    return judge_urls(read_table(spark, tables_dir, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))
