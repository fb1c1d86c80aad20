"""Web access log: URLs, hosts, hit counts and top URLs per host.

A line is tab-separated ``time, url, client_ip, status, bytes, referer, agent``
with the time written ``yyyyMMddHHmmss``.  URLs are counted verbatim, query
and fragment included.  Hits are counted per URL first and the host is taken
from each distinct URL afterwards, so the host pattern runs once per URL
rather than once per request.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.fields import field, parse_split, rows_where
from eventlens.functions.times import parse_compact_time, report_day
from eventlens.functions.urls import url_host
from eventlens.operators.ranking import top_k_per_group, top_n


def hit_order() -> list:
    """Most hits first; equal hits by URL in binary string order."""
    return [F.col("hits").desc(), F.col("url").asc()]


def urls(lines: DataFrame) -> DataFrame:
    """line_id and url of lines with at least two fields."""
    parsed = parse_split(lines, "line", "\t", lambda p: F.struct(
        field(p, 1).alias("url"), (F.size(p) >= 2).alias("_valid")), ["line_id"])
    return rows_where(parsed, "_valid")


def url_hosts(lines: DataFrame) -> DataFrame:
    """line_id, url and host (null without ``://``) of every line with a url."""
    return urls(lines).withColumn("host", url_host("url"))


def url_hit_counts(lines: DataFrame) -> DataFrame:
    """(url, hits): lines per exact URL text, the empty URL included."""
    return urls(lines).groupBy("url").agg(F.count("*").alias("hits"))


def host_hits(hits: DataFrame, hosts: Sequence[str] | None = None) -> DataFrame:
    """Per-URL hits with their host; URLs without a host are left out."""
    out = hits.withColumn("host", url_host("url")).where(F.col("host").isNotNull())
    if hosts is not None:
        out = out.where(F.col("host").isin(list(hosts)))
    return out


def top_urls_per_host(hits: DataFrame, k: int = 3,
                      hosts: Sequence[str] | None = None) -> DataFrame:
    """(host, url, hits, rank) for the k most visited URLs of each host."""
    ranked = top_k_per_group(host_hits(hits, hosts), ["host"], hit_order(), k)
    return ranked.select("host", "url", "hits", "rank")


def top_urls_overall(hits: DataFrame, n: int = 3) -> DataFrame:
    """(position, url, hits) for the n most visited URLs."""
    return top_n(hits, hit_order(), n).select("position", "url", "hits")


def host_url_lists(hits: DataFrame, k: int = 3) -> DataFrame:
    """(host, urls): each host's top k (url, hits) pairs in rank order.

    The lists are gathered after the top-k cut, so none holds more than k.
    """
    top = top_urls_per_host(hits, k)
    return (top.groupBy("host")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "url", "hits"))).alias("_l"))
            .select("host", F.transform("_l", lambda e: F.struct(
                e["url"].alias("url"), e["hits"].alias("hits"))).alias("urls")))


def host_traffic_summary(hits: DataFrame) -> DataFrame:
    """(host, urls, hits): distinct URLs and total requests per host.

    Regroups the per-URL counts by host; each URL row is distinct already, so
    the URL count is a plain count.
    """
    return (host_hits(hits).groupBy("host")
            .agg(F.count("*").alias("urls"), F.sum("hits").alias("hits")))


def host_error_rates(lines: DataFrame) -> DataFrame:
    """(host, day, requests, errors, error_rate) of lines with a host and a real time.

    An error is a status of exactly three digits that starts with 4 or 5.
    """
    def build(parts):
        return F.struct(url_host(field(parts, 1)).alias("host"),
                        report_day(parse_compact_time(field(parts, 0))).alias("day"),
                        F.coalesce(field(parts, 3).rlike(r"^[45][0-9]{2}\z"), F.lit(False)).alias("error"))

    parsed = parse_split(lines, "line", "\t", build, [])
    rows = rows_where(parsed.withColumn("_valid", F.col("host").isNotNull() & F.col("day").isNotNull()),
                      "_valid")
    counts = rows.groupBy("host", "day").agg(F.count("*").alias("requests"),
                                             F.count_if("error").alias("errors"))
    return counts.withColumn("error_rate", F.col("errors") / F.col("requests"))
