"""Jobs over the web access log: hit counts and top URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import agents, web
from eventlens.session import new_work_dir
from eventlens.sinks.files import save_durably
from eventlens.sources.tables import read_table

TOP_K = 3
FOLDER_K = 2
OVERALL_N = 3
LISTED_HOSTS = ["www.moonforge.example", "bbs.moonforge.example", "pay.moonforge.example"]


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_access").select("line_id", "line")


def hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.url_hit_counts(access_lines(spark, data_dir))


def url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.url_hosts(access_lines(spark, data_dir))


def url_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_counts(spark, data_dir)


def top_urls_per_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most visited URLs of every host, stored as a table."""
    top = web.top_urls_per_host(hit_counts(spark, data_dir), TOP_K)
    return save_durably(top, new_work_dir(spark, "top_urls_per_host"))


def top_urls_listed_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.top_urls_per_host(hit_counts(spark, data_dir), TOP_K, LISTED_HOSTS)


def top_urls_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.top_urls_overall(hit_counts(spark, data_dir), OVERALL_N)


def host_url_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.host_url_lists(hit_counts(spark, data_dir), TOP_K)


def host_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return web.host_traffic_summary(hit_counts(spark, data_dir))


def url_hits_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per URL saved durably; the result is read from the saved table."""
    return save_durably(hit_counts(spark, data_dir), new_work_dir(spark, "url_hits"))


def top_urls_host_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each host's two most visited URLs, one output folder per host.

    The folder column is a copy of the host, so the stored rows keep the exact
    host text even where a folder name cannot (an empty host).  Rows are
    grouped by host before writing, so each folder gets one file.
    """
    path = new_work_dir(spark, "top_urls_host_folders")
    top = web.top_urls_per_host(hit_counts(spark, data_dir), FOLDER_K)
    (top.withColumn("folder", F.col("host")).repartition("folder")
     .write.partitionBy("folder").parquet(path))
    return (spark.read.schema("host string, url string, hits bigint, rank int, folder string")
            .parquet(path).select("host", "url", "hits", "rank"))


def host_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests answered with an error, per host and day."""
    return web.host_error_rates(access_lines(spark, data_dir))


def map_partition_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client family of every request, classified with one setup per partition."""
    return agents.agent_families(access_lines(spark, data_dir))


def agent_family_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per client family."""
    return agents.family_counts(map_partition_batches(spark, data_dir))


# DuckDB statements over the raw tables, used to test the jobs above.

URL_HOSTS_SQL = """
WITH u AS (
  SELECT line_id, string_split(line, chr(9)) AS f FROM web_access
)
SELECT line_id, f[2] AS url,
       CASE WHEN strpos(f[2], '://') > 0
            THEN regexp_extract(f[2][strpos(f[2], '://') + 3:], '^[^:/?#]*') END AS host
FROM u WHERE len(f) >= 2
"""

URL_HIT_COUNTS_SQL = f"""
SELECT url, COUNT(*) AS hits FROM ({URL_HOSTS_SQL}) GROUP BY url
"""

_HOST_HITS_SQL = f"""
SELECT host, url, COUNT(*) AS hits FROM ({URL_HOSTS_SQL}) WHERE host IS NOT NULL
GROUP BY host, url
"""

TOP_URLS_PER_HOST_SQL = f"""
SELECT host, url, hits, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS INTEGER) AS rank
  FROM ({_HOST_HITS_SQL})) WHERE rank <= 3
"""

TOP_URLS_HOST_FOLDERS_SQL = TOP_URLS_PER_HOST_SQL.replace("rank <= 3", "rank <= 2")

TOP_URLS_LISTED_HOSTS_SQL = TOP_URLS_PER_HOST_SQL.replace(
    "WHERE rank <= 3",
    "WHERE rank <= 3 AND host IN "
    "('www.moonforge.example', 'bbs.moonforge.example', 'pay.moonforge.example')")

TOP_URLS_OVERALL_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY hits DESC, url) AS INTEGER) AS position, url, hits
FROM ({URL_HIT_COUNTS_SQL}) ORDER BY hits DESC, url LIMIT 3
"""

HOST_TRAFFIC_SUMMARY_SQL = f"""
SELECT host, COUNT(DISTINCT url) AS urls, COUNT(*) AS hits FROM ({URL_HOSTS_SQL})
WHERE host IS NOT NULL GROUP BY host
"""

HOST_URL_LISTS_SQL = f"""
SELECT host, list(struct_pack(url := url, hits := hits) ORDER BY rank) AS urls
FROM ({TOP_URLS_PER_HOST_SQL}) GROUP BY host
"""

AGENT_FAMILY_COUNTS_SQL = """
WITH a AS (SELECT string_split(line, chr(9)) AS f FROM web_access),
g AS (SELECT f[7] AS agent FROM a)
SELECT CASE WHEN agent IS NULL OR agent = '-' THEN NULL
            WHEN regexp_matches(agent, '^GameClient/') THEN 'game_client'
            WHEN regexp_matches(agent, '^(curl|Wget|python-requests)/') THEN 'command_line'
            WHEN regexp_matches(agent, '(?i)(bot|spider|crawl)') THEN 'crawler'
            WHEN regexp_matches(agent, '^Mozilla/') THEN 'browser'
            ELSE 'other' END AS family,
       COUNT(*) AS requests
FROM g GROUP BY 1
"""

HOST_ERROR_RATES_SQL = """
WITH u AS (SELECT string_split(line, chr(9)) AS f FROM web_access),
r AS (
  SELECT CASE WHEN strpos(f[2], '://') > 0
              THEN regexp_extract(f[2][strpos(f[2], '://') + 3:], '^[^:/?#]*') END AS host,
         try_strptime(CASE WHEN regexp_matches(f[1], '^[0-9]{14}$') THEN f[1] END,
                      '%Y%m%d%H%M%S') AS t,
         COALESCE(regexp_matches(f[4], '^[45][0-9][0-9]$'), false) AS error
  FROM u)
SELECT host, CAST(t AS DATE) AS day, COUNT(*) AS requests, COUNT(*) FILTER (error) AS errors,
       COUNT(*) FILTER (error) / COUNT(*) AS error_rate
FROM r WHERE host IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
"""
