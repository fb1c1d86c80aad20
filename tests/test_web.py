"""Web access log jobs against DuckDB statements, plans and URL edge cases."""

from __future__ import annotations

import pytest

from eventlens.operators import web
from eventlens.plans import web as web_jobs
from tests.compare import assert_same_rows, duck

CASES = [
    (web_jobs.host_error_rates, web_jobs.HOST_ERROR_RATES_SQL),
    (web_jobs.url_hosts, web_jobs.URL_HOSTS_SQL),
    (web_jobs.url_hit_counts, web_jobs.URL_HIT_COUNTS_SQL),
    (web_jobs.url_hits_checkpointed, web_jobs.URL_HIT_COUNTS_SQL),
    (web_jobs.top_urls_per_host, web_jobs.TOP_URLS_PER_HOST_SQL),
    (web_jobs.top_urls_listed_hosts, web_jobs.TOP_URLS_LISTED_HOSTS_SQL),
    (web_jobs.top_urls_host_folders, web_jobs.TOP_URLS_HOST_FOLDERS_SQL),
    (web_jobs.top_urls_overall, web_jobs.TOP_URLS_OVERALL_SQL),
    (web_jobs.host_traffic_summary, web_jobs.HOST_TRAFFIC_SUMMARY_SQL),
    (web_jobs.host_url_lists, web_jobs.HOST_URL_LISTS_SQL),
    (web_jobs.agent_family_counts, web_jobs.AGENT_FAMILY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_duckdb(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


# URLs, hosts and client addresses below are made up for the tests.


def _lines(spark, urls):
    rows = [(i, f"20160301000000\t{u}\t1.2.3.4") for i, u in enumerate(urls)]
    rows.append((len(rows), "20160301000000"))   # no url field
    return spark.createDataFrame(rows, "line_id long, line string")


def test_host_rules(spark):
    lines = _lines(spark, ["http://A.example:8080/x?q=1#f", "a.example/x", "",
                           "https://b.example/sp ace|x", "http://c_d.example#top",
                           "ftp://e.example?x", "http://x.example/p://y"])
    got = {r.url: r.host for r in web.url_hosts(lines).collect()}
    assert got == {"http://A.example:8080/x?q=1#f": "A.example", "a.example/x": None,
                   "": None, "https://b.example/sp ace|x": "b.example",
                   "http://c_d.example#top": "c_d.example", "ftp://e.example?x": "e.example",
                   "http://x.example/p://y": "x.example"}


def test_ties_break_on_url_and_k_caps_rows(spark):
    urls = ["http://h/b"] * 2 + ["http://h/a"] * 2 + ["http://h/c"] * 2 + ["http://h/d"]
    top = web.top_urls_per_host(web.url_hit_counts(_lines(spark, urls)), 3)
    got = [(r.url, r.hits, r.rank) for r in top.orderBy("rank").collect()]
    assert got == [("http://h/a", 2, 1), ("http://h/b", 2, 2), ("http://h/c", 2, 3)]


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    plan = web.top_urls_per_host(web_jobs.hit_counts(spark, sf001), 3)._jdf \
        .queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_overall_order_and_positions(spark):
    urls = ["http://h/b"] * 3 + ["http://h/a"] * 3 + ["http://g/z"] * 5 + ["x"]
    got = [(r.position, r.url, r.hits) for r in
           web.top_urls_overall(web.url_hit_counts(_lines(spark, urls)), 3).orderBy("position").collect()]
    assert got == [(1, "http://g/z", 5), (2, "http://h/a", 3), (3, "http://h/b", 3)]


def test_text_lines_and_delimited_fields(spark, tmp_path):
    from eventlens.sources.text import read_delimited, read_lines

    (tmp_path / "a.log").write_text("x\thttp://h/1\n\ny\thttp://h/2|z\n", encoding="utf-8")
    (tmp_path / "b.log").write_text("w\t\n", encoding="utf-8")
    lines = sorted((r.file, r.line) for r in read_lines(spark, str(tmp_path)).collect())
    assert lines == [("a.log", ""), ("a.log", "x\thttp://h/1"), ("a.log", "y\thttp://h/2|z"),
                     ("b.log", "w\t")]
    fields = sorted((r.time, r.url) for r in read_delimited(
        spark, str(tmp_path), "\t", {"time": 0, "url": 1}).collect())
    assert fields == [("", None), ("w", ""), ("x", "http://h/1"), ("y", "http://h/2|z")]


def test_error_rate_counts_only_three_digit_codes(spark):
    from eventlens.operators.web import host_error_rates

    # Made-up requests: two errors, an odd status, a success and a bad time.
    rows = [f"{t}\thttp://a.example/x\t1.2.3.4\t{status}" for t, status in [
        ("20160305101010", "404"), ("20160305111111", "503"), ("20160305121212", "4040"),
        ("20160305131313", "200"), ("20160399131313", "500")]]
    lines = spark.createDataFrame(list(enumerate(rows)), "line_id long, line string")
    got = host_error_rates(lines).collect()
    assert [(r.host, str(r.day), r.requests, r.errors, r.error_rate) for r in got] == [
        ("a.example", "2016-03-05", 4, 2, 0.5)]
