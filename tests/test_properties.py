"""Column rules against plain Python statements of the same rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F


def _host(url):
    at = url.find("://")
    if at < 0:
        return None
    return re.match(r"[^:/?#]*", url[at + 3:]).group(0)


def _ipv4(ip):
    m = re.fullmatch(r"([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})", ip)
    if not m or any(int(g) > 255 for g in m.groups()):
        return None
    a, b, c, d = (int(g) for g in m.groups())
    return a * 16777216 + b * 65536 + c * 256 + d


def _int32(text):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def _column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, v string")
    return {r.i: r.out for r in df.select("i", expr(F.col("v")).alias("out")).collect()}


urls = st.lists(st.sampled_from(list("ab:/?#.8 _|H") + ["://"]), max_size=10).map("".join)
ips = st.one_of(
    st.tuples(*[st.integers(0, 300)] * 4).map(lambda t: ".".join(map(str, t))),
    st.text(alphabet=list("0123456789. -"), max_size=16))
ints = st.one_of(st.integers(-2**33, 2**33).map(str),
                 st.text(alphabet=list("0123456789+- "), max_size=12))


def _game_time(y, mo, d, h, mi, s):
    import datetime as dt
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


stamps = st.tuples(st.integers(2015, 2017), st.integers(0, 13), st.integers(0, 32),
                   st.integers(0, 24), st.integers(0, 60), st.integers(0, 60))


@settings(max_examples=10, deadline=None)
@given(st.lists(stamps, min_size=1, max_size=40))
def test_game_time_matches_calendar(spark, values):
    from eventlens.functions.times import parse_game_time

    texts = [f"{y:04d}年{mo:02d}月{d:02d}日,星期一,{h:02d}:{mi:02d}:{s:02d}"
             for y, mo, d, h, mi, s in values]
    got = _column(spark, texts, parse_game_time)
    assert all(got[i] == _game_time(*v) for i, v in enumerate(values))
