"""URL lists and revisits on small made-up captures."""

import datetime as dt

from pyspark.sql import functions as F

from pulsegrid.llm.revisits import resolve_revisits
from pulsegrid.llm.url_lists import filter_captures
from pulsegrid.llm.urls import canonical


def day(n, micro=0):
    return dt.datetime(2024, 1, n, microsecond=micro, tzinfo=dt.timezone.utc)


def test_captures_meet_the_list_of_their_day(spark):
    changes = spark.createDataFrame(
        [("Example.com", "spam", day(5), True), ("example.com", "spam", day(9), False), ("other.org/a", "adult", day(1), True), (None, "x", day(1), True)],
        "entry string, category string, changed_at timestamp, listed boolean",
    )
    cases = [("http://a.example.com/x", 4, False), ("http://a.example.com/x", 5, True), ("http://a.example.com/x", 9, False),
             ("http://notexample.com/", 6, False), ("https://other.org/a/b?q=1", 2, True), ("https://other.org/ab", 2, False),
             ("https://x.other.org/a", 2, False), (None, 6, False), ("no url", 6, False)]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(cases)], "page_id int, url string, fetched_at timestamp")
    found = {r.page_id: r.blocked for r in filter_captures(captures, changes).collect()}
    assert found == {i: blocked for i, (*_, blocked) in enumerate(cases)}


def test_one_spelling_per_page(spark):
    same = ["http://www.A.com:80/x//y/?b=2&a=1#top", "https://a.com/x/y?a=1&b=2", "https://user@a.com./x/y/?a=1&b=2"]
    rows = spark.createDataFrame([(u,) for u in same], "u string").select(canonical(F.col("u"))).distinct().collect()
    assert len(rows) == 1


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://a.com/", day(1), 200, {"ETag": '"1"', "Content-Type": "t"}, "one"),
        (2, "http://a.com", day(3), 200, {"ETag": '"2"', "Date": "old", "X": "kept"}, "two"),
        (3, "https://a.com/", day(2), 304, {"etag": 'W/"1"'}, None),
        (4, "https://a.com/", day(4), 304, {"Date": "new", "Etag": '"2"', "Content-Type": "no"}, None),
        (5, "https://a.com/", day(5), 304, {"etag": '"9"'}, None),
        (6, "https://b.com/", day(5), 304, None, None),
        (7, "https://a.com/", day(1), 304, {}, None),
        (8, None, day(5), 304, {}, None),
    ]
    df = spark.createDataFrame(rows, "record_id int, url string, fetched_at timestamp, status int, headers map<string,string>, body string")
    found = {r.record_id: r for r in resolve_revisits(df).collect()}
    assert {i: (r.outcome, r.source_id, r.body) for i, r in found.items()} == {
        3: ("resolved", 1, "one"), 4: ("resolved", 2, "two"), 5: ("changed", 2, None),
        6: ("missing", None, None), 7: ("missing", None, None), 8: ("missing", None, None),
    }
    assert found[4].headers == {"date": "new", "etag": '"2"', "x": "kept"}
    assert resolve_revisits(df.where("false")).count() == 0
