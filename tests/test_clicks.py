import gzip
import os

import pytest
from pyspark.sql import functions as F

from hostlens.functions.urls import url_accepted, url_host
from hostlens.operators import clicks as ops
from hostlens.plans import click_stats as cs
from hostlens.sources.click_days import add_click_days, counted_days, stored_click_counts, write_daily_counts
from hostlens.sources.clicks import read_click_files, read_click_log
from tests.compare import rows_of

# Made-up click lines for the tests: (times repeated, raw line).
GOLDEN_LINES = [
    (2, "cats\thttp://a.com/1"),
    (1, "cats\thttps://u:p@a.com:8080/2?x=1"),
    (3, "dogs\thttp://a.com/3"),
    (1, "ants\thttp://a.com/a b"),
    (1, "cats\thttp://www.a.com/"),
    (1, "cats\thttp://A.com/"),
    (2, "apple\thttp://b.com/"),
    (2, "Zebra\thttp://b.com/x\textra"),
    (2, "погода\thttp://пример.рф/"),
    (1, "\thttp://c.com/"),
    (1, "local\tfile:///tmp/x"),
    (1, 'say "hi" \thttp://d.com/'),
    (1, "bad\ta.com/x"),
    (1, "bad\tfoo://a.com/"),
    (1, "notab"),
]

GOLDEN_REPORT = {
    0: [
        ("", "local", 1),
        ("A.com", "cats", 1),
        ("a.com", "cats", 3),
        ("b.com", "Zebra", 2),
        ("c.com", "", 1),
        ("d.com", 'say "hi" ', 1),
        ("www.a.com", "cats", 1),
        ("пример.рф", "погода", 2),
    ],
    3: [("a.com", "cats", 3)],
    4: [],
}


def golden_log(spark):
    rows = []
    for i, (times, line) in enumerate(GOLDEN_LINES):
        day = "2026-08-01" if i % 2 else "2026-08-02"
        rows += [(day, "part-000.gz", line, None)] * times
    return spark.createDataFrame(rows, "log_day string, file_name string, line string, click_time timestamp_ntz").withColumn(
        "log_day", F.to_date("log_day")
    )


@pytest.mark.parametrize("threshold", [0, 3, 4])
def test_golden_report(spark, threshold):
    report = ops.top_queries(read_click_log(golden_log(spark)), threshold)
    assert sorted(rows_of(report, ["host", "query", "clicks"])) == sorted(GOLDEN_REPORT[threshold])


def test_host_rule_edge_cases(spark):
    # Made-up URLs probing the host rule.
    cases = {
        "http://a.com/a b": "a.com",
        "http://a.com/100%": "a.com",
        "http://my_site.a.com/": "my_site.a.com",
        "file:///tmp/x": "",
        "mailto:someone@example.org": "",
        "HTTPS://Upper.Example:443/x": "Upper.Example",
        " http://lead.example/": "lead.example",
        "http://[::1]:80/": "[::1]",
        "ftp://u:p@files.example/pub": "files.example",
        "foo://a.com/": None,
        "//a.com/x": None,
        "http://a b.com/": None,
        "url:http://a.com/": None,
        "http://a@b@c.com/": None,
        "jar:http://a.com/x.jar!/": None,
        "a.com/x": None,
        "http:/": None,
        "file:/": None,
        "http:/x": "",
        "http://a.com:80\u2028": None,
        "": None,
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    out = df.select("url", F.when(url_accepted("url"), url_host("url")).alias("host")).collect()
    assert {r["url"]: r["host"] for r in out} == cases


def test_accepted_plus_rejected_is_everything(spark, odd):
    clicks = read_click_log(spark.read.parquet(os.path.join(odd, "click_log.parquet")))
    total = clicks.groupBy("log_day", "file_name").count()
    acc = ops.click_hosts(clicks).groupBy("log_day", "file_name").agg(F.count("*").alias("a"))
    rej = ops.rejected_clicks(clicks).groupBy("log_day", "file_name").agg(F.count("*").alias("r"))
    joined = total.join(acc, ["log_day", "file_name"], "left").join(rej, ["log_day", "file_name"], "left")
    bad = joined.where(F.coalesce("a", F.lit(0)) + F.coalesce("r", F.lit(0)) != F.col("count")).count()
    assert bad == 0


def test_gzip_click_files(spark, scratch):
    for day, part in (("2026.08.01", 0), ("2026.08.02", 1)):
        os.makedirs(f"{scratch}/logs/{day}")
        with gzip.open(f"{scratch}/logs/{day}/part-0{part}.gz", "wt", encoding="utf-8") as fh:
            for i, (times, line) in enumerate(GOLDEN_LINES):
                if i % 2 == part:
                    fh.write((line + "\n") * times)
    clicks = read_click_files(spark, f"{scratch}/logs/*/part-*.gz", partitions=4)
    assert {str(r["log_day"]) for r in clicks.select("log_day").distinct().collect()} == {"2026-08-01", "2026-08-02"}
    report = ops.top_queries(clicks, 0)
    assert sorted(rows_of(report, ["host", "query", "clicks"])) == sorted(GOLDEN_REPORT[0])


def test_days_are_counted_once_in_any_order(spark, scratch):
    clicks = read_click_log(golden_log(spark))
    first = F.col("log_day") == "2026-08-01"
    add_click_days(clicks.where(~first), scratch)
    add_click_days(clicks, scratch)
    before = sorted(rows_of(stored_click_counts(spark, scratch)))
    add_click_days(clicks, scratch)
    assert sorted(rows_of(stored_click_counts(spark, scratch))) == before
    assert len(counted_days(spark, scratch)) == clicks.select("log_day").distinct().count()
    expected = {(r["host"], r["query"]): r["clicks"] for r in ops.count_clicks(ops.click_hosts(clicks)).collect()}
    assert {(r["host"], r["query"]): r["clicks"] for r in stored_click_counts(spark, scratch).collect()} == expected


def test_files_outside_dated_folders_have_no_day(spark, scratch):
    with open(f"{scratch}/plain.txt", "w", encoding="utf-8") as file:
        file.write("q\thttp://a.example/\n")
    assert [(r["log_day"], r["query"]) for r in read_click_files(spark, f"{scratch}/plain.txt").collect()] == [(None, "q")]


def test_click_scan_reads_only_needed_columns(spark, sf0001):
    plan = cs._counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan


def test_expand_counts_splits_large_counts(spark):
    from hostlens.operators.ordering import expand_counts

    df = spark.createDataFrame([("a", 10), ("b", 1), ("c", 7)], "k string, n long")
    out = expand_counts(df, "n", chunk=3)
    got = {r["k"]: r["c"] for r in out.groupBy("k").agg(F.count("*").alias("c")).collect()}
    assert got == {"a": 10, "b": 1, "c": 7}
    assert out.columns == ["k"]


def test_alias_report_merges_spellings(spark):
    counts = spark.createDataFrame(
        [("A.com", "x", 2), ("www.a.com", "y", 2), ("a.com", "x", 1), ("b.com", "z", 1)],
        "host string, query string, clicks long",
    )
    got = {r["site"]: tuple(r)[1:] for r in ops.host_alias_report(counts).collect()}
    assert got == {"a.com": (3, 5, "x", 3), "b.com": (1, 1, "z", 1)}


def test_one_day_can_be_replaced_alone(spark, scratch):
    clicks = read_click_log(golden_log(spark))
    path = write_daily_counts(clicks, f"{scratch}/daily")
    with pytest.raises(Exception):
        write_daily_counts(clicks, path)
    before = sorted(rows_of(spark.read.parquet(path)), key=repr)
    # reprocess one day: only its partition is replaced
    write_daily_counts(clicks.where(F.col("log_day") == "2026-08-01"), path, replace_days=True)
    assert sorted(rows_of(spark.read.parquet(path)), key=repr) == before
