"""Readers and writers: site list parsing, page JSON, and table round trips."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.sources import sinks
from ledgerline.sources.pages import flatten_paths, page_rows, read_pages
from ledgerline.sources.sites import parse_site_lines, read_site_lines, site_day_grid

# The site list and saved page in this file are made up for the tests.


def scratch() -> str:
    return tempfile.mkdtemp(prefix="ledgerline-src-")


def test_site_list_text_file(spark):
    folder = scratch()
    path = os.path.join(folder, "views.txt")
    with open(path, "w") as fh:
        fh.write("a.example;1\n\nb.example;2;extra\nno-separator\na.example;1\n\n")
    sites, rejects = parse_site_lines(read_site_lines(spark, path, fmt="text"))
    assert sorted(map(tuple, sites.collect())) == [("a.example", "1"), ("a.example", "1"), ("b.example", "2")]
    assert [r.line for r in rejects.collect()] == ["no-separator"]


def test_site_day_grid_bounds(spark):
    sites = spark.createDataFrame([("a", "1"), ("a", "1")], "website string, view_id string")
    grid = site_day_grid(sites, dt.date(2025, 1, 30), dt.date(2025, 2, 1))
    assert grid.count() == 6
    assert site_day_grid(sites, dt.date(2025, 2, 1), dt.date(2025, 1, 30)).count() == 0


def test_saved_page_as_json_lines(spark):
    folder = scratch()
    page = {
        "totalResults": 1,
        "rows": [[
            {"conversionPathValue": [{"nodeValue": "searchly"}, {"nodeValue": "findr"}]},
            {"conversionPathValue": [{"nodeValue": "cpc"}, {"nodeValue": "organic"}]},
            {"conversionPathValue": [{"nodeValue": "brand"}, {"nodeValue": "spring"}]},
            {"primitiveValue": "T1"},
            {"primitiveValue": "9.5"},
        ]],
        "view_id": "1", "ga_date": "2019-04-01", "page": 0, "fetched_at": "2019-04-02T03:00:00",
    }
    with open(os.path.join(folder, "page.json"), "w") as fh:
        fh.write(json.dumps(page) + "\n")
    rows = flatten_paths(page_rows(read_pages(spark, folder, fmt="json"))).collect()
    assert [(r.row_seq, r.source_path, r.medium_path, r.campaign_path, r.transaction_id) for r in rows] == [
        (1, "searchly > findr", "cpc > organic", "brand > spring", "T1")
    ]


def test_snapshot_append_and_partition_replace(spark):
    path = os.path.join(scratch(), "t")
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sinks.write_snapshot(df, path, partition_by=["k"])
    sinks.write_snapshot(df.where("k = 1"), path, partition_by=["k"])
    assert sorted(map(tuple, spark.read.parquet(path).select("k", "v").collect())) == [(1, "a")]
    sinks.append_rows(df, path, partition_by=["k"])
    assert spark.read.parquet(path).count() == 3
    sinks.replace_partitions(spark.createDataFrame([(1, "z")], "k int, v string"), path, ["k"])
    assert sorted(map(tuple, spark.read.parquet(path).select("k", "v").collect())) == [(1, "z"), (2, "b")]
    sinks.replace_partitions(spark.createDataFrame([(1, "z")], "k int, v string"), path, ["k"])
    assert spark.read.parquet(path).count() == 2
    assert sinks.table_exists(spark, path) and not sinks.table_exists(spark, path + "-missing")


def test_snapshot_files_are_sorted(spark):
    path = os.path.join(scratch(), "t")
    rows = spark.range(0, 1000, 1, 4).select((F.col("id") % 3).alias("k"), F.hash("id").alias("v"), "id")
    sinks.write_snapshot(rows, path, partition_by=["k"], sort_by=["v"])
    files = spark.read.parquet(path).select("_metadata.file_path", "v", F.monotonically_increasing_id().alias("place")).collect()
    by_file = {}
    for row in sorted(files, key=lambda row: row.place):
        by_file.setdefault(row.file_path, []).append(row.v)
    assert len(files) == 1000 and len(by_file) >= 3
    assert all(values == sorted(values) for values in by_file.values())


def test_saved_pages_in_partition_folders(spark):
    root = scratch()
    for view, day, page, tid in [("1", "2019-04-01", 0, "A"), ("1", "2019-04-01", 1, "B"), ("2", "2019-04-02", 0, "C")]:
        folder = os.path.join(root, f"view_id={view}", f"ga_date={day}", f"page={page}")
        os.makedirs(folder)
        cells = [{"conversionPathValue": [{"nodeValue": "s"}]}, {"conversionPathValue": [{"nodeValue": "m"}]},
                 {"conversionPathValue": [{"nodeValue": "c"}]}, {"primitiveValue": tid}, {"primitiveValue": "1"}]
        with open(os.path.join(folder, "part.json"), "w") as fh:
            fh.write(json.dumps({"totalResults": 1, "rows": [cells]}) + "\n")
    rows = page_rows(read_pages(spark, root, fmt="json")).collect()
    got = sorted((r.view_id, r.ga_date, r.row_seq, r.transaction_id) for r in rows)
    assert got == [("1", dt.date(2019, 4, 1), 1, "A"), ("1", dt.date(2019, 4, 1), 2, "B"), ("2", dt.date(2019, 4, 2), 1, "C")]


def test_partitioned_writes_do_not_sort(spark, tmp_path):
    spark.sql(f"CREATE TABLE unsorted (v INT, k INT) USING parquet PARTITIONED BY (k) LOCATION '{tmp_path}/t'")
    plan = lambda: spark.sql("EXPLAIN INSERT INTO unsorted SELECT CAST(id AS INT), CAST(id % 3 AS INT) FROM range(9)").first()[0]
    try:
        with sinks.open_files(spark):
            assert "Sort" not in plan()
        assert "Sort" in plan()
    finally:
        spark.sql("DROP TABLE unsorted")
