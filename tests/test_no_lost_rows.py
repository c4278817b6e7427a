"""Inputs that once lost rows without an error: part-file folders, later landings, odd page bodies, long runs."""

import datetime as dt

import pytest

from brewlake.functions import text
from brewlake.plans import landing
from brewlake.sources.landed import documents, records
from brewlake.streaming import feed, monitor


@pytest.mark.parametrize("name, job", [
    ("brewery_feed", feed.stream_gold_running_counts), ("fetch_log", monitor.stream_fetch_monitor)])
def test_streams_read_folders_of_part_files(spark, sf0001, tmp_path, name, job):
    spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    for other in ("runs",):
        spark.read.parquet(f"{sf0001}/{other}.parquet").write.parquet(str(tmp_path / f"{other}.parquet"))
    got, want = job(spark, str(tmp_path)), job(spark, sf0001)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_page_verdicts(spark):
    """The bodies are made up to be nearly right."""
    bodies = {'[{"id":"a"}]': None, '[{"id":"a"}]]': "not_json", "]": "not_json", '{"id":"a"}': "not_array", "": "zero_bytes",
              '[{"id":"a","id":"b"}]': None, '[{"id":"a"}': "not_json"}
    pages = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.reason for r in documents(pages).select("body", "reason").collect()} == bodies
    values = ['"12.5"', '"12.5d"', '"NaN"', '"Infinity"', "7", '"-1e2"', '"x"', "null", "true"]
    page = spark.createDataFrame([("[" + ",".join(f'{{"longitude":{v}}}' for v in values) + "]",)], "body string")
    found = records(page, keep=[]).orderBy("position").select("longitude").collect()
    assert [r.longitude for r in found] == [12.5, None, None, None, 7.0, -100.0, None, None, None]


def test_gaps_of_a_very_long_run(spark):
    pages = spark.range(1, 200_001).filter("id % 1000 not in (5, 6)").selectExpr("1L AS run_id", "id AS page")
    began = dt.datetime.now()
    gaps = landing.page_gaps(pages).orderBy("page").collect()
    assert len(gaps) == 400 and tuple(gaps[1]) == (1, 6, 4, 7)
    assert (dt.datetime.now() - began).total_seconds() < 30


def test_folding_splits_on_unicode_white_space_only():
    assert text._collapse(" a 　b\x1cc\t") == "a b\x1cc"
