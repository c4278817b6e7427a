"""Reports over landed raw pages, checked against DuckDB's JSON functions."""

import pytest

from brewlake import reference_sql
from brewlake.plans import landing
from tests.compare import assert_same, duck

CASES = [
    (landing.page_records_explode, "page_records_explode"),
    (landing.page_record_counts, "page_record_counts"),
    (landing.corrupt_page_report, "corrupt_page_report"),
    (landing.duplicate_page_files, "duplicate_page_files"),
    (landing.page_gap_detection, "page_gap_detection"),
    (landing.bronze_schema_union, "bronze_schema_union"),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, sf, fn, sql):
    d = f"{data_root}/{sf}"
    assert_same(fn(spark, d), duck(d, reference_sql.load(sql)))


def test_declared_schema_read(spark, sf001):
    assert_same(landing.declared_schema_read(spark, sf001), duck(sf001, reference_sql.load("declared_schema_read")))


def test_declared_schema_flags_wrong_kinds(spark):
    # Made-up page with a numeric name, a string longitude and a null latitude.
    body = '[{"id": "a", "name": 7, "longitude": "12.5", "latitude": null, "extra": 1}, {"id": "b", "latitude": 3}]'
    pages = spark.createDataFrame([("p", body)], "path string, body string")
    rows = {r.id: r for r in landing.read_declared(pages).collect()}
    assert rows["a"].misfit_fields == ["name", "longitude"] and rows["a"].fits is False
    assert rows["a"].name is None and rows["a"].longitude is None and rows["a"].latitude is None
    assert rows["b"].fits is True and rows["b"].latitude == 3.0
