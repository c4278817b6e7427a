"""Extraction-log reports against DuckDB, plus the page-plan arithmetic."""

import pytest
from brewlake.plans import extraction

CASES = [
    (extraction.source_page_plan, "source_page_plan"),
    (extraction.page_fetch_outcomes, "page_fetch_outcomes"),
    (extraction.pages_before_first_gap, "pages_before_first_gap"),
    (extraction.ingest_summary, "ingest_summary"),
    (extraction.extract_resume_plan, "extract_resume_plan"),
    (extraction.meta_total_drift, "meta_total_drift"),
    (extraction.run_duration_stats, "run_duration_stats"),
    (extraction.fetch_error_rates_hourly, "fetch_error_rates_hourly"),
    (extraction.slowest_requests_top, "slowest_requests_top"),
    (extraction.planned_vs_landed_ids, "planned_vs_landed_ids"),
    (extraction.landing_freshness, "landing_freshness"),
]


def test_page_plan_arithmetic(spark):
    df = spark.createDataFrame([(t, 200) for t in (0, 1, 200, 201, 8000)], "total bigint, per_page int")
    got = [r[0] for r in df.select(extraction.planned_page_count()).collect()]
    assert got == [0, 1, 1, 2, 40]


def test_totals_need_an_integer_in_an_object(spark):
    # Made-up metadata responses covering each way a total can be missing.
    rows = [
        (1, 1, 200, '{"total": 170, "page": 1}'),
        (2, 1, 200, '{"page": 1}'),
        (3, 1, 200, '<html>busy</html>'),
        (4, 1, 200, '{"total": 50, "per'),
        (5, 1, None, None),
        (6, 1, 200, '{"total": 10}'), (6, 2, 200, '{"total": 12}'),
        (7, 1, 200, '{"total": "9"}'),
        (8, 1, 200, '[{"total": 9}]'),
    ]
    meta = spark.createDataFrame(rows, "run_id long, attempt int, status_code int, body string")
    got = {r.run_id: r.total for r in extraction.reported_totals(meta).collect()}
    assert got == {1: 170, 6: 12}


def test_latency_quantiles_within_allowed_ranks(spark, sf001):
    import math
    import pandas as pd
    log = pd.read_parquet(f"{sf001}/fetch_log.parquet").drop_duplicates("request_id")
    runs = pd.read_parquet(f"{sf001}/runs.parquet")[["run_id", "source"]]
    log = log.merge(runs, on="run_id", how="left")
    log["outcome"] = log["error"].map(lambda e: "ok" if e is None or pd.isna(e) else ("timeout" if e == "timeout" else "error"))
    got = extraction.approx_fetch_latency_quantiles(spark, sf001).collect()
    assert len(got) == log.groupby(["source", "outcome"]).ngroups
    for r in got:
        vals = sorted(log[(log.source == r.source) & (log.outcome == r.outcome)]["latency_ms"])
        n = len(vals)
        assert r.requests == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= slack for k in ranks), (r, q)


def test_rejected_runs_raise_after_reporting(spark, sf001):
    summary = extraction.ingest_summary(spark, sf001)
    rejected = summary.filter("status = 'rejected'").count()
    assert rejected > 0 and summary.count() == spark.read.parquet(f"{sf001}/runs.parquet").count()
    with pytest.raises(extraction.RejectedRun):
        extraction.reject_empty_sources(summary)
    extraction.reject_empty_sources(summary.filter("status <> 'rejected'"))
