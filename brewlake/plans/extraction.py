"""Reports over the extraction logs: metadata totals, page plans, fetch outcomes and runs.

The extraction client reads a catalogue total from the metadata endpoint,
plans ``ceil(total / per_page)`` pages, fetches them with retries (timeouts
only, waiting 5, 10, 20, 40 s) and stops at the first empty or failed page.
These plans rebuild what each run planned, fetched and landed from its logs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.pages import computed_once, whole_value
from brewlake.sources import tables
from brewlake.sources.landed import documents

# Seconds waited after the first timed-out attempt; each later wait doubles.
FIRST_BACKOFF_S = 5


def reported_totals(meta: DataFrame) -> DataFrame:
    """(run_id, total): the integer ``total`` of the run's last answered metadata attempt
    whose body is a JSON object holding one. Runs without such an attempt have no row."""
    v = F.col("_v")
    t = F.try_variant_get(v, "$.total", "variant")
    kind = F.schema_of_variant(t)
    is_int = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    is_obj = F.startswith(F.schema_of_variant(v), F.lit("OBJECT"))
    read = computed_once(meta.filter(F.col("status_code") == 200), _v=whole_value("body"))
    cand = computed_once(read, _total=F.when(is_obj & is_int, F.try_variant_get(t, "$", "bigint")))
    cand = cand.filter(F.col("_total").isNotNull())
    return cand.groupBy("run_id").agg(F.max_by("_total", "attempt").alias("total"))


def run_totals(runs: DataFrame, meta: DataFrame) -> DataFrame:
    """Every run with its reported total, 0 when the metadata gave none."""
    return runs.join(reported_totals(meta), "run_id", "left").withColumn("total", F.coalesce("total", F.lit(0)).cast("bigint"))


def planned_page_count(total="total", per_page="per_page"):
    """ceil(total / per_page) in integer arithmetic."""
    return F.expr(f"({total} + {per_page} - 1) div {per_page}")


def unique_requests(log: DataFrame) -> DataFrame:
    """One line per request_id; the log ships some lines twice."""
    return log.dropDuplicates(["request_id"])


def _ok():
    return (F.col("status_code") == 200) & F.col("error").isNull() & (F.col("n_records") > 0)


def _backoff(attempt: str):
    """Wait after timed-out attempt ``attempt`` (1-based): 5 s doubling each time."""
    return F.expr(f"shiftleft(CAST({FIRST_BACKOFF_S} AS BIGINT), {attempt} - 1)")


def page_outcomes(log: DataFrame) -> DataFrame:
    """Per (run_id, page): attempts, status ok/empty/failed, records, timeouts, back-off and last error."""
    req = unique_requests(log)
    timeout = F.col("error") == "timeout"
    wait = _backoff("attempt")
    g = req.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(_ok()).alias("_any_ok"),
        F.max(F.col("n_records") == 0).alias("_any_empty"),
        F.max(F.when(_ok(), F.col("n_records"))).alias("_ok_n"),
        F.count_if(timeout).alias("timeouts"),
        F.coalesce(F.sum(F.when(timeout, wait)), F.lit(0)).alias("_waits"),
        F.max("attempt").alias("_last"),
        F.max_by("error", "attempt").alias("last_error"),
    )
    status = F.when(F.col("_any_ok"), F.lit("ok")).when(F.coalesce(F.col("_any_empty"), F.lit(False)), F.lit("empty")).otherwise(F.lit("failed"))
    last_wait = F.when(F.col("last_error") == "timeout", _backoff("_last")).otherwise(F.lit(0))
    return g.select(
        "run_id", "page", "attempts", status.alias("status"),
        F.when(F.col("_any_ok"), F.col("_ok_n")).when(F.col("_any_empty"), F.lit(0)).cast("int").alias("n_records"),
        "timeouts", (F.col("_waits") - last_wait).cast("bigint").alias("backoff_s"), "last_error",
    )


def pages_before_stop(outcomes: DataFrame) -> DataFrame:
    """Ok pages of each run below its stop: the first page that is empty, failed, or missing.

    Within a run, present pages are numbered by rank; the first page whose
    number exceeds its rank marks a missing page just below it.
    """
    w = Window.partitionBy("run_id").orderBy("page")
    o = outcomes.withColumn("_rank", F.row_number().over(w))
    stop = F.least(
        F.min(F.when(F.col("status") != "ok", F.col("page"))).over(Window.partitionBy("run_id")),
        F.min(F.when(F.col("page") != F.col("_rank"), F.col("_rank"))).over(Window.partitionBy("run_id")),
    )
    o = o.withColumn("_stop", stop)
    return o.filter((F.col("status") == "ok") & (F.col("_stop").isNull() | (F.col("page") < F.col("_stop"))))


def source_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's planned page numbers from its reported total; runs with total 0 plan none."""
    r = run_totals(tables.runs(spark, data_dir), tables.source_meta(spark, data_dir))
    r = r.withColumn("_n", planned_page_count())
    return r.filter(F.col("_n") > 0).select(
        "run_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("page"), "total", "per_page")


def page_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and requested page, the outcome of the retrying fetch."""
    return page_outcomes(tables.fetch_log(spark, data_dir))


def pages_before_first_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, only the fetched pages before the first empty, failed or missing page."""
    kept = pages_before_stop(page_outcomes(tables.fetch_log(spark, data_dir)))
    return kept.select("run_id", "page", "n_records")


def ingest_summary_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = tables.runs(spark, data_dir)
    r = run_totals(runs, tables.source_meta(spark, data_dir)).withColumn("planned_pages", planned_page_count())
    kept = pages_before_stop(page_outcomes(tables.fetch_log(spark, data_dir)))
    landed = kept.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("pages_landed"), F.sum("n_records").cast("bigint").alias("records_landed"))
    s = r.join(landed, "run_id", "left").select(
        "run_id", "source", "started_at", "total", "planned_pages",
        F.coalesce("pages_landed", F.lit(0)).cast("bigint").alias("pages_landed"),
        F.coalesce("records_landed", F.lit(0)).cast("bigint").alias("records_landed"),
    )
    status = (F.when(F.col("total") == 0, F.lit("rejected"))
              .when(F.col("pages_landed") == F.col("planned_pages"), F.lit("complete"))
              .otherwise(F.lit("partial")))
    return s.withColumn("status", status)


class RejectedRun(RuntimeError):
    """A run whose metadata gave no catalogue total."""


def reject_empty_sources(summary: DataFrame) -> DataFrame:
    """Raise after the summary is reported when any run was rejected."""
    bad = summary.filter(F.col("status") == "rejected").select("run_id").limit(20).collect()
    if bad:
        logging.getLogger(__name__).error("runs without a catalogue total: %s", [r.run_id for r in bad])
        raise RejectedRun(f"metadata gave no total for runs {[r.run_id for r in bad]}")
    return summary


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: planned catalogue size against the pages and records landed, and its status."""
    return ingest_summary_frame(spark, data_dir).select(
        "run_id", "total", "planned_pages", "pages_landed", "records_landed", "status")


def extract_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For runs stopped mid-way, the planned pages not yet fetched, with attempts so far."""
    runs = tables.runs(spark, data_dir)
    stopped = runs.filter((F.col("state") == "running") & F.col("ended_at").isNull())
    r = run_totals(stopped, tables.source_meta(spark, data_dir)).withColumn("_n", planned_page_count())
    req = unique_requests(tables.fetch_log(spark, data_dir)).join(stopped.select("run_id"), "run_id", "left_semi")
    per_page = req.groupBy("run_id", "page").agg(
        F.count(F.lit(1)).alias("attempts_so_far"), F.max(_ok()).alias("_done"),
        F.max(F.col("n_records") == 0).alias("_empty"))
    end = per_page.filter(F.col("_empty")).groupBy("run_id").agg(F.min("page").alias("_end"))
    plan = r.filter(F.col("_n") > 0).select("run_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_n"))).alias("page"))
    plan = plan.join(end, "run_id", "left").filter(F.col("_end").isNull() | (F.col("page") < F.col("_end")))
    todo = plan.join(per_page, ["run_id", "page"], "left").filter(~F.coalesce(F.col("_done"), F.lit(False)))
    return todo.select("run_id", "page", F.coalesce("attempts_so_far", F.lit(0)).cast("bigint").alias("attempts_so_far"))


def planned_vs_landed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, the promised catalogue total against the distinct brewery ids actually landed."""
    r = run_totals(tables.runs(spark, data_dir), tables.source_meta(spark, data_dir))
    d = documents(tables.landed_pages(spark, data_dir)).filter(F.col("kind") == "array")
    els = d.select("run_id", F.explode("_elements").alias("_el"))
    ids = els.select("run_id", F.try_variant_get("_el", "$.id", "string").alias("_id"))
    per_run = ids.groupBy("run_id").agg(F.count(F.lit(1)).alias("landed_records"), F.count_distinct("_id").alias("distinct_ids"))
    out = r.join(per_run, "run_id", "left").select(
        "run_id", "total",
        F.coalesce("landed_records", F.lit(0)).cast("bigint").alias("landed_records"),
        F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"),
    )
    return out.select(
        "*", (F.col("total") - F.col("distinct_ids")).alias("missing"),
        ((F.col("total") > 0) & (F.col("distinct_ids") >= F.col("total"))).alias("complete"))


def meta_total_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's reported total changes from one run to the next."""
    r = run_totals(tables.runs(spark, data_dir), tables.source_meta(spark, data_dir)).filter(F.col("total") > 0)
    w = Window.partitionBy("source").orderBy("started_at", "run_id")
    r = r.withColumn("prev_total", F.lag("total").over(w))
    delta = F.col("total") - F.col("prev_total")
    return r.select(
        "run_id", "source", "started_at", "total", "prev_total", delta.alias("delta"),
        F.try_divide(delta.cast("double") * 100.0, F.col("prev_total").cast("double")).alias("pct_change"))


def run_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per finished run: duration, files and bytes landed, first and last landing, files per minute."""
    runs = tables.runs(spark, data_dir).filter(F.col("ended_at").isNotNull())
    files = tables.landed_pages(spark, data_dir).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.octet_length("body")).cast("bigint").alias("bytes"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    duration = (F.unix_micros("ended_at") - F.unix_micros("started_at")).cast("double") / 1e6
    out = runs.join(files, "run_id", "left").select(
        "run_id", "source", "state", duration.alias("duration_s"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"), "first_landed", "last_landed")
    return out.withColumn(
        "files_per_min", F.when(F.col("duration_s") != 0, F.col("files").cast("double") / (F.col("duration_s") / 60.0)))


def run_volume_anomalies(spark: SparkSession, data_dir: str, window: int = 7, factor: float = 0.5) -> DataFrame:
    """Runs that landed far fewer records than the median of the recent runs of their source."""
    s = ingest_summary_frame(spark, data_dir).filter(F.col("status") != "rejected")
    w = Window.partitionBy("source").orderBy("started_at", "run_id").rowsBetween(-window, -1)
    recent = F.array_sort(F.collect_list("records_landed").over(w))
    s = s.withColumn("_recent", recent)
    baseline = F.when(F.size("_recent") > 0, F.element_at("_recent", ((F.size("_recent") + 1) / 2).cast("int")))
    s = s.withColumn("baseline", baseline.cast("bigint"))
    flagged = s.filter(F.col("baseline").isNotNull() & (F.col("records_landed") < F.col("baseline") * factor))
    return flagged.select(
        "run_id", "source", "started_at", "records_landed", "baseline",
        F.when(F.col("baseline") != 0, F.col("records_landed").cast("double") / F.col("baseline").cast("double")).alias("ratio"))


def _requests_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    req = unique_requests(tables.fetch_log(spark, data_dir))
    return req.join(tables.runs(spark, data_dir).select("run_id", "source"), "run_id", "left")


def utc_hour(ts: str):
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / 3600) * 3600)


def fetch_error_rates_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source and UTC hour: requests, failures by kind, error rate and worst latency."""
    r = _requests_with_source(spark, data_dir).withColumn("hour", utc_hour("requested_at"))
    err = F.col("error")
    g = r.groupBy("source", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(err.isNotNull()).alias("errors"),
        F.count_if(err == "timeout").alias("timeouts"),
        F.count_if(F.startswith(err, F.lit("http_"))).alias("http_errors"),
        F.max("latency_ms").alias("max_latency_ms"),
    )
    return g.select(
        "source", "hour", "requests", "errors", "timeouts", "http_errors",
        (F.col("errors") - F.col("timeouts") - F.col("http_errors")).alias("other_errors"),
        (F.col("errors").cast("double") / F.col("requests").cast("double")).alias("error_rate"),
        "max_latency_ms")


def slowest_requests_top(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` slowest answered requests per source (a top-k: each task keeps only its own
    top ``k`` per source before the shuffle)."""
    r = _requests_with_source(spark, data_dir).filter(F.col("status_code").isNotNull())
    w = Window.partitionBy("source").orderBy(F.col("latency_ms").desc(), F.col("request_id").asc())
    ranked = r.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("source", F.col("rank").cast("int"), "request_id", "run_id", "page", "attempt", "latency_ms", "status_code")


def approx_fetch_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Latency p50, p90 and p99 per source and outcome from mergeable quantile sketches."""
    r = _requests_with_source(spark, data_dir)
    outcome = F.when(F.col("error") == "timeout", F.lit("timeout")).when(F.col("error").isNotNull(), F.lit("error")).otherwise(F.lit("ok"))
    g = r.withColumn("outcome", outcome).groupBy("source", "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("source", "outcome", "requests",
                    F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99"))


def landing_freshness(spark: SparkSession, data_dir: str, stale_hours: float = 48.0) -> DataFrame:
    """Per source: its last run, last successful run, runs since then, and hours since its
    last landed file, measured from the latest event in the logs (a run starting or ending,
    or a file landing); ``stale`` when no file landed within ``stale_hours`` of that moment."""
    runs = tables.runs(spark, data_dir)
    files = tables.landed_pages(spark, data_dir).groupBy("run_id").agg(F.max("landed_at").alias("_last_file"))
    now = runs.join(files, "run_id", "left").agg(
        F.greatest(F.max("started_at"), F.max("ended_at"), F.max("_last_file"))).first()[0]
    r = runs.join(files, "run_id", "left")
    ok = F.col("state") == "success"
    g = r.groupBy("source").agg(
        F.max("started_at").alias("last_run_started"),
        F.max(F.when(ok, F.col("started_at"))).alias("last_success_started"),
        F.max("_last_file").alias("last_landed_at"),
        F.count(F.lit(1)).alias("runs"))
    after = r.join(g.select("source", "last_success_started"), "source") \
        .filter(F.col("last_success_started").isNull() | (F.col("started_at") > F.col("last_success_started"))) \
        .groupBy("source").agg(F.count(F.lit(1)).alias("runs_since_success"))
    out = g.join(after, "source", "left").withColumn("runs_since_success", F.coalesce("runs_since_success", F.lit(0)).cast("bigint"))
    hours = (F.unix_micros(F.lit(now)) - F.unix_micros("last_landed_at")).cast("double") / 3.6e9
    return out.select(
        "source", "runs", "last_run_started", "last_success_started", "runs_since_success", "last_landed_at",
        hours.alias("hours_since_landing"),
        (F.col("last_landed_at").isNull() | (hours > stale_hours)).alias("stale"))
