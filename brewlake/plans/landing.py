"""Reports over the landed raw page files: records, corrupt bodies, schema, repeats and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.functions.pages import computed_once, json_kind, kind_of_schema
from brewlake.schema import NUMERIC_FIELDS, RECORD_FIELDS
from brewlake.sources import tables
from brewlake.sources.landed import documents, records


def page_records_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record of every landed array body, with its file, landing day, page and position."""
    return records(tables.landed_pages(spark, data_dir), keep=["path", "ingest_date", "page"])


def page_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: array, empty or corrupt; elements and distinct ids of arrays; multi-line or not."""
    d = documents(tables.landed_pages(spark, data_dir))
    ids = F.transform(F.col("_elements"), lambda e: F.try_variant_get(e, "$.id", "string"))
    distinct_ids = F.size(F.array_distinct(F.filter(ids, lambda x: x.isNotNull())))
    is_array = F.col("kind") == "array"
    return d.select(
        "path", "kind",
        F.when(is_array, F.size("_elements")).cast("int").alias("n_records"),
        F.when(is_array, distinct_ids).cast("int").alias("n_distinct_ids"),
        (F.instr(F.col("body"), "\n") > 0).alias("multiline"),
    )


def corrupt_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files that are not one complete JSON array of objects, with the reason and source."""
    d = documents(tables.landed_pages(spark, data_dir)).filter(F.col("reason").isNotNull())
    runs = tables.runs(spark, data_dir).select("run_id", "source")
    return d.join(runs, "run_id", "left").select(
        "path", "run_id", "page", "ingest_date", "source", "reason",
        F.length("body").cast("bigint").alias("n_chars"),
    )


def bronze_schema_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record key over all landed arrays, its JSON kind, how often present or null, and first landing."""
    d = documents(tables.landed_pages(spark, data_dir)).filter(F.col("kind") == "array")
    el = d.select("ingest_date", F.explode("_elements").alias("_el"))
    kv = el.select("ingest_date", F.explode(F.try_variant_get("_el", "$", "map<string,variant>")).alias("field", "_v"))
    kv = kv.withColumn("_k", json_kind(F.col("_v")))
    agg = kv.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.count_if(F.col("_k") == "null").alias("n_null"),
        F.count_if(F.col("_k") == "number").alias("_num"),
        F.count_if(F.col("_k") == "string").alias("_str"),
        F.min("ingest_date").alias("first_ingest_date"),
    )
    non_null = F.col("n_present") - F.col("n_null")
    json_type = (
        F.when(non_null == 0, F.lit("null"))
        .when(F.col("_num") == non_null, F.lit("number"))
        .when(F.col("_str") == non_null, F.lit("string"))
        .otherwise(F.lit("mixed"))
    )
    return agg.select("field", json_type.alias("json_type"), "n_present", "n_null", "first_ingest_date")


def declared_schema_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records read against the declared schema; values of the wrong JSON kind read as null and are named."""
    return read_declared(tables.landed_pages(spark, data_dir))


def read_declared(pages: DataFrame) -> DataFrame:
    """Elements of array bodies against the declared schema (coordinates numbers, the
    rest strings): a field fits when null, absent or of its kind; misfits read as null."""
    d = documents(pages).filter(F.col("kind") == "array")
    el = d.select("path", F.posexplode("_elements").alias("position", "_el"))
    el = computed_once(el, **{f"_{f}": F.schema_of_variant(F.try_variant_get(F.col("_el"), f"$.{f}", "variant")) for f in RECORD_FIELDS})
    cols, misfits = [], []
    for f in RECORD_FIELDS:
        want = "number" if f in NUMERIC_FIELDS else "string"
        k = kind_of_schema(F.col(f"_{f}"))
        fits = k.isNull() | (k == "null") | (k == want)
        value = F.when(k == want, F.try_variant_get(F.col("_el"), f"$.{f}", "double" if want == "number" else "string"))
        cols.append(value.alias(f))
        misfits.append(F.when(~fits, F.lit(f)))
    misfit = F.filter(F.array(*misfits), lambda x: x.isNotNull())
    out = el.select("path", F.col("position").cast("int").alias("position"), *cols, misfit.alias("misfit_fields"))
    return out.select("path", "position", *RECORD_FIELDS, (F.size("misfit_fields") == 0).alias("fits"), "misfit_fields")


def duplicate_page_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of landed files with byte-identical, non-empty bodies.

    Files are grouped on the SHA-256 digest and UTF-8 length of the body, so
    the shuffle moves 40 bytes per file instead of whole bodies.
    """
    p = tables.landed_pages(spark, data_dir).filter(F.length("body") > 0)
    p = p.select("path", "run_id", F.sha2(F.col("body"), 256).alias("_digest"), F.octet_length("body").cast("bigint").alias("n_bytes"))
    g = p.groupBy("_digest", "n_bytes").agg(
        F.min("path").alias("first_path"),
        F.count(F.lit(1)).alias("n_files"),
        F.sort_array(F.collect_list("path")).alias("paths"),
        F.count_distinct("run_id").alias("n_runs"),
    ).filter(F.col("n_files") >= 2)
    return g.select("first_path", "n_files", "paths", "n_runs", "n_bytes")


def page_gap_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, page numbers below its highest landed page that have no landed file."""
    landed = tables.landed_pages(spark, data_dir).select("run_id", "page").distinct()
    return page_gaps(landed)


def page_gaps(landed: DataFrame) -> DataFrame:
    """(run_id, page, prev_landed, next_landed) for the pages missing between distinct landed (run_id, page)
    rows: each landed page looks back at the one before it, and only the numbers between them are listed."""
    before = F.lag("page").over(Window.partitionBy("run_id").orderBy("page"))
    gaps = landed.select("run_id", before.alias("prev_landed"), F.col("page").alias("next_landed"))
    gaps = gaps.withColumn("_from", F.coalesce("prev_landed", F.lit(0)) + 1).filter(F.col("_from") < F.col("next_landed"))
    missing = F.explode(F.sequence(F.col("_from"), F.col("next_landed") - 1)).alias("page")
    return gaps.select("run_id", missing, "prev_landed", "next_landed")
