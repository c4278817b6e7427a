"""Streaming jobs over the bronze record table: dedup, silver upsert, gold, daily counts, late versions.

Sinks that need an upsert or an exact distinct count are written from
``foreachBatch`` into versioned tables. Each commit records its micro-batch
id; a batch replayed after a restart is recognised and skipped, which makes
the merge exactly-once on top of the checkpointed source offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brewlake.operators.dedup import latest_per_key
from brewlake.plans.silver import gold_from_silver, silver_from_feed
from brewlake.schema import FEED_ORDER, GOLD_DIMENSIONS, PARTITION_COLUMN
from brewlake.session import materialize, new_work_dir
from brewlake.sources import versioned
from brewlake.sources.fs import path_kind
from brewlake.streaming.runner import FILES_PER_BATCH, drain, table_stream


def dedup_stream(rows: DataFrame) -> DataFrame:
    """Each distinct full row once: the first copy to arrive; later copies are dropped
    across micro-batches and restarts (the seen rows live in the checkpointed state store)."""
    return rows.dropDuplicates(rows.columns)


def run_bronze_dedup(spark: SparkSession, source_dir: str, out: str, checkpoint: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Append the distinct streamed rows to the Parquet table ``out`` (exactly-once file sink)."""
    rows = dedup_stream(table_stream(spark, source_dir, "brewery_feed", max_files))
    drain(rows.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return spark.read.parquet(out)


def stream_bronze_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows of the streamed bronze record table."""
    root = new_work_dir(spark, "stream-dedup")
    return run_bronze_dedup(spark, data_dir, f"{root}/table", f"{root}/checkpoint")


def current_silver(spark: SparkSession, root: str, like: DataFrame) -> DataFrame:
    """Silver as of the last processed micro-batch: the compacted base and every newer
    delta, one row per id (latest landing wins)."""
    base = versioned.read_current(spark, f"{root}/base", like)
    upto = versioned.committed_batch(f"{root}/base")
    parts = [] if base is None else [base]
    if path_kind(spark, f"{root}/deltas"):  # else no micro-batch has written a delta yet
        deltas = spark.read.parquet(f"{root}/deltas")
        parts.append(deltas.filter(F.col("batch") > upto).select(*like.columns))
    if not parts:
        return like.limit(0)
    if len(parts) == 1 and base is not None:
        return base
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return latest_per_key(union, ["id"], FEED_ORDER)


def _previous_rows(spark: SparkSession, root: str, ids: DataFrame, like: DataFrame, before_batch: int) -> DataFrame:
    """Silver rows of ``ids`` as they stood before micro-batch ``before_batch``: only those
    ids are read from the base and the older deltas and deduplicated."""
    base = versioned.read_current(spark, f"{root}/base", like)
    upto = versioned.committed_batch(f"{root}/base")
    parts = [] if base is None else [base.join(ids, "id", "left_semi")]
    if path_kind(spark, f"{root}/deltas"):
        deltas = spark.read.parquet(f"{root}/deltas")
        parts.append(deltas.filter((F.col("batch") > upto) & (F.col("batch") < before_batch))
                     .select(*like.columns).join(ids, "id", "left_semi"))
    if not parts:
        return like.limit(0)
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return latest_per_key(union, ["id"], FEED_ORDER)


def _upserter(spark: SparkSession, root: str, gold_root: str | None, compact_every: int):
    def upsert(batch: DataFrame, batch_id: int) -> None:
        delta_path = f"{root}/deltas/batch={batch_id}"
        silver_from_feed(batch).write.mode("overwrite").parquet(delta_path)
        update = spark.read.parquet(delta_path)
        if gold_root is not None and versioned.committed_batch(gold_root) < batch_id:
            # Each id of the batch adds one to the group of its new silver row and takes
            # one from the group of its old row; unchanged ids cancel out.
            old = _previous_rows(spark, root, update.select("id").distinct(), update, batch_id)
            new = latest_per_key(old.unionByName(update), ["id"], FEED_ORDER)
            change = new.select(*GOLD_DIMENSIONS, F.lit(1).alias("count")) \
                .unionByName(old.select(*GOLD_DIMENSIONS, F.lit(-1).alias("count")))
            gold = versioned.read_current(spark, gold_root, gold_from_silver(update.limit(0)))
            merged = change if gold is None else gold.unionByName(change)
            merged = merged.groupBy(*GOLD_DIMENSIONS).agg(F.sum("count").cast("bigint").alias("count"))
            versioned.commit(merged.filter(F.col("count") != 0), gold_root, None, batch_id)
        due = (batch_id + 1) % compact_every == 0
        if due and versioned.committed_batch(f"{root}/base") < batch_id:
            versioned.commit(current_silver(spark, root, update), f"{root}/base", PARTITION_COLUMN, batch_id)

    return upsert


def run_silver_upsert(spark: SparkSession, source_dir: str, silver_root: str, checkpoint: str,
                      gold_root: str | None = None, max_files: int = FILES_PER_BATCH, compact_every: int = 10) -> None:
    """Upsert each micro-batch of bronze rows into silver, merge-on-read.

    A micro-batch writes only its own latest row per id, as a delta folder
    named by its batch id (a replay rewrites the same folder). Readers take
    the latest row per id over the compacted base and the newer deltas; every
    ``compact_every`` batches the merge is written as a new base. Arrival
    order does not matter: the latest row by landing order always wins.
    Optionally gold is kept current after each batch from the batch's ids
    alone: +1 for each id's new row, -1 for its previous one.
    """
    rows = table_stream(spark, source_dir, "brewery_feed", max_files)
    drain(rows.writeStream.foreachBatch(_upserter(spark, silver_root, gold_root, compact_every)), checkpoint)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current from the streamed bronze record table."""
    root = new_work_dir(spark, "stream-silver")
    run_silver_upsert(spark, data_dir, f"{root}/silver", f"{root}/checkpoint")
    like = silver_from_feed(spark.read.parquet(f"{data_dir}/brewery_feed.parquet"))
    return current_silver(spark, f"{root}/silver", like)


def stream_gold_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold counts refreshed after every silver upsert of the streamed bronze rows."""
    root = new_work_dir(spark, "stream-gold")
    run_silver_upsert(spark, data_dir, f"{root}/silver", f"{root}/checkpoint", gold_root=f"{root}/gold")
    like = gold_from_silver(silver_from_feed(spark.read.parquet(f"{data_dir}/brewery_feed.parquet")))
    return versioned.read_current(spark, f"{root}/gold", like)


ID_STATE = "ingest_date string, country string, id string, rows bigint"
DAY_COUNTS = "ingest_date string, country string, rows bigint, distinct_ids bigint"


def daily_counts(state: DataFrame) -> DataFrame:
    """Rows and exact distinct ids per landing day and country from per-id state."""
    return state.groupBy("ingest_date", "country").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.count("id").alias("distinct_ids"))


def _day_counter(spark: SparkSession, root: str, late_days: int):
    state_root, clock_root, final_root = f"{root}/state", f"{root}/clock", f"{root}/final"

    def count(batch: DataFrame, batch_id: int) -> None:
        if versioned.committed_batch(state_root) >= batch_id:
            return
        seen = batch.agg(F.max("landed_at")).first()[0]
        clock = versioned.read_current(spark, clock_root, spark.createDataFrame([], "landed_at timestamp"))
        before = clock.first()[0] if clock is not None and not clock.isEmpty() else None
        now = max(x for x in (seen, before) if x is not None) if (seen or before) else None
        if now is not None and now != before:
            versioned.commit(spark.createDataFrame([(now,)], "landed_at timestamp"), clock_root)
        part = batch.groupBy("ingest_date", "country", "id").agg(F.count(F.lit(1)).alias("rows"))
        existing = versioned.read_current(spark, state_root, spark.createDataFrame([], ID_STATE))
        merged = part if existing is None else existing.unionByName(part).groupBy("ingest_date", "country", "id").agg(
            F.sum("rows").cast("bigint").alias("rows"))
        if now is not None:
            # A landing day can still receive rows until `late_days` days after it ends.
            closed = F.date_add(F.to_date("ingest_date", "yyyyMMdd"), late_days + 1) <= F.to_date(F.lit(now))
        else:
            closed = F.lit(False)
        merged = materialize(merged.withColumn("_closed", F.coalesce(closed, F.lit(False))))
        daily_counts(merged.filter("_closed")).write.mode("overwrite").parquet(f"{final_root}/batch={batch_id}")
        versioned.commit(merged.filter(~F.col("_closed")).drop("_closed"), state_root, None, batch_id)

    return count


def landing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Finalized days plus the days still open, as one table of counts."""
    live = versioned.read_current(spark, f"{root}/state", spark.createDataFrame([], ID_STATE))
    out = daily_counts(live) if live is not None else spark.createDataFrame([], DAY_COUNTS)
    if path_kind(spark, f"{root}/final"):  # else no day has been finalized yet
        final = spark.read.schema(DAY_COUNTS).parquet(f"{root}/final").select(*out.columns)
        out = out.unionByName(final)
    return out.groupBy("ingest_date", "country").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("distinct_ids").cast("bigint").alias("distinct_ids"))


def run_landing_counts(spark: SparkSession, source_dir: str, root: str, max_files: int = FILES_PER_BATCH,
                       late_days: int = 6) -> DataFrame:
    """Count streamed rows per landing day and country, folding in rows up to ``late_days`` late.

    Per-id state is kept only for days that can still receive rows; older
    days are finalized into the output (written per batch id, so a replayed
    batch rewrites the same folder) and dropped from state.
    """
    rows = table_stream(spark, source_dir, "brewery_feed", max_files).select("ingest_date", "country", "id", "landed_at")
    drain(rows.writeStream.foreachBatch(_day_counter(spark, root, late_days)), f"{root}/checkpoint")
    return landing_counts(spark, root)


def stream_landing_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed bronze rows and distinct ids per landing day and country, late rows included."""
    return run_landing_counts(spark, data_dir, new_work_dir(spark, "stream-daily"))


STATE_COLUMNS = "id string, last_landed timestamp, newest_before timestamp, newest_at_last timestamp"
ALERT_COLUMNS = ["id", "batch_id", "page", "pos", "landed_at", "updated_at", "newest_seen"]


def _alerter(spark: SparkSession, state_root: str, alerts_root: str):
    """Per micro-batch: alerts appended to their own batch folder (a replay rewrites it),
    and the per-id state (newest landing time, newest versions before and at it) committed
    with the batch id, so a replayed batch is recognised."""
    def alert(batch: DataFrame, batch_id: int) -> None:
        if versioned.committed_batch(state_root) >= batch_id:
            return
        rows = batch.filter(F.col("id").isNotNull()).select("id", "batch_id", "page", "pos", "landed_at", "updated_at").distinct()
        empty_state = spark.createDataFrame([], STATE_COLUMNS)
        state = versioned.read_current(spark, state_root, empty_state)
        state = empty_state if state is None else state
        micros = F.unix_micros("landed_at")
        earlier = Window.partitionBy("id").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
        inb = rows.withColumn("_in_batch", F.max("updated_at").over(earlier))
        j = inb.join(state, "id", "left")
        stored = F.when(F.col("last_landed") < F.col("landed_at"), F.greatest("newest_before", "newest_at_last")) \
            .otherwise(F.col("newest_before"))
        j = j.withColumn("newest_seen", F.greatest("_in_batch", stored))
        found = j.filter(F.col("updated_at") < F.col("newest_seen")).select(*ALERT_COLUMNS)
        if path_kind(spark, alerts_root):
            earlier = spark.read.parquet(alerts_root).filter(F.col("batch") < batch_id).select("batch_id", "page", "pos")
            found = found.join(earlier, ["batch_id", "page", "pos"], "left_anti")
        # New per-id state: the newest landing time, and the newest versions before and at it.
        pseudo = state.select("id", F.col("last_landed").alias("landed_at"), F.col("newest_at_last").alias("updated_at")) \
            .unionByName(state.select("id", (F.col("last_landed") - F.expr("INTERVAL 1 MICROSECOND")).alias("landed_at"),
                                      F.col("newest_before").alias("updated_at")))
        allrows = pseudo.unionByName(rows.select("id", "landed_at", "updated_at"))
        last = allrows.groupBy("id").agg(F.max("landed_at").alias("last_landed"))
        tagged = allrows.join(last, "id")
        new_state = tagged.groupBy("id", "last_landed").agg(
            F.max(F.when(F.col("landed_at") < F.col("last_landed"), F.col("updated_at"))).alias("newest_before"),
            F.max(F.when(F.col("landed_at") == F.col("last_landed"), F.col("updated_at"))).alias("newest_at_last"))
        found.write.mode("overwrite").parquet(f"{alerts_root}/batch={batch_id}")
        versioned.commit(new_state.select("id", "last_landed", "newest_before", "newest_at_last"), state_root, None, batch_id)

    return alert


def run_late_version_alerts(spark: SparkSession, source_dir: str, root: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Alert on streamed rows older than a version of the same id received at an earlier landing time."""
    rows = table_stream(spark, source_dir, "brewery_feed", max_files)
    drain(rows.writeStream.foreachBatch(_alerter(spark, f"{root}/state", f"{root}/alerts")), f"{root}/checkpoint")
    like = spark.createDataFrame([], "id string, batch_id bigint, page bigint, pos int, landed_at timestamp, updated_at timestamp, newest_seen timestamp")
    if not path_kind(spark, f"{root}/alerts"):  # the stream held no rows
        return like
    return spark.read.parquet(f"{root}/alerts").select(*like.columns)


def stream_late_version_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed bronze rows carrying an older version than one already received."""
    return run_late_version_alerts(spark, data_dir, new_work_dir(spark, "stream-late"))


