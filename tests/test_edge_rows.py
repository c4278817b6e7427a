"""Hand-built odd rows through the generic operators, and properties of latest-wins dedup."""

import random

from pyspark.sql import functions as F

from brewlake.operators.aggregate import count_by
from brewlake.operators.clean import require_fields
from brewlake.operators.dedup import latest_per_key
from brewlake.plans.silver import with_partition_key
from brewlake.sources import layers

# Made-up rows: padded ids, a null name replacing a valid row, blanks, a tab-only name,
# location keys that collide once joined, and a path-unsafe state.
EDGE_ROWS = [
    ("1", "Old", "a", "X", "S", "C", "20240101", 1),
    ("1", "New", "b", "X", "S", "C", "20240102", 2),
    (" 1", "Pad", "b", "X", "S", "C", "20240101", 3),
    ("2", "Kept", "a", "X", "S", "C", "20240101", 4),
    ("2", None, "b", "X", "S", "C", "20240102", 5),
    (None, "N", "a", "X", "S", "C", "20240101", 6),
    ("3", "N", "a", "  ", "S", "C", "20240101", 7),
    ("4", "N", "a", "X", "", "C", "20240101", 8),
    ("5", "N", "a", "X", "S", None, "20240101", 9),
    ("6", "\t", None, "X", "S", "C", "20240101", 10),
    ("7", "N", "a", "X", "C", "A_B", "20240101", 11),
    ("8", "N", "a", "X", "B_C", "A", "20240101", 12),
    ("9", "N", "a", "X", "x/y", "Ö", "20240101", 13),
]
SCHEMA = "id string, name string, category string, city string, state string, country string, ingest_date string, seq int"


def _silver(df):
    return with_partition_key(latest_per_key(require_fields(df), ["id"], ["ingest_date", "seq"]))


def test_edge_rows_round_trip(spark, tmp_path):
    raw = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    assert require_fields(raw).count() == 8
    silver = _silver(raw)
    path = str(tmp_path / "silver")
    layers.publish_partitioned(silver, path, "location_partition")
    back = layers.read_back(spark, path, silver)
    assert sorted(r.seq for r in back.collect()) == [2, 3, 4, 10, 11, 12, 13]
    keys = {r.location_partition for r in back.select("location_partition").distinct().collect()}
    assert keys == {"C_S", "A_B_C", "Ö_x/y"}
    gold = count_by(back, ["category", "state", "country"])
    assert gold.count() == 6 and gold.agg(F.sum("count")).first()[0] == 7
    assert back.filter(F.col("category").isNull()).count() == 1


def test_static_overwrite_drops_vanished_locations(spark, tmp_path):
    path = str(tmp_path / "silver")
    raw = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    layers.publish_partitioned(_silver(raw), path, "location_partition")
    layers.publish_partitioned(_silver(raw.filter("country = 'C'")), path, "location_partition")
    back = spark.read.parquet(path)
    assert {r[0] for r in back.select("location_partition").distinct().collect()} == {"C_S"}


def test_latest_wins_matches_brute_force_and_ignores_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", " a", None]), rng.randint(1, 4), rng.randint(0, 3), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, day int, t int, seq int")
    want = {}
    for k, day, t, seq in rows:
        if k not in want or (day, t, seq) > want[k][:3]:
            want[k] = (day, t, seq)
    for parts in (1, 3, 17):
        got = {r.k: (r.day, r.t, r.seq) for r in latest_per_key(df.repartition(parts), ["k"], ["day", "t", "seq"]).collect()}
        assert got == want


def test_cleaning_and_dedup_are_idempotent(spark):
    raw = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    once = _silver(raw)
    twice = with_partition_key(latest_per_key(require_fields(once.drop("location_partition")), ["id"], ["ingest_date", "seq"]))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_lower_median_matches_brute_force(spark):
    from brewlake.operators.aggregate import lower_median_by
    rng = random.Random(11)
    rows = []
    for g, n in (("big", 25000), ("even", 4), ("odd", 5), ("one", 1), ("ties", 9)):
        for i in range(n):
            v = 7.0 if g == "ties" and i < 6 else round(rng.uniform(-90, 90), 3)
            rows.append((g, v))
    rows.append(("big", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in lower_median_by(df, ["g"], "v", "m", accuracy=1000).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        want[g] = vals[(len(vals) + 1) // 2 - 1]
    assert got == want
