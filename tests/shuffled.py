"""Rows that a query shuffles, from the event log of a session of its own: ``python -m tests.shuffled MODULE FUNCTION DATA_DIR WORK_DIR``."""

import importlib
import json
import os
import subprocess
import sys
from pathlib import Path

from pyspark.sql import SparkSession


def shuffled_rows(fn, data_dir: str, work_dir: str) -> int:
    """Rows written to shuffles while ``fn(spark, data_dir)`` is computed in full."""
    subprocess.run([sys.executable, "-m", "tests.shuffled", fn.__module__, fn.__name__, data_dir, work_dir],
                   cwd=Path(__file__).parent.parent, check=True, timeout=300)
    events = (json.loads(line) for log in Path(work_dir, "events").iterdir() for line in log.open())
    return sum(e["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Records Written"]
               for e in events if e["Event"] == "SparkListenerTaskEnd" and e.get("Task Metrics"))


def main(module: str, function: str, data_dir: str, work_dir: str) -> None:
    os.makedirs(f"{work_dir}/events")
    spark = SparkSession.builder.master("local[4]").config(map={
        "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": f"{work_dir}/checkpoints",
        "spark.eventLog.enabled": "true", "spark.eventLog.dir": Path(work_dir, "events").as_uri(),
        "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false"}).getOrCreate()
    getattr(importlib.import_module(module), function)(spark, data_dir).write.format("noop").mode("overwrite").save()
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
