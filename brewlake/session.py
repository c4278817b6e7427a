"""Session helpers: a tuned local session and shared work folders.

Jobs that write tables or checkpoints put them under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own, because a machine-local folder is not
visible to executors on other hosts.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "brewlake") -> SparkSession:
    """A local session with adaptive execution on, UTC time and no web UI."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    When neither is set and the master is local, a fresh folder is made and
    registered; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="brewlake-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A path for one run's outputs, unique under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Compute ``df`` once and cut its lineage: a reliable checkpoint in the shared
    checkpoint folder, so later branches read it instead of re-running its shuffles,
    and a lost executor costs a re-read rather than a recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def stored(df, name: str = "rows"):
    """``df`` computed once, as compressed Parquet in a new folder under the checkpoint root.

    The readers inside the ``with`` block take only the columns and row groups they need.
    The folder is removed at the block's end, so nothing lazy may outlive it.
    """
    spark, folder = df.sparkSession, new_work_dir(df.sparkSession, name)
    try:
        df.write.parquet(folder)
        yield spark.read.schema(df.schema).parquet(folder)
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of every executor.

    Python functions run by executors (pandas UDFs, ``mapInPandas`` writers,
    the paged source) are pickled by reference to their module, so the
    workers must import ``brewlake``. The package's source is zipped once per
    application and added with ``addPyFile``, which Spark copies to each
    executor. The zip is written under the shared checkpoint folder.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import os
    import zipfile

    import brewlake

    from brewlake.sources.fs import write_bytes

    pkg = os.path.dirname(os.path.abspath(brewlake.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{new_work_dir(spark, 'package')}/brewlake.zip"
    write_bytes(spark, target, buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
