"""Session construction and the shared working folder.

Jobs that write results, checkpoint lineage or keep streaming state need a folder
every executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and never replaced. Only a
local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import contextlib
import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000


def build_session(master: str | None = None, app_name: str = "cinemetric",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on.

    UTC session time (days and years of epoch seconds are UTC), adaptive query
    execution with partition coalescing and skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for results, checkpoints and streaming state.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session
    without it gets a new folder under the system temporary directory, which is
    also made the checkpoint folder. A cluster session without it is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="cinemetric-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the shared root, for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def _shuffles_removed(spark: SparkSession):
    """Within this block a query's shuffle files go as soon as the query ends, not when the driver collects garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def partitions_for(df: DataFrame, rows: int = ROWS_PER_TASK) -> int:
    """Enough partitions that each holds about ``rows`` rows of ``df``, and one for each core at least.

    A table is counted from its file footers, without reading rows.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / rows))


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Cuts the lineage (a lost executor recomputes from the written table, not
    from the start of the job) and gives the optimizer the real size. Call
    ``discard`` once nothing reads the table any more.
    """
    path = fresh_dir(df.sparkSession, name)
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.materialized_path = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the folders that ``materialize`` made for these tables.

    Only frames returned by ``materialize`` itself carry a folder; any other
    frame is left alone, so no input or result folder can be removed.
    """
    for table in tables:
        path = table.__dict__.pop("materialized_path", None)
        if path:
            spark = table.sparkSession
            target = spark._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
