"""Session helpers: building a session for the command-line jobs, and a shared scratch area.

Intermediate tables that must survive the loss of an executor are written under the folder that
the cluster names in ``spark.checkpoint.dir``. Only a local session without that setting gets a
private temporary folder, because on a cluster a machine-local folder would not be visible to
other executors.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "loomkit", master: str | None = None) -> SparkSession:
    """Return the active session, or build one with settings suited to the jobs in this package."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Folder for intermediate tables: the session's checkpoint folder.

    A local session without ``spark.checkpoint.dir`` gets a fresh temporary folder, which is then
    also registered as its checkpoint folder. A cluster session without the setting is an error.
    """
    conf = spark.sparkContext.getConf()
    root = spark.conf.get(CHECKPOINT_KEY, None) or conf.get(CHECKPOINT_KEY, None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; a cluster needs a shared folder for intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="loomkit-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the scratch root."""
    return f"{scratch_root(spark)}/loomkit-{name}-{uuid.uuid4().hex}"


def stage_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the scratch root and read it back.

    This cuts lineage, computes ``df`` exactly once, and gives the planner the real size of the
    result, so a later join broadcasts it only when it is below the broadcast threshold.
    """
    return stage_droppable(df, name)[0]


def stage_droppable(df: DataFrame, name: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``stage_table``, with a function that deletes the written files.

    For tables that an iteration replaces: call it once no pending query reads them.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)

    def drop() -> None:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.schema(df.schema).parquet(path), drop


def stage_bucketed_table(df: DataFrame, name: str, buckets: int, key: str) -> DataFrame:
    """Write ``df`` under the scratch root as a table bucketed and sorted by ``key``, and read it.

    A join or grouping on ``key`` with this table then shuffles only its other side: the scan
    reports the hash partitioning of its ``buckets`` buckets, so the table is never moved again.
    The table is registered in the session catalog under a unique name, with its files in the
    scratch root, so it outlives the loss of any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    table = f"loomkit_{name.replace('-', '_')}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).mode("errorifexists").saveAsTable(table)
    return spark.table(table)
