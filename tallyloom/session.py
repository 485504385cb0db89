"""Session helpers: building a session and finding the shared working folder."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str | None = None,
    app_name: str = "tallyloom",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for the jobs of this package.

    Adaptive execution is switched on so that shuffle partitions are coalesced and
    skewed join partitions are split at run time. Streaming state lives in RocksDB,
    so de-duplication state for every line seen can exceed memory. The web UI
    stays off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def check_shared(path: str, master: str) -> None:
    """Raise if ``path`` is on local disk although ``master`` runs tasks elsewhere."""
    on_disk = path.startswith(("/", "file:")) or ":" not in path
    one_machine = master == "local" or master.startswith("local[")
    if on_disk and not one_machine:
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share; {path} is on local disk")


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as the cluster names it.

    Read from ``spark.checkpoint.dir``, else the context's checkpoint folder; when
    neither is set, a folder below the SQL warehouse becomes the checkpoint folder.
    Jobs write their intermediate and output files below it. A warehouse on local
    disk is refused on a cluster, where each machine would see its own files only.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        check_shared(warehouse, spark.sparkContext.master)
        spark.sparkContext.setCheckpointDir(f"{warehouse.rstrip('/')}/_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tallyloom/{label}-{uuid.uuid4().hex}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` computed once into a Parquet table in the shared folder, and read back.

    Later steps read the table, so a lost executor costs no recomputation of ``df``.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved to the shared checkpoint folder.

    The result reads the saved rows, keeps ``df``'s partitioning and no longer
    depends on its lineage. ``df`` is held in memory (spilling to disk) only while
    it is written, so it is computed once, not once more for the checkpoint files.
    """
    shared_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
