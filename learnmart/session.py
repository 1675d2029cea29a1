"""Spark session settings the warehouse jobs are tuned for."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (coalescing small shuffle
# partitions, splitting skewed join partitions, and converting joins to
# broadcast only after measuring the real size), zoneless session time, a
# disk-backed state store for streams whose state grows with the data, and
# no web UI.
JOB_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "learnmart", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` to the
    data (about 128 MB of shuffle per partition); AQE coalesces the rest.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in JOB_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


WAREHOUSE_CONF = "spark.learnmart.warehouse.dir"


def warehouse_root(spark: SparkSession) -> str:
    """Where refresh jobs write tables: ``spark.learnmart.warehouse.dir``, else
    a ``learnmart`` folder under ``spark.sql.warehouse.dir``."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return base.rstrip("/") + "/learnmart"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    Streaming jobs keep their offsets and state under it so a restarted
    query neither loses nor repeats input.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Let DataFrames be checkpointed: in the cluster's shared folder, or in a new
    temporary one where a local session names none. On a cluster that is an error."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        local = tempfile.mkdtemp(prefix="run-", dir="/tmp") if context.master.startswith("local") else None
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or local or checkpoint_dir(spark))


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from a reliable checkpoint, which outlives lost executors."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def held(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and read it back from files, which outlive lost executors.

    Unlike a checkpoint this takes one run of the plan, and readers know the size.
    """
    ensure_checkpoint_dir(df.sparkSession)
    path = f"{df.sparkSession.sparkContext.getCheckpointDir()}/held-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
