"""Session settings and the shared work folder.

Jobs that write outputs or cut lineage need a folder every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``. Only a
local session (tests, a laptop run) with no such setting gets a private folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock, adaptive execution with skew
# splitting, and exact (non-legacy) datetime parsing.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_DIR_CONF = "spark.ledgerwise.output.dir"


def build_session(master: str | None = None, app_name: str = "ledgerwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Uses the checkpoint folder of the session (``spark.checkpoint.dir``). A
    local session without one gets a fresh private folder; a cluster session
    without one is an error, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwise-checkpoints-"))
    return sc.getCheckpointDir()


def output_dir(spark: SparkSession, tables_dir: str) -> str:
    """The lasting home of the outputs of the jobs over one folder of tables.

    It is ``spark.ledgerwise.output.dir`` when the session sets it, else a folder
    in ``spark.checkpoint.dir`` that depends only on ``tables_dir``, so a later
    session finds what an earlier one wrote.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    name = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    # Spark keeps a session's checkpoints in a folder of its own in there.
    shared = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{shared.rstrip('/')}/outputs/{name}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back.

    Later steps then start from durable files: nothing upstream runs twice, and
    a lost executor costs only the tasks of the current step.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark).rstrip('/')}/staged/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
