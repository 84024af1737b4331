"""Session construction and the shared folders a run writes to.

Nothing here names a data location: the checkpoint folder comes from ``spark.checkpoint.dir``
and written tables go under ``gearhouse.warehouse.root`` (or ``spark.sql.warehouse.dir``), both
of which a cluster points at shared storage. Without a warehouse folder, a cluster's tables go under
the checkpoint folder too.
"""

from __future__ import annotations

import datetime as _dt
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The extracts describe the business as of this day; reports and date checks use it as "today".
DEFAULT_AS_OF = _dt.date(2025, 1, 1)

WAREHOUSE_ROOT_CONF = "gearhouse.warehouse.root"


def build_session(
    app_name: str = "gearhouse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session tuned for the warehouse workload.

    AQE stays on so that joins whose build side turns out small at run time become broadcast
    joins, skewed join partitions (the house account, the best-selling product) are split, and
    shuffle partitions are coalesced. Timestamps are read in UTC, as the extracts are written.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a home and return it.

    The cluster's ``spark.checkpoint.dir`` is used when it is set. Only a local session with no
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gearhouse-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before building keys")
    return sc.getCheckpointDir()


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the checkpoint folder and read back, for results that a job
    reads several times."""
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/gearhouse-{label}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _is_start_folder(spark: SparkSession, root: str) -> bool:
    """Whether ``root`` is Spark's default warehouse. It lies where the JVM was started, which a program
    may have left since."""
    return root.endswith("/spark-warehouse") and (
        root.endswith(f"{os.getcwd()}/spark-warehouse")
        or root.endswith(spark.sparkContext._jvm.java.io.File("spark-warehouse").getCanonicalPath()))


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which runs write their layer tables.

    Spark's default, a folder where the program was started, isn't used on a cluster: each machine
    would write to its own disk. The tables then go to the checkpoint folder, which all machines share.
    """
    root = spark.conf.get(WAREHOUSE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) and _is_start_folder(spark, root.rstrip("/")):
            shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            if shared:
                root = f"{shared.rstrip('/')}/gearhouse-warehouse"
            elif not spark.sparkContext.master.startswith("local"):  # a local cluster is on one machine
                raise RuntimeError(f"set {WAREHOUSE_ROOT_CONF} or spark.sql.warehouse.dir to a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder no earlier run has used, for one job's written tables."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{warehouse_root(spark)}/gearhouse/{label}/{stamp}-{uuid.uuid4().hex[:10]}"
