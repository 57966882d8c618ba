"""Session helpers for local runs and for jobs that keep state on disk."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_local_roots: dict[str, str] = {}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "giftwise") -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    On a cluster the session comes from the platform; this is for local runs
    and tests only.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def state_root(spark: SparkSession) -> str:
    """Shared folder for written intermediate tables and streaming state: `spark.checkpoint.dir`.

    On a cluster this must be set to a shared file system. Only a local
    session without the setting gets a temporary folder, one for each
    application.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that write intermediate tables")
    if sc.applicationId not in _local_roots:
        _local_roots[sc.applicationId] = tempfile.mkdtemp(prefix="giftwise-state-")
    return _local_roots[sc.applicationId]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame once as a Parquet table in the shared folder and read it back.

    This cuts the lineage: later steps, and stages run again after a lost
    executor, read the same rows, and only the columns they need.
    """
    path = f"{state_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Write a result for the next system to `results/<name>` in the shared folder, as a run of its own, and read it back.

    `published` finds the newest run, so a rerun replaces the result for every reader while earlier ones stay as they were.
    """
    run = datetime.now(timezone.utc).strftime("r%Y%m%dT%H%M%S%f")
    path = f"{state_root(df.sparkSession)}/results/{name}/run={run}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def published(spark: SparkSession, name: str) -> DataFrame:
    """The rows that the newest run wrote with `publish`."""
    runs = spark.read.parquet(f"{state_root(spark)}/results/{name}")
    return runs.filter(F.col("run") == runs.agg(F.max("run")).first()[0]).drop("run")
