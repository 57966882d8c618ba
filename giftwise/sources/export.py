"""Batched CSV export with a row-count manifest.

The importer on the other side accepts files of at most a fixed number of
rows, each carrying the header. Rows are numbered densely (see
`giftwise.functions.ids`), cut into consecutive batches, and each batch is
written by exactly one task, so every file except the last is full.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from giftwise.functions.ids import dense_numbering

BATCH_ROWS = 20_000


def assign_chunks(df: DataFrame, rows: int = BATCH_ROWS) -> DataFrame:
    """Add `chunk` (0-based): rows numbered 1..N where they stand, without a sort, row i in chunk (i - 1) div rows."""
    numbered = dense_numbering(df, name="_gw_row")
    return numbered.withColumn("chunk", F.floor((F.col("_gw_row") - 1) / rows).cast("int")).drop("_gw_row")


def chunk_sizes(chunked: DataFrame) -> DataFrame:
    return chunked.groupBy("chunk").agg(F.count(F.lit(1)).alias("n_rows"))


def write_csv_chunks(chunked: DataFrame, target: str) -> None:
    """One CSV file per chunk under `target/chunk=<k>/`, header first.

    Empty text is written as `""` and NULL as nothing, so the two stay apart.
    A quote inside a text is doubled, as CSV readers expect.
    `target` must not exist yet: each export run writes a new folder.
    """
    (
        chunked.repartition("chunk")
        .write.mode("errorifexists")
        .partitionBy("chunk")
        .option("header", True)
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .csv(target)
    )


def manifest(df: DataFrame, run_time: _dt.datetime | None = None) -> DataFrame:
    """One row: the exported row count and the time of the run."""
    run_time = run_time or _dt.datetime.now()
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "run_time", F.lit(run_time).cast("timestamp")
    )


def export_run(df: DataFrame, root: str, run_id: str | None = None, rows: int = BATCH_ROWS) -> str:
    """Write one complete export run under `root/<run_id>` and return its folder.

    The folder holds the chunked CSV files under `data/` and the manifest
    under `manifest/`. A rerun writes a new run folder; `latest_export` finds
    the newest complete one, so a rerun replaces the previous export for
    every reader without deleting anything.
    """
    run_time = _dt.datetime.now()
    run_id = run_id or run_time.strftime("%Y%m%dT%H%M%S%f")
    folder = os.path.join(root, run_id)
    # The row count is observed while the files are written: one pass over the data.
    observation = Observation("contribution_export")
    chunked = assign_chunks(df, rows=rows).observe(observation, F.count(F.lit(1)).alias("row_count"))
    write_csv_chunks(chunked, os.path.join(folder, "data"))
    row_count = int(observation.get["row_count"])
    spark = df.sparkSession
    (
        spark.createDataFrame([(row_count, run_time)], "row_count bigint, run_time timestamp")
        .coalesce(1)
        .write.mode("errorifexists")
        .json(os.path.join(folder, "manifest"))
    )
    return folder


def latest_export(spark: SparkSession, root: str) -> str | None:
    """The newest run folder under `root` that has a complete manifest, on any file system that Spark reads."""
    try:
        files = spark.read.json(f"{root}/*/manifest", schema="row_count bigint").select(F.input_file_name().alias("file"))
    except AnalysisException:  # no run yet
        return None
    run = files.select(F.max(F.element_at(F.split("file", "/"), -3)).alias("run")).first()["run"]
    return f"{root}/{run}" if run else None
