"""Structured Streaming versions of the bank import and the contribution jobs.

New bank statement files and journal exports arrive as Parquet files in a
folder. Each job reads them as a stream with the declared schema, applies
the same operators as the batch jobs, and keeps its progress (and state) in
a checkpoint folder, so a restart neither loses nor repeats rows and the
final result does not depend on how the input was cut into batches.

- bank import: stateless, appended to a Parquet transaction table;
- contribution export: stateless, appended as CSV files of at most 20,000
  rows, each with a header;
- fund and month totals: a stateful aggregation without watermark (late
  bookings still count in their own month); every batch appends its updated
  totals, tagged with the batch id, to a change table whose newest row per
  key is the current total.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from giftwise.operators import banking as bk
from giftwise.operators import giving
from giftwise.operators import ledger
from giftwise.session import state_root
from giftwise.sources.export import BATCH_ROWS
from giftwise.sources.tables import SCHEMAS, read_table, table_path

# Written for NULL on read-back, so that a quoted empty text stays ''.
CSV_NULL_ON_READ = "\u0000"

STREAM_EXPORT_COLUMNS = [
    "payment_instrument", "receive_date", "financial_type", "total_amount", "note",
    "contribution_contact_id", "boekstuk", "bankinfo",
]
STREAM_EXPORT_SCHEMA = (
    "payment_instrument string, receive_date date, financial_type string, total_amount decimal(18,2), "
    "note string, contribution_contact_id bigint, boekstuk string, bankinfo string"
)
BANK_IMPORT_COLUMNS = [
    "mutation_id", "line_no", "amount", "booking_date", "description", "party_iban", "party_bic",
    "contact_id", "party_name", "ignored", "reason", "purpose_label", "financial_type_id",
]


def stream_table(spark: SparkSession, source: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read table `name` under `source` as a stream of its Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(source, name)
    if not os.path.isfile(path):
        # New files may arrive in subfolders, one per delivery.
        return reader.option("recursiveFileLookup", "true").parquet(path)
    # A local table stored as one file: stream the folder, restricted to that file name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def analysed_transactions(records: DataFrame, value_maps: DataFrame) -> DataFrame:
    """Bank records (batch or stream) to analysed transaction rows."""
    tx = bk.analyse_transactions(bk.normalize_transactions(bk.flatten_mutations(records)))
    return bk.analyse_purpose(tx, value_maps).select(*BANK_IMPORT_COLUMNS)


def start_bank_import(
    spark: SparkSession, source: str, target: str, checkpoint: str, lookups: str | None = None,
    available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append analysed transactions of newly arrived bank records to the Parquet table `target`."""
    records = stream_table(spark, source, "bank_mutations", files_per_batch)
    value_maps = read_table(spark, lookups or source, "value_maps")
    writer = (
        analysed_transactions(records, value_maps)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def contribution_rows(journal: DataFrame, value_maps: DataFrame) -> DataFrame:
    return ledger.build_contributions(journal, value_maps).select(*STREAM_EXPORT_COLUMNS)


def start_contribution_export(
    spark: SparkSession, source: str, target: str, checkpoint: str, lookups: str | None = None,
    available_now: bool = True, files_per_batch: int | None = None, rows: int = BATCH_ROWS,
) -> StreamingQuery:
    """Append contribution rows of new journal lines as CSV files of at most `rows` rows with a header."""
    journal = stream_table(spark, source, "journal_lines", files_per_batch)
    value_maps = read_table(spark, lookups or source, "value_maps")
    writer = (
        contribution_rows(journal, value_maps)
        .writeStream.format("csv")
        .option("header", True)
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("maxRecordsPerFile", rows)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(target)


def read_contribution_export(spark: SparkSession, target: str) -> DataFrame:
    """The exported rows, with empty text and NULL kept apart."""
    return (
        spark.read.schema(STREAM_EXPORT_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL_ON_READ)
        .csv(target)
    )


def start_fund_month_totals(
    spark: SparkSession, source: str, target: str, checkpoint: str, lookups: str | None = None,
    available_now: bool = True, files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep running totals per fund label and booking month; state survives restarts."""
    journal = stream_table(spark, source, "journal_lines", files_per_batch)
    value_maps = read_table(spark, lookups or source, "value_maps")
    totals = giving.fund_month_totals(ledger.build_contributions(journal, value_maps))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        # A retried batch appends identical rows again; readers take the newest row per key.
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(target)

    writer = (
        totals.writeStream.outputMode("update")
        .foreachBatch(append_changes)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_fund_month_totals(spark: SparkSession, target: str) -> DataFrame:
    """Newest total per (fund, month) from the change table."""
    changes = spark.read.parquet(target)
    newest = changes.groupBy("financial_type", "month").agg(
        F.max(F.struct("batch_id", "n_lines", "net_amount")).alias("_t")
    )
    return newest.select(
        "financial_type", "month", F.col("_t.n_lines").alias("n_lines"), F.col("_t.net_amount").alias("net_amount")
    )


def _run_folder(spark: SparkSession, job: str) -> str:
    return os.path.join(state_root(spark), "streams", f"{job}-{uuid.uuid4().hex}")


def stream_bank_import(spark: SparkSession, source: str) -> DataFrame:
    """Run the bank import stream over everything available and return the transaction table."""
    folder = _run_folder(spark, "bank_import")
    start_bank_import(spark, source, os.path.join(folder, "table"), os.path.join(folder, "checkpoint")).awaitTermination()
    return spark.read.parquet(os.path.join(folder, "table"))


def stream_contribution_export(spark: SparkSession, source: str) -> DataFrame:
    """Run the contribution export stream over everything available and return the exported rows."""
    folder = _run_folder(spark, "contribution_export")
    target = os.path.join(folder, "export")
    start_contribution_export(spark, source, target, os.path.join(folder, "checkpoint")).awaitTermination()
    return read_contribution_export(spark, target)


def stream_fund_month_totals(spark: SparkSession, source: str) -> DataFrame:
    """Run the totals stream over everything available and return the current totals."""
    folder = _run_folder(spark, "fund_month_totals")
    target = os.path.join(folder, "totals")
    start_fund_month_totals(spark, source, target, os.path.join(folder, "checkpoint")).awaitTermination()
    return current_fund_month_totals(spark, target)
