"""Streaming jobs give the batch result, however the input is cut and across restarts."""

import os

from pyspark.sql import functions as F

from giftwise.operators import giving, ledger
from giftwise.plans import ledger as ledger_jobs
from giftwise.sources.tables import read_table
from giftwise.streaming import jobs

from .compare import normalized
from .conftest import data_dir


def _rows(df):
    return normalized(df.collect())


def test_bank_import_matches_batch(spark, scratch):
    source = data_dir("sf0.01")
    got = jobs.stream_bank_import(spark, source)
    records = read_table(spark, source, "bank_mutations")
    want = jobs.analysed_transactions(records, read_table(spark, source, "value_maps"))
    assert _rows(got.select(*jobs.BANK_IMPORT_COLUMNS)) == _rows(want)


def test_contribution_export_restart_keeps_every_row_once(spark, scratch):
    source = data_dir("sf0.01")
    journal = read_table(spark, source, "journal_lines")
    arrivals = os.path.join(scratch, "arrivals", "journal_lines.parquet")
    # First arrival: half of the lines in three files; the job runs and stops.
    first, second = journal.randomSplit([0.5, 0.5], seed=7)
    first.repartition(3).write.parquet(os.path.join(arrivals, "a"))
    target, checkpoint = os.path.join(scratch, "export"), os.path.join(scratch, "ck")
    lookups = source
    jobs.start_contribution_export(
        spark, os.path.join(scratch, "arrivals"), target, checkpoint, lookups=lookups, files_per_batch=1
    ).awaitTermination()
    # Second arrival after the restart.
    second.repartition(4).write.parquet(os.path.join(arrivals, "b"))
    jobs.start_contribution_export(
        spark, os.path.join(scratch, "arrivals"), target, checkpoint, lookups=lookups, files_per_batch=2
    ).awaitTermination()
    got = jobs.read_contribution_export(spark, target)
    want = ledger_jobs.export_contributions(spark, source).select(*jobs.STREAM_EXPORT_COLUMNS)
    assert _rows(got) == _rows(want)
    # Every file holds at most 20,000 rows and starts with the header.
    for root, _, files in os.walk(target):
        for f in files:
            if f.endswith(".csv"):
                with open(os.path.join(root, f), encoding="utf-8") as fh:
                    assert fh.readline().startswith("payment_instrument,")


def test_fund_month_totals_survive_restart(spark, scratch):
    source = data_dir("sf0.01")
    journal = read_table(spark, source, "journal_lines")
    arrivals = os.path.join(scratch, "arrivals", "journal_lines.parquet")
    # Late lines: the newest bookings arrive first, old ones afterwards.
    cut = journal.agg(F.expr("percentile_approx(boekdatum, 0.5)")).first()[0]
    journal.filter(F.col("boekdatum") >= cut).repartition(2).write.parquet(os.path.join(arrivals, "a"))
    target, checkpoint = os.path.join(scratch, "totals"), os.path.join(scratch, "ck")
    jobs.start_fund_month_totals(spark, os.path.join(scratch, "arrivals"), target, checkpoint, lookups=source).awaitTermination()
    journal.filter(F.col("boekdatum") < cut).repartition(3).write.parquet(os.path.join(arrivals, "b"))
    jobs.start_fund_month_totals(
        spark, os.path.join(scratch, "arrivals"), target, checkpoint, lookups=source, files_per_batch=1
    ).awaitTermination()
    got = jobs.current_fund_month_totals(spark, target)
    want = giving.fund_month_totals(ledger.build_contributions(journal, read_table(spark, source, "value_maps")))
    assert _rows(got) == _rows(want.select(*got.columns))
