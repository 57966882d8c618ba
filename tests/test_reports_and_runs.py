"""Approximate reports against exact values, the CSV export by round trip, and the full migration run."""

from __future__ import annotations

import bisect
import csv
import datetime as dt
import glob
import math
import os

import pytest
from pyspark.sql import functions as F
from giftwise.operators import contacts, giving
from giftwise.plans import banking as banking_jobs
from giftwise.plans import ledger as ledger_jobs
from giftwise.plans import migration
from giftwise.sources import export

from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def contributions(request, spark):
    return ledger_jobs.export_contributions(spark, data_dir(request.param)).cache()


def test_distinct_donors_within_five_percent(contributions):
    named = contributions.filter(
        F.col("contribution_contact_id").isNotNull() & ~F.col("contribution_contact_id").isin(1, 2)
    )
    exact = {
        (r.financial_type, r.year): r.n
        for r in named.groupBy("financial_type", F.year("receive_date").alias("year"))
        .agg(F.countDistinct("contribution_contact_id").alias("n"))
        .collect()
    }
    approx = {(r.financial_type, r.year): r.n_donors for r in giving.approx_distinct_donors(contributions).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)


def _rank_ok(sorted_values, value, target: int, slack: float) -> bool:
    lo = bisect.bisect_left(sorted_values, value) + 1
    hi = bisect.bisect_right(sorted_values, value)
    return lo <= hi and lo - slack <= target <= hi + slack


def test_gift_quantiles_within_one_percent_of_rank(contributions):
    positive = contributions.filter(F.col("total_amount") > 0)
    amounts: dict[str, list] = {}
    for r in positive.select("financial_type", "total_amount").collect():
        amounts.setdefault(r.financial_type, []).append(r.total_amount)
    got = {r.financial_type: r for r in giving.approx_gift_quantiles(contributions).collect()}
    assert set(got) == set(amounts)
    for fund, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[fund]
        assert row.n_gifts == n
        assert _rank_ok(values, row.median_amount, math.ceil(0.5 * n), 0.01 * n), fund
        assert _rank_ok(values, row.p90_amount, math.ceil(0.9 * n), 0.01 * n), fund


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def test_export_round_trip(spark, tmp_path):
    source = data_dir("odd")
    df = ledger_jobs.export_contributions(spark, source)
    folder = export.export_run(df, str(tmp_path / "exports"), run_id="run1", rows=1000)
    assert export.latest_export(spark, str(tmp_path / "none")) is None
    assert export.latest_export(spark, str(tmp_path / "exports")) == folder
    # Read with Python's csv module, which keeps an empty text ("") apart from NULL (nothing).
    rows, sizes = [], []
    for chunk_dir in sorted(glob.glob(os.path.join(folder, "data", "chunk=*")), key=lambda p: int(p.rsplit("=", 1)[1])):
        files = glob.glob(os.path.join(chunk_dir, "*.csv"))
        assert len(files) == 1  # one file per batch
        with open(files[0], encoding="utf-8", newline="") as f:
            reader = csv.reader(f, quoting=csv.QUOTE_NOTNULL)
            assert next(reader) == df.columns  # every file carries the header
            batch = [tuple(r) for r in reader]
        rows.extend(batch)
        sizes.append(len(batch))
    want = [tuple(_as_text(v) for v in r) for r in df.collect()]
    assert sorted(rows, key=repr) == sorted(want, key=repr)
    assert all(n == 1000 for n in sizes[:-1]) and 0 < sizes[-1] <= 1000
    manifest = spark.read.json(os.path.join(folder, "manifest")).first()
    assert manifest["row_count"] == len(want)


def test_prepared_contacts_have_one_row_per_id(spark):
    prepared = migration.prepare_contacts(spark, data_dir("odd"))
    assert prepared.count() == prepared.select("contact_id").distinct().count()
    assert prepared.filter(F.col("contact_id").isNull()).count() == 0


def test_csv_keeps_any_text(spark, tmp_path):
    texts = ['say "yes"', 'a "b", c', "back\\slash", 'ends with \\"', "two\nlines", "", None, " padded ", '"']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, note string")
    export.write_csv_chunks(df.withColumn("chunk", F.lit(0)), str(tmp_path / "out"))
    (path,) = glob.glob(str(tmp_path / "out" / "chunk=0" / "*.csv"))
    with open(path, encoding="utf-8", newline="") as f:
        rows = list(csv.reader(f, quoting=csv.QUOTE_NOTNULL))
    assert {int(n): t for n, t in rows[1:]} == dict(enumerate(texts))


def test_each_statement_is_reconciled_once(spark):
    source = data_dir("odd")
    lines = banking_jobs.reconcile_first_imports(spark, source)
    assert lines.select("delivery", "mutation_id", "line_no").distinct().count() == lines.count() > 0
    assert lines.filter("route = 'create' and contact_id is null or route = 'ignore' and contact_id is not null").isEmpty()
    assert {tuple(r) for r in lines.select("basis", "route").distinct().collect()} <= {("ignore", "ignore"), ("reference", "create"), ("name", "create"), ("name", "review")}
    quality = banking_jobs.bank_match_quality(spark, source).collect()
    assert sum(r.n_lines for r in quality) == lines.count()
    assert all(abs(r.ignored_share + r.created_share + r.review_share - 1) < 1e-9 for r in quality)


def test_extra_contacts_are_cleansed(spark):
    prepared = migration.prepare_contacts(spark, data_dir("sf0.01"))
    extra = prepared.filter(F.col("origin") == contacts.ORIGIN_EXTRA)
    flagged = extra.filter(F.lower("flags").contains("kdi"))
    assert flagged.filter(~F.col("surname").endswith(contacts.DEACONRY_SUFFIX)).isEmpty()
