"""Repeated journal lines are found by all their columns. The lines are made up for the test."""

from giftwise.operators.ledger import JOURNAL_COLUMNS, repeated_journal_lines


def test_repeated_lines_are_grouped_by_a_digest(spark):
    line = lambda **own: tuple(own.get(c) for c in JOURNAL_COLUMNS)
    rows = [line(boekstuk="1", opc="a"), line(boekstuk="1", opc="a"), line(boekstuk="1", mutd="a"), line(boekstuk="2", opc=""), line(boekstuk="2"), *[line(project='x","opc":"y')] * 3]
    found = repeated_journal_lines(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in JOURNAL_COLUMNS)))
    assert sorted(((r.boekstuk, r.n_copies) for r in found.collect()), key=str) == [("1", 2), (None, 3)]
    # Whole lines as keys fill the memory of a task.
    keys = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [")[1].split("]")[0]
    assert len(keys.split(",")) == 6
