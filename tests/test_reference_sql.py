"""Every job that has a DuckDB statement returns the same rows as that statement.

The statements are checked on a regular scale of the tables and on the small copy that
carries nulls, repeated rows and repeated keys.
"""

import pytest

from giftwise import plans
from giftwise.plans import banking, contacts, history, ledger, mandates, migration

from .compare import assert_same
from .conftest import data_dir

MODULES = (banking, contacts, history, ledger, mandates, migration)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", plans.reference_sql_names())
def test_matches_reference_sql(spark, scale, name):
    source = data_dir(scale)
    job = next(getattr(m, name) for m in MODULES if hasattr(m, name))
    assert_same(job(spark, source), plans.reference_sql(name), source)
