"""Every report that has SQL gives the same rows as its SQL, on two folders:
the small sample and the folder of odd rows (nulls, repeats, repeated keys)."""

from __future__ import annotations

import os

import pytest

from portlake.plans import reports, reports_sql

from compare import assert_same

SQL = reports_sql.all_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, name, folder):
    sf_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(reports, name)(spark, sf_dir)
    assert_same(df, sf_dir, SQL[name])
