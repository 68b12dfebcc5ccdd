"""Every model, metric and report against its reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from tallyboard.plans import queries
from tallyboard.plans.reference import reference_names, reference_sql
from tests.oracle import assert_same_rows, duck_rows, spark_rows

NAMES = [n for n in reference_names() if hasattr(queries, n)]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, name, folder_name):
    from tests.conftest import data_root

    folder = str(data_root() / folder_name)
    df = getattr(queries, name)(spark, folder)
    cols, rows = spark_rows(df, drop=("_loaded_at",))
    exp_cols, exp_rows = duck_rows(folder, reference_sql(name))
    assert_same_rows(cols, rows, exp_cols, exp_rows)
