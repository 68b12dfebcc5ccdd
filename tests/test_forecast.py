"""Churn forecasts: the outcome against plain SQL, the error against the base rate, and no look ahead."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyboard.plans.forecast import churn_forecast
from tallyboard.plans.graph import ModelGraph
from tallyboard.plans.queries import churn_forecast as forecast_of_folder
from tallyboard.sources.raw import read_table

OUTCOME = """
WITH team AS (
    SELECT DISTINCT b.managerId AS manager_id, CAST(e.entryDate AS DATE) AS day
    FROM entries e JOIN boards b ON e.boardId = b.id
    WHERE e.employeeId IS DISTINCT FROM b.managerId
), months AS (
    SELECT DISTINCT u.id AS manager_id, CAST(m AS DATE) AS forecast_date
    FROM users u, range(TIMESTAMP '2026-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 MONTH) t(m)
    WHERE u.role = 'manager' AND CAST(u.createdAt AS TIMESTAMPTZ) < CAST(CAST(m AS VARCHAR) || '+00' AS TIMESTAMPTZ)
)
SELECT m.manager_id, forecast_date, count(t.day) = 0
FROM months m LEFT JOIN team t ON t.manager_id = m.manager_id AND t.day BETWEEN forecast_date AND forecast_date + 30
GROUP BY ALL
"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_outcomes_equal_plain_sql(spark, name):
    from tests.conftest import data_root

    folder = data_root() / name
    duck = duckdb.connect()
    for table in ("users", "boards", "entries"):
        duck.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    found = forecast_of_folder(spark, str(folder)).select("manager_id", "forecast_date", "churned")
    assert sorted(tuple(r) for r in found.collect()) == sorted(duck.sql(OUTCOME).fetchall())


def test_error_is_far_below_that_of_the_base_rate(spark, sf001):
    rows = forecast_of_folder(spark, sf001).collect()
    base = sum(r.churned for r in rows) / len(rows)

    def loss(chance):
        return -sum(math.log(chance(r) if r.churned else 1 - chance(r)) for r in rows) / len(rows)

    assert loss(lambda r: r.churn_probability) < 0.7 * loss(lambda r: base)


def test_later_rows_change_no_forecast(spark, sf001):
    day = dt.date(2026, 7, 1)

    def forecast(cut: bool):
        raw = {n: read_table(spark, sf001, n) for n in ("users", "boards", "entries")}
        if cut:
            raw = {n: df.where(F.col("createdAt").cast("timestamp") < F.lit(day).cast("timestamp")) for n, df in raw.items()}
        g = ModelGraph(spark, raw)
        found = churn_forecast(g.model("stg_users"), g.model("stg_boards"), g.int_entries_enriched)
        return {r.manager_id: r.churn_probability for r in found.where(F.col("forecast_date") == F.lit(day)).collect()}

    assert forecast(cut=True) == pytest.approx(forecast(cut=False)) and forecast(cut=True)


def test_no_rows_give_no_forecasts(spark):
    users = spark.createDataFrame([], "user_id string, role string, created_at timestamp")
    boards = spark.createDataFrame([], "board_id string, created_at timestamp")
    entries = "board_id string, manager_id string, entry_date date, created_at timestamp, is_self_entry boolean"
    nothing = spark.createDataFrame([], entries)
    assert churn_forecast(users, boards, nothing).count() == 0
    # A manager without any entry and any other manager to learn from.
    one = spark.createDataFrame([("m", "manager", dt.datetime(2026, 11, 5))], users.schema)
    rows = churn_forecast(one, boards, nothing).collect()
    assert [(r.forecast_date, r.churn_probability, r.churned) for r in rows] == [(dt.date(2026, 12, 1), 0.5, True)]
