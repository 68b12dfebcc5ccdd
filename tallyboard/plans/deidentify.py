"""Copies of the source tables without personal data, for development: joins still work, people cannot be told."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that say something about a person or a team, by table.
REDACTED = {
    "users": ["fullName", "email", "orgName", "jobTitle", "linkedinUrl", "birthday"],
    "boards": ["name", "description", "inviteCode", "reviewDate"],
    "entries": ["title", "description", "certificationUrl", "goalTag", "managerNote"],
    "announcements": ["title", "message"],
    "support_requests": ["message"],
}


def treatment(table: str, column: str) -> str:
    """``key`` (pseudonyms), ``redacted`` (one fixed value) or ``kept``."""
    if column in REDACTED.get(table, []):
        return "redacted"
    return "key" if column == "id" or column.endswith(("Id", "_id")) else "kept"


def pseudonym(value: Column, secret: str) -> Column:
    """A digest that only holders of ``secret`` can compute; equal values give equal ones, NULL stays NULL."""
    inner = F.sha2(F.concat(F.lit(f"{secret}|inner|"), value), 256)
    return F.sha2(F.concat(F.lit(f"{secret}|outer|"), inner), 256)


def deidentified(df: DataFrame, table: str, secret: str) -> DataFrame:
    """``df`` with the same rows, columns and NULLs, its keys replaced and its personal data blanked."""

    def treated(column: str) -> Column:
        kind, value = treatment(table, column), F.col(column)
        if kind == "key":
            return pseudonym(value, secret)
        if kind == "redacted":
            # The birthday stays a date, so that the staged table can still be built.
            return F.when(value.isNotNull(), F.lit("1900-01-01" if column == "birthday" else "redacted"))
        return value

    return df.select(*[treated(c).alias(c) for c in df.columns])


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs and different values of every column, with its treatment.

    Equal values are counted before they are dealt to tasks, so a value that fills a column moves once per task.
    """

    def cells(table: str, df: DataFrame) -> DataFrame:
        each = [F.struct(F.lit(c).alias("column_name"), F.lit(treatment(table, c)).alias("treatment"), F.col(c).alias("value")) for c in df.columns]
        return df.select(F.lit(table).alias("table_name"), F.inline(F.array(*each)))

    column = ["table_name", "column_name", "treatment"]
    values = reduce(DataFrame.unionByName, [cells(t, df) for t, df in tables.items()]).groupBy(*column, "value").agg(F.count("*").alias("n"))
    # One row without a count for each column, so that columns of empty tables are listed too.
    named = [(t, c, treatment(t, c), None, 0) for t, df in tables.items() for c in df.columns]
    spark = next(iter(tables.values())).sparkSession
    values = values.unionByName(spark.createDataFrame(named, ", ".join(f"{c} string" for c in column) + ", value string, n long"))
    return values.groupBy(*column).agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )
