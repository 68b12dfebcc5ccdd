"""Raw tables: reading them, and turning fetched data into raw form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine operational source tables, in landing order.
SOURCE_TABLES = (
    "users",
    "boards",
    "memberships",
    "entries",
    "announcements",
    "announcement_reactions",
    "subscriptions",
    "usage_events",
    "support_requests",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Scan several tables of one folder by name."""
    return {n: read_table(spark, folder, n) for n in names}


def _as_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    dt = field.dataType
    if isinstance(dt, T.StringType):
        return c
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False")).alias(field.name)
    if isinstance(dt, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
    if isinstance(dt, T.TimestampNTZType):
        return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    if isinstance(dt, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        # NaN is a missing value in fetched frames: it lands as NULL, not 'NaN'.
        return F.when(F.isnan(c), F.lit(None)).otherwise(c.cast("string"))
    return c.cast("string")


def to_raw(df: DataFrame) -> DataFrame:
    """Every column as text, names, order and NULLs kept.

    Text is unchanged; booleans become ``True``/``False``; timestamps their
    ISO-8601 text; floating NaN becomes NULL. Row count is unchanged.
    """
    return df.select(*[_as_text(f).alias(f.name) for f in df.schema.fields])
