"""Loading the delivery tables.

A vendor drops CSV files into a folder; the landing process records each file
that becomes visible as one ``deliveries`` row and each of its data lines as
one ``delivery_rows`` row (fields kept as the text that was delivered). Every
job in this package starts from these two tables, wherever they are stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DELIVERIES_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("file_name", StringType()),
        StructField("arrived_at", TimestampNTZType()),
        StructField("header", StringType()),
    ]
)

DELIVERY_ROWS_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("tx_id", StringType()),
        StructField("category", StringType()),
        StructField("payment_method", StringType()),
        StructField("country", StringType()),
        StructField("amount_eur", StringType()),
        StructField("ts", StringType()),
        StructField("promo_code", StringType()),
    ]
)

TARGETS_SCHEMA = StructType(
    [
        StructField("category", StringType()),
        StructField("target_revenue_eur", DoubleType()),
    ]
)

REVIEWS_SCHEMA = StructType(
    [
        StructField("review_id", LongType()),
        StructField("delivery_id", LongType()),
        StructField("verdict", StringType()),
        StructField("reviewed_at", TimestampNTZType()),
        StructField("reviewer", StringType()),
        StructField("note", StringType()),
    ]
)


@dataclass(frozen=True)
class Landing:
    """The landed vendor deliveries: file arrivals and their lines.

    A source that has numbers and moments typed already also gives the same lines
    as ``typed_fields`` makes them, so that they aren't parsed from text.
    """

    deliveries: DataFrame
    rows: DataFrame
    typed: DataFrame | None = None


def _table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def load_landing(spark: SparkSession, tables_dir: str) -> Landing:
    """The ``deliveries`` and ``delivery_rows`` tables stored as Parquet under ``tables_dir``."""
    return Landing(
        deliveries=_table(spark, tables_dir, "deliveries", DELIVERIES_SCHEMA),
        rows=_table(spark, tables_dir, "delivery_rows", DELIVERY_ROWS_SCHEMA),
    )


def load_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue target per category (a small, fixed-size table)."""
    return _table(spark, tables_dir, "category_targets", TARGETS_SCHEMA)


def load_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operators' verdicts on deliveries."""
    return _table(spark, tables_dir, "delivery_reviews", REVIEWS_SCHEMA)
