"""Reading the stored tables.

A folder of tables holds one Parquet dataset per table, named
``<folder>/<table>.parquet`` (a file or a directory of files). Readers apply
the declared schema instead of inferring one, so a scan reads only the
columns a plan needs and types never drift between files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table or batch of ``folder`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: redelivered copies are equal in every column.

    ``distinct`` is a hash aggregate that combines before the shuffle.
    """
    return events.distinct()


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id; copies are equal in every column."""
    return orders.distinct()


@dataclass(frozen=True)
class Tables:
    """The three stored tables, as read (copies included)."""

    users: DataFrame
    events: DataFrame
    orders: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(
            users=read_table(spark, folder, "app_users"),
            events=read_table(spark, folder, "app_events"),
            orders=read_table(spark, folder, "app_orders"),
        )
