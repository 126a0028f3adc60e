"""The stored tables a load job reads and appends to.

A warehouse is a folder of Parquet tables that this library writes,
optionally on top of a read-only snapshot folder (``base``) holding
``<table>.parquet`` datasets. Reading a table gives the snapshot rows plus
every appended load.

Every run of a load writes under a ``load_id`` of its own and is confirmed by
one marker once all its tables are complete. Readers ignore rows of loads
without a marker, so a load that stopped half-way leaves no trace in results
and is simply run again. Callers find the rows to add against the whole stored
table, all earlier loads included, so a batch applied twice adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources import schemas
from shoplens.sources.tables import table_path

# Stored tables and the extra columns their appended rows carry.
EXTRA_COLUMNS = {"app_users": [T.StructField("signup_key", T.StringType())]}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables, under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/shoplens/{label}-{uuid.uuid4().hex[:12]}"


def new_load_id() -> str:
    """A name for one run of a load."""
    return uuid.uuid4().hex


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _schema(self, name: str) -> T.StructType:
        fields = list(schemas.TABLES[name].fields) + EXTRA_COLUMNS.get(name, [])
        return T.StructType(fields)

    def confirm(self, *load_ids: str) -> None:
        """Makes the rows of finished loads part of the stored tables, all at once."""
        self.spark.createDataFrame([(i,) for i in load_ids], "load_id string").coalesce(1).write.mode("append").parquet(self.path("loads"))

    def confirmed(self) -> list[str]:
        """The finished loads: one short name per run."""
        if not _exists(self.spark, self.path("loads")):
            return []
        return [r.load_id for r in self.spark.read.schema("load_id string").parquet(self.path("loads")).distinct().collect()]

    def _written(self, name: str, load_ids: list[str]) -> DataFrame | None:
        path = self.path(name)
        if not load_ids or not _exists(self.spark, path):
            return None
        schema = self._schema(name)
        full = T.StructType(schema.fields + [T.StructField("load_id", T.StringType()), T.StructField("day", T.DateType())])
        return self.spark.read.schema(full).parquet(path).where(F.col("load_id").isin(load_ids)).drop("day")

    def appended(self, name: str) -> DataFrame | None:
        """Rows appended by finished loads, or None when nothing was appended yet."""
        rows = self._written(name, self.confirmed())
        return None if rows is None else rows.drop("load_id")

    def table(self, name: str) -> DataFrame:
        """The stored table: snapshot rows plus appended rows (copies kept)."""
        schema = self._schema(name)
        parts = []
        if self.base is not None and _exists(self.spark, table_path(self.base, name)):
            snap = self.spark.read.schema(schemas.TABLES[name]).parquet(table_path(self.base, name))
            for f in schema.fields:
                if f.name not in snap.columns:
                    snap = snap.withColumn(f.name, F.lit(None).cast(f.dataType))
            parts.append(snap.select(*[f.name for f in schema.fields]))
        app = self.appended(name)
        if app is not None:
            parts.append(app)
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, name: str, rows: DataFrame, load_id: str | Column, time_col: str | None = "ts") -> None:
        """Writes ``rows`` as load ``load_id`` of table ``name`` (a column where the rows
        belong to several loads); ``confirm`` makes them visible. Partitioned by load and by the date of
        ``time_col``; within a date, rows are laid out by user and time."""
        schema = self._schema(name)
        cols = [f.name for f in schema.fields]
        day = F.to_date(F.col(time_col)) if time_col else F.lit(None).cast("date")
        typed = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
        load = F.lit(load_id) if isinstance(load_id, str) else load_id
        out = rows.select(*typed, load.alias("load_id"), day.alias("day"))
        sort_cols = [c for c in ("user_id", time_col) if c and c in cols]
        # Range partitioning on (day, user, time) splits a heavy day over
        # several tasks; each file then holds one sorted slice of the day.
        (
            out.repartitionByRange("load_id", "day", *sort_cols)
            .sortWithinPartitions("day", *sort_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id", "day")
            .parquet(self.path(name))
        )

    def load_rows(self, name: str, load_id: str) -> DataFrame:
        """The rows that load ``load_id`` wrote to table ``name``."""
        return self.rows_by_load(name, [load_id]).drop("load_id")

    def rows_by_load(self, name: str, load_ids: list[str]) -> DataFrame:
        """The rows that the given loads wrote to table ``name``, with their ``load_id``."""
        rows = self._written(name, load_ids)
        schema = T.StructType([*self._schema(name).fields, T.StructField("load_id", T.StringType())])
        return self.spark.createDataFrame([], schema) if rows is None else rows

    def write_result(self, name: str, df: DataFrame) -> DataFrame:
        """Replaces a derived table with ``df`` and returns it read back."""
        path = self.path(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def result(self, name: str) -> DataFrame | None:
        """A derived table as last written, or None."""
        return self.spark.read.parquet(self.path(name)) if _exists(self.spark, self.path(name)) else None
