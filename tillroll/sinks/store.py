"""The KPI store: silver, gold, dashboards and side tables, all replaced day by day.

Layers under one root URI, each with a folder per write and day
(``<layer>/write=<id>/dt=<day>/``):

``silver``       typed lines of a delivered day (Parquet)
``gold``         KPI rows per category and country (Parquet)
``dashboard``    one JSON object per published day
``status``       the gate outcome of the last run of a day (Parquet)
``quarantine``   unparseable values of malformed days (Parquet)
``attainment``   revenue against category targets (Parquet)
``live``         ungated KPI rows kept current by the live stream (Parquet)
``alerts``       gate status changes seen by the alert stream (Parquet)
``restatements`` changes to days after they first became publishable (Parquet)
``contributions`` what each vendor file adds to every KPI row (Parquet)

Any other layer name holds rows of whatever columns it is given; their types
are kept beside the data.

A write never touches files that are there. It adds its own, and a day changes
over at a single moment: when a record, an empty file in ``_days``, says in its
name which write holds the day's layers from now on. So a reader sees a day's
old or new state and never a mixture, a day left without rows is replaced like
any other, a run that is killed leaves every day in one of the two states, and
several runs may write at the same time: of two records for a day, the later one
counts. Writes made inside ``together`` change over as one.

Folders of earlier writes stay, so that readers can finish; ``superseded``
lists those that no day needs any more.
"""

from __future__ import annotations

import datetime as _dt
import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.functions.calendar import as_date
from tillroll.functions.columns import MONEY
from tillroll.sinks import fs

SILVER_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("tx_id", StringType()),
        StructField("category", StringType()),
        StructField("payment_method", StringType()),
        StructField("country", StringType()),
        StructField("amount_eur", DoubleType()),
        StructField("ts", TimestampNTZType()),
        StructField("promo_code", StringType()),
        StructField("dt", DateType()),
    ]
)

GOLD_SCHEMA = StructType(
    [
        StructField("category", StringType()),
        StructField("country", StringType()),
        StructField("total_revenue", DoubleType()),
        StructField("transaction_count", LongType()),
        # exact revenue, kept so that day totals rolled up from gold are exact too
        StructField("revenue_exact", MONEY),
        StructField("dt", DateType()),
    ]
)

DASHBOARD_SCHEMA = StructType(
    [
        StructField("status", StringType()),
        StructField("logical_date", StringType()),
        StructField("total_revenue", DoubleType()),
        StructField("total_transactions", LongType()),
        StructField("dt", DateType()),
    ]
)

STATUS_SCHEMA = StructType(
    [
        StructField("status", StringType()),
        StructField("row_count", LongType()),
        StructField("amount_sum", DoubleType()),
        StructField("total_revenue", DoubleType()),
        StructField("total_transactions", LongType()),
        StructField("dt", DateType()),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("file_name", StringType()),
        StructField("column_name", StringType()),
        StructField("value", StringType()),
        StructField("dt", DateType()),
    ]
)

ATTAINMENT_SCHEMA = StructType(
    [
        StructField("category", StringType()),
        StructField("total_revenue", DoubleType()),
        StructField("target_revenue_eur", DoubleType()),
        StructField("attainment", DoubleType()),
        StructField("dt", DateType()),
    ]
)

ALERT_SCHEMA = StructType(
    [
        StructField("changed_at", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("dt", DateType()),
    ]
)

RESTATEMENT_SCHEMA = StructType(
    [
        StructField("changed_at", TimestampNTZType()),
        StructField("status", StringType()),
        StructField("previous_revenue", DoubleType()),
        StructField("revenue", DoubleType()),
        StructField("change", DoubleType()),
        StructField("dt", DateType()),
    ]
)

CONTRIBUTION_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("category", StringType()),
        StructField("country", StringType()),
        # lines, lines that can't be read, and the exact sum of all amounts, as the gates need them
        StructField("_n", LongType()),
        StructField("_bad", LongType()),
        StructField("_amount", MONEY),
        StructField("revenue_exact", MONEY),
        StructField("transaction_count", LongType()),
        StructField("_positive", LongType()),
        StructField("dt", DateType()),
    ]
)

_LAYERS = {
    "silver": ("parquet", SILVER_SCHEMA),
    "gold": ("parquet", GOLD_SCHEMA),
    "dashboard": ("json", DASHBOARD_SCHEMA),
    "status": ("parquet", STATUS_SCHEMA),
    "quarantine": ("parquet", QUARANTINE_SCHEMA),
    "attainment": ("parquet", ATTAINMENT_SCHEMA),
    "live": ("parquet", GOLD_SCHEMA),
    "alerts": ("parquet", ALERT_SCHEMA),
    "restatements": ("parquet", RESTATEMENT_SCHEMA),
    "contributions": ("parquet", CONTRIBUTION_SCHEMA),
}


# a task that writes this many silver lines sorts some 250 MB
TASK_LINES = 1_000_000

_RECORDS = "_days"
_DAY_FOLDER = re.compile(r"dt=[0-9]{4}-[0-9]{2}-[0-9]{2}\Z")
_HELD, _EMPTY, _GONE = "", "-", "~"


class Store:
    """A KPI store rooted at a URI (local path, HDFS, object store)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._run = ""
        self._changes: dict[_dt.date, dict[str, str]] | None = None

    def path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    # ---------------------------------------------------------------- writes

    @contextmanager
    def together(self) -> Iterator[None]:
        """Writes in this block become visible at its end, all layers of a day at once; after an error, none do.

        Reads through this object see them at once.
        """
        if self._changes is not None:
            yield
            return
        self._run, self._changes = uuid.uuid4().hex[:12], {}
        try:
            yield
            changes = self._changes
        finally:
            self._changes = None
        last: dict[str, int] = {}
        for day, number, *_ in self._records():
            last[day] = max(number, last.get(day, 0))
        for day, marks in sorted(changes.items()):
            layers = ".".join(layer + mark for layer, mark in sorted(marks.items()))
            name = f"{day.isoformat()}.{last.get(day.isoformat(), 0) + 1:08d}.{self._run}.{layers}"
            fs.create_empty(self.spark, f"{self.path(_RECORDS)}/{name}")

    def write(
        self, layer: str, df: DataFrame, days: Iterable[_dt.date] = (), sizes: Mapping[_dt.date, int] | None = None
    ) -> None:
        """Replace the days that ``df`` has rows for, and the listed ``days``, which are left empty without rows.

        Silver lines are regrouped by day first, so that a day's lines go to few
        files. ``sizes`` tells how many lines a day has: one with over ``TASK_LINES``
        is dealt to several tasks, since each sorts its lines in memory.
        """
        with self.together():
            fmt, schema = _LAYERS.get(layer, ("parquet", None))
            folder = f"{self.path(layer)}/write={self._run}"
            if schema is None:
                fs.write_text(self.spark, f"{self.path(layer)}/_types/{self._run}.json", df.schema.json())
                data = df
            else:
                data = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            if layer == "silver":
                parts = {day: -(-n // TASK_LINES) for day, n in (sizes or {}).items() if n > TASK_LINES}
                dealt = F.lit(0)
                for day, n in parts.items():
                    dealt = F.when(F.col("dt") == F.lit(day), F.pmod(F.xxhash64(*data.columns), F.lit(n))).otherwise(dealt)
                data = data.withColumn("_part", dealt).hint("rebalance", F.col("dt"), F.col("_part")).drop("_part")
            writer = data.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("dt")
            if fmt == "json":
                writer = writer.option("ignoreNullFields", "false")
            writer.format(fmt).save(folder)
            written = {_dt.date.fromisoformat(n[3:]) for n in fs.list_names(self.spark, folder) if _DAY_FOLDER.match(n)}
            for day in written.union(days):
                self._changes.setdefault(day, {})[layer] = _HELD if day in written else _EMPTY

    def take_away(self, layer: str, days: Iterable[_dt.date]) -> None:
        """The layer no longer has these days at all."""
        with self.together():
            for day in days:
                self._changes.setdefault(day, {})[layer] = _GONE

    # ----------------------------------------------------------------- reads

    def _records(self) -> Iterator[tuple[str, int, str, list[str]]]:
        """Day, number, write and layers of every record."""
        for name in fs.list_names(self.spark, self.path(_RECORDS)):
            day, number, run, *layers = name.split(".")
            yield day, int(number), run, layers

    def _in_force(self, layer: str) -> dict[_dt.date, tuple[str, str]]:
        """For every day that the layer has: the write that holds it, and whether it has rows."""
        latest: dict[str, tuple[int, str, str]] = {}
        for day, number, run, layers in self._records():
            for mark in (_HELD, _EMPTY, _GONE):
                if layer + mark in layers:
                    latest[day] = max(latest.get(day, (0, "", "")), (number, run, mark))
        found = {_dt.date.fromisoformat(day): (run, mark) for day, (_, run, mark) in latest.items()}
        for day, marks in (self._changes or {}).items():
            if layer in marks:
                found[day] = (self._run, marks[layer])
        return {day: held for day, held in sorted(found.items()) if held[1] != _GONE}

    def _schema(self, layer: str, runs: set[str]) -> StructType:
        """Columns of a layer; where writes of a free layer differ, all of them, each as the first write has it."""
        if layer in _LAYERS:
            return _LAYERS[layer][1]
        fields: dict[str, StructField] = {}
        for run in sorted(runs):
            kept = fs.read_text(self.spark, f"{self.path(layer)}/_types/{run}.json")
            for field in StructType.fromJson(json.loads(kept)):
                fields.setdefault(field.name, field)
        return StructType(list(fields.values()) or [StructField("dt", DateType())])

    def read(self, layer: str, days: Iterable[_dt.date] | None = None) -> DataFrame:
        """The stored rows of a layer as they are now, of the given days or of all; later writes don't change them."""
        held = self._in_force(layer)
        if days is not None:
            wanted = set(days)
            held = {day: found for day, found in held.items() if day in wanted}
        schema = self._schema(layer, {run for run, _ in held.values()})
        base = self.path(layer)
        paths = [f"{base}/write={run}/dt={day.isoformat()}" for day, (run, mark) in held.items() if mark == _HELD]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).format(_LAYERS.get(layer, ("parquet",))[0])
        return reader.option("basePath", base).load(paths).select(*schema.names)

    def read_range(self, layer: str, start: str | _dt.date, end: str | _dt.date) -> DataFrame:
        """Stored rows of days ``start..end``; no other day's files are listed or opened."""
        first, last = as_date(start), as_date(end)
        rows = self.read(layer, [day for day in self._in_force(layer) if first <= day <= last])
        return rows.where(F.col("dt").between(F.lit(first), F.lit(last)))

    def stored_days(self, layer: str) -> list[_dt.date]:
        """Days that the layer has, those without rows included; only names of records are read."""
        return list(self._in_force(layer))

    def superseded(self, layer: str) -> list[str]:
        """Folders of days that later writes replaced; once no reader needs them, they can be deleted."""
        held = {f"write={run}/dt={day.isoformat()}" for day, (run, _) in self._in_force(layer).items()}
        names = lambda path: fs.list_names(self.spark, path)
        writes = [w for w in names(self.path(layer)) if w.startswith("write=")]
        days = [f"{w}/{d}" for w in writes for d in names(f"{self.path(layer)}/{w}") if _DAY_FOLDER.match(d)]
        return [f"{self.path(layer)}/{folder}" for folder in sorted(days) if folder not in held]
