"""Structured Streaming jobs that react to vendor files as they land.

The stream is the ``deliveries`` log (one row per file arrival), read with a
file source: in production the landing process appends a Parquet file per
batch of arrivals to a folder; any path or glob works. Lines come from the
``delivery_rows`` table, which every micro-batch loads anew, so that lines landed
since the stream began are seen.

Each stateful job keeps its own append-only log of the arrivals it has seen
(``_arrivals/batch_id=<n>/day=<d>``, rewritten whole if a batch is replayed) and, per
micro-batch, rebuilds exactly the days the batch's arrivals name from that
log. Every write replaces whole day partitions, so replaying a batch after a
restart, or splitting the stream into batches differently, leaves the same
store. Within a batch, the order of arrivals is honoured by the day timeline
(``operators.timeline``): a day's state after each arrival instant is derived
from running sums over its arrivals in ``arrived_at`` order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from tillroll.functions.columns import COUNTING_FILE_PATTERN, NAMING_FILE_PATTERN, file_day
from tillroll.functions.sizing import checkpoint_small
from tillroll.operators.deliveries import late_arrivals
from tillroll.operators.gates import Gate, gated_groups
from tillroll.operators.kpis import kpi_measures, positive_lines
from tillroll.operators.timeline import (
    lines_in_force,
    ok_moments,
    restatement_alerts,
    status_changes,
    status_timeline,
)
from tillroll.plans.daily import dashboards_from_gold, gold_from_lines
from tillroll.sinks.store import Store
from tillroll.sources.bronze import LINE_COLUMNS, Bronze
from tillroll.sources.tables import DELIVERIES_SCHEMA, Landing


def deliveries_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The deliveries log as a stream (a folder or glob of Parquet files)."""
    reader = spark.readStream.schema(DELIVERIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def with_file_day(arrivals: DataFrame) -> DataFrame:
    """Add ``dt`` (day named, ``.tmp`` copies included) and ``counts`` (a counting name)."""
    name = F.col("file_name")
    return arrivals.withColumn("dt", file_day(name, NAMING_FILE_PATTERN)).withColumn(
        "counts", name.rlike(COUNTING_FILE_PATTERN) & F.col("dt").isNotNull()
    )


class _DayRebuilder:
    """``foreachBatch`` handler: log the batch's arrivals, then rebuild the days they name."""

    def __init__(self, store: Store, rows: Callable[[], DataFrame], gate: Gate):
        self.store = store
        self.rows = rows
        self.gate = gate

    @property
    def log_path(self) -> str:
        return f"{self.store.root}/_arrivals"

    def _log(self, batch: DataFrame, batch_id: int, days: list) -> Landing:
        cols = [f.name for f in DELIVERIES_SCHEMA.fields]
        named = with_file_day(batch).where("dt is not null").select(*cols, F.col("dt").alias("day"))
        named.write.mode("overwrite").partitionBy("day").parquet(f"{self.log_path}/batch_id={batch_id}")
        schema = StructType([*DELIVERIES_SCHEMA.fields, StructField("day", DateType())])
        log = self.store.spark.read.schema(schema).parquet(self.log_path).where(F.col("day").isin(days))
        return Landing(deliveries=log.select(*cols), rows=self.rows())

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        named = with_file_day(batch).where(F.col("dt").isNotNull())
        days = [r["dt"] for r in named.select("dt").distinct().collect()]
        if days:
            self.rebuild(Bronze.for_days(self._log(batch, batch_id, days), days), days)

    def rebuild(self, bronze: Bronze, days: list) -> None:
        raise NotImplementedError


class GatedRebuilder(_DayRebuilder):
    """Rebuild silver as of the last moment each day was readable, and gold plus dashboard as of the last it was ok."""

    def rebuild(self, bronze: Bronze, days: list) -> None:
        timeline = checkpoint_small(status_timeline(bronze, self.gate))
        readable = timeline.where("bad_lines = 0").groupBy("dt").agg(
            F.max("at").alias("readable_at"), F.max_by("row_count", "at").alias("row_count")
        )
        sizes = {r["dt"]: r["row_count"] for r in readable.select("dt", "row_count").collect()}
        stored = list(sizes)
        moments = ok_moments(timeline)
        ever_ok = [r["dt"] for r in moments.select("dt").collect()]
        with self.store.together():
            if stored:
                lines = lines_in_force(bronze, readable, "readable_at")
                self.store.write("silver", lines.select(*LINE_COLUMNS), days=stored, sizes=sizes)
            if ever_ok:
                lines = lines_in_force(bronze, moments, "last_ok_at").where(F.col("dt").isin(ever_ok))
                self.store.write("gold", gold_from_lines(lines), days=ever_ok)
                days_df = bronze.calendar().where(F.col("dt").isin(ever_ok))
                self.store.write("dashboard", dashboards_from_gold(self.store.read("gold", ever_ok), days_df))


class LiveKpiRebuilder(_DayRebuilder):
    """Replace the ungated KPI rows of each touched day (a malformed day loses its rows)."""

    def rebuild(self, bronze: Bronze, days: list) -> None:
        g = gated_groups(bronze, ["category", "country"], kpi_measures(), positive_lines(), keep="valid")
        rows = g.select(
            "dt",
            "category",
            "country",
            F.col("total_revenue").cast("double").alias("total_revenue"),
            F.col("transaction_count").cast("bigint").alias("transaction_count"),
            F.col("total_revenue").alias("revenue_exact"),
        )
        self.store.write("live", rows, days=days)


class AlertRebuilder(_DayRebuilder):
    """Replace each touched day's status-change alerts, derived from its full arrival history."""

    def rebuild(self, bronze: Bronze, days: list) -> None:
        self.store.write("alerts", status_changes(status_timeline(bronze, self.gate)), days=days)


class RestatementRebuilder(_DayRebuilder):
    """Replace each touched day's restatement alerts, derived from its full arrival history."""

    def rebuild(self, bronze: Bronze, days: list) -> None:
        self.store.write("restatements", restatement_alerts(bronze, self.gate), days=days)


def _run(stream: DataFrame, handler: _DayRebuilder, checkpoint: str, available_now: bool):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_arrivals(
    spark: SparkSession, source: str, rows: Callable[[], DataFrame], store: Store, gate: Gate = Gate(),
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Start the gated stream; returns the ``StreamingQuery``."""
    stream = deliveries_stream(spark, source, max_files_per_trigger)
    return _run(stream, GatedRebuilder(store, rows, gate), f"{store.root}/_checkpoints/arrivals", available_now)


def stream_daily_kpis(
    spark: SparkSession, source: str, rows: Callable[[], DataFrame], store: Store,
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Start the live, ungated KPI stream; the table is ``store.read("live")``."""
    stream = deliveries_stream(spark, source, max_files_per_trigger)
    return _run(stream, LiveKpiRebuilder(store, rows, Gate()), f"{store.root}/_checkpoints/live", available_now)


def stream_gate_alerts(
    spark: SparkSession, source: str, rows: Callable[[], DataFrame], store: Store, gate: Gate = Gate(),
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Start the gate-alert stream; alerts are ``store.read("alerts")``."""
    stream = deliveries_stream(spark, source, max_files_per_trigger)
    return _run(stream, AlertRebuilder(store, rows, gate), f"{store.root}/_checkpoints/alerts", available_now)


def stream_restatement_alerts(
    spark: SparkSession, source: str, rows: Callable[[], DataFrame], store: Store, gate: Gate = Gate(),
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Start the restatement-alert stream; alerts are ``store.read("restatements")``."""
    stream = deliveries_stream(spark, source, max_files_per_trigger)
    handler = RestatementRebuilder(store, rows, gate)
    return _run(stream, handler, f"{store.root}/_checkpoints/restatements", available_now)


def stream_late_arrivals(
    spark: SparkSession, source: str, out_path: str, grace_hours: float = 48.0,
    available_now: bool = True, max_files_per_trigger: int | None = None,
):
    """Start a stateless stream appending late counting arrivals to Parquet at ``out_path``.

    The file sink commits each batch exactly once, so a restart neither loses
    nor repeats rows.
    """
    stream = with_file_day(deliveries_stream(spark, source, max_files_per_trigger))
    late = late_arrivals(stream.where("counts"), grace_hours)
    writer = (
        late.writeStream.format("parquet")
        .option("path", f"{out_path}/rows")
        .option("checkpointLocation", f"{out_path}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
