"""Export current transaction lines as headered daily CSV files.

Files are written by Spark into a staging folder, one file per day and piece
(lines are spread over pieces by a hash of the line, so every line lands in
exactly one piece), and only then renamed to their final names
(``transactions_<day>.csv`` or ``transactions_<day>_part<N>.csv``). A reader
of the target folder therefore never sees a half-written file under a final
name. Amounts and sale times are written as delivered, so reading the export
back gives the same values.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import USUAL_COLUMNS
from tillroll.sinks import fs

STAGING_PREFIX = "_staging-"


def export_name(day: _dt.date, part: int, parts: int) -> str:
    return f"transactions_{day.isoformat()}.csv" if parts == 1 else f"transactions_{day.isoformat()}_part{part}.csv"


def export_daily_csv(lines: DataFrame, days: list[_dt.date], out_dir: str, parts: int = 1) -> list[str]:
    """Write ``lines`` (with ``dt``, text fields, ``amount_text`` and ``ts_text``) as daily CSV files.

    ``days`` lists every day to export; a day without lines gets header-only
    files. Returns the final paths written.
    """
    if parts < 1:
        raise ValueError("parts must be at least 1")
    spark = lines.sparkSession
    out = out_dir.rstrip("/")
    staging = f"{out}/{STAGING_PREFIX}{uuid.uuid4().hex[:12]}"
    piece = (
        F.lit(1)
        if parts == 1
        else (F.pmod(F.xxhash64(*[F.col(c) for c in ["tx_id", "category", "payment_method", "country", "amount_text", "ts_text"]], F.col("delivery_id")), F.lit(parts)) + 1)
    )
    table = lines.select(
        "dt",
        piece.cast("int").alias("piece"),
        "tx_id",
        "category",
        "payment_method",
        "country",
        F.col("amount_text").alias("amount_eur"),
        F.col("ts_text").alias("ts"),
    )
    (
        table.repartition("dt", "piece")
        .write.mode("overwrite")
        .partitionBy("dt", "piece")
        .option("header", "true")
        .option("maxRecordsPerFile", 0)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(staging)
    )
    written = []
    empty_schema = ", ".join(f"{c} string" for c in USUAL_COLUMNS)
    for day in sorted(set(days)):
        for part in range(1, parts + 1):
            folder = f"{staging}/dt={day.isoformat()}/piece={part}"
            files = [p for p in fs.list_files(spark, folder) if p.rsplit("/", 1)[-1].startswith("part-")]
            if not files:
                folder = f"{staging}/empty/dt={day.isoformat()}/piece={part}"
                spark.createDataFrame([], empty_schema).coalesce(1).write.option("header", "true").csv(folder)
                files = [p for p in fs.list_files(spark, folder) if p.rsplit("/", 1)[-1].startswith("part-")]
            if len(files) != 1:
                raise RuntimeError(f"{len(files)} files were written for {day} part {part}, not one")
            target = f"{out}/{export_name(day, part, parts)}"
            fs.replace(spark, files[0], target)
            written.append(target)
    fs.delete_own(spark, staging)
    return written
