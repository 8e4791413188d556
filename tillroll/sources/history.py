"""Daily Parquet files of an earlier installation, whose column types were guessed for each day, as landing tables.

Files lie under ``<root>/dt=<day>/``. Days with the same types are read
together. Text is read by the usual rules; numbers and moments stay as they are,
and go back to the text that a vendor file would have only where that is asked for.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FractionalType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillroll.functions.calendar import check_range
from tillroll.functions.columns import MONEY, USUAL_HEADER
from tillroll.sinks import fs
from tillroll.sources.bronze import typed_fields
from tillroll.sources.tables import DELIVERIES_SCHEMA, DELIVERY_ROWS_SCHEMA, Landing


def _as_text(name: str, kind: DataType | None) -> Column:
    """A column as delivered text: the shortest decimal that denotes a number, local time for a moment."""
    value = F.col(name) if kind is not None else F.lit(None)
    text = value.cast("string")
    if isinstance(kind, FractionalType):
        text = F.coalesce(value.try_cast(MONEY).cast("string"), text)
    elif isinstance(kind, (TimestampType, TimestampNTZType)):
        text = F.translate(text, " ", "T")
    return text.alias(name)


def history_days(spark: SparkSession, root: str, start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    """Days of the range that have a folder."""
    first, last = check_range(start, end)
    found = [_dt.date.fromisoformat(n[3:]) for n in fs.list_names(spark, root) if n.startswith("dt=")]
    return sorted(d for d in found if first <= d <= last)


def read_history(spark: SparkSession, root: str, days: list[_dt.date]) -> Landing:
    """The files of ``days`` as one delivery each, named for its day; the files themselves stay as they are."""
    folders = {day: f"{root.rstrip('/')}/dt={day.isoformat()}" for day in days}
    number = F.unix_date(F.col("dt").cast("date")).cast("long").alias("delivery_id")
    with ThreadPoolExecutor(8) as pool:
        schemas = dict(zip(days, pool.map(lambda day: spark.read.parquet(folders[day]).schema, days)))
    alike: dict[str, list[_dt.date]] = {}
    for day, schema in schemas.items():
        alike.setdefault(schema.json(), []).append(day)
    none = spark.createDataFrame([], DELIVERY_ROWS_SCHEMA)
    texts, typed = [none], [typed_fields(none)]
    for own in alike.values():
        schema: StructType = schemas[own[0]]
        kinds = {f.name: f.dataType for f in schema.fields}
        rows = spark.read.schema(schema).option("basePath", root).parquet(*(folders[day] for day in own))
        fields = [_as_text(f.name, kinds.get(f.name)) for f in DELIVERY_ROWS_SCHEMA.fields if f.dataType == StringType()]
        texts.append(rows.select(number, *fields))
        kept = {}
        if isinstance(kinds.get("amount_eur"), DoubleType):
            kept["number"] = F.col("amount_eur").alias("_number")
        if isinstance(kinds.get("ts"), (TimestampType, TimestampNTZType)):
            kept["moment"] = F.col("ts").alias("_moment")
        typed.append(typed_fields(rows.select(number, *fields, *kept.values()), **{k: F.col(f"_{k}") for k in kept}))
    epoch = _dt.date(1970, 1, 1)
    files = [
        ((day - epoch).days, f"transactions_{day.isoformat()}.csv", _dt.datetime.combine(day, _dt.time()), USUAL_HEADER)
        for day in days
    ]
    deliveries = spark.createDataFrame(files, DELIVERIES_SCHEMA)
    return Landing(deliveries, *(reduce(DataFrame.unionByName, parts) for parts in (texts, typed)))
