"""Learn which delivered files are unfit to publish from operators' verdicts.

Each delivery is described only by its own row and its own lines: name shape,
header shape, arrival delay, line count and the shares of zero, empty,
negative and unparseable amounts, unparseable sale times and missing ids.
Lines are aggregated per delivery in one pass (partial aggregation absorbs a
large file), so the model sees one small feature row per file. A logistic
regression (Spark ML) is fitted on each reviewed delivery's latest verdict and
scores every delivery, reviewed or not.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.columns import (
    COUNTING_FILE_PATTERN,
    NAMING_FILE_PATTERN,
    PIECE_FILE_PATTERN,
    USUAL_COLUMNS,
    USUAL_HEADER,
    amount_parses,
    file_day,
    hours_after_close,
    parse_amount,
    ts_parses,
)
from tillroll.functions.sizing import checkpoint_small
from tillroll.sources.tables import Landing

FEATURES = [
    "is_tmp",
    "name_counts",
    "is_piece",
    "header_usual",
    "header_missing",
    "hours_late",
    "log_lines",
    "few_lines",
    "no_lines",
    "zero_share",
    "null_amount_share",
    "negative_share",
    "bad_amount_share",
    "bad_ts_share",
    "null_tx_share",
    "all_zero",
    "all_null_amount",
]


def _flag(c: Column) -> Column:
    return F.when(c, 1.0).otherwise(0.0)


def delivery_features(landing: Landing) -> DataFrame:
    """One feature row per delivery, from its own row and lines."""
    rows = landing.rows
    amount = parse_amount(F.col("amount_eur"))
    per = rows.groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(amount == 0).alias("zero"),
        F.count_if(F.col("amount_eur").isNull()).alias("null_amount"),
        F.count_if(amount < 0).alias("negative"),
        F.count_if(~amount_parses(F.col("amount_eur"))).alias("bad_amount"),
        F.count_if(~ts_parses(F.col("ts"))).alias("bad_ts"),
        F.count_if(F.col("tx_id").isNull()).alias("null_tx"),
    )
    d = landing.deliveries.join(per, "delivery_id", "left").fillna(
        0, ["n", "zero", "null_amount", "negative", "bad_amount", "bad_ts", "null_tx"]
    )
    n = F.col("n").cast("double")

    def share(c: str) -> Column:
        return F.when(n > 0, F.col(c) / n).otherwise(0.0)

    names = F.split(F.col("header"), ",", -1)
    usual = F.array(*[F.lit(c) for c in USUAL_COLUMNS])
    day = file_day(F.col("file_name"), NAMING_FILE_PATTERN)
    late = F.coalesce(hours_after_close(day, F.col("arrived_at")), F.lit(0.0))
    return d.select(
        "delivery_id",
        _flag(F.col("file_name").endswith(".tmp")).alias("is_tmp"),
        _flag(F.col("file_name").rlike(COUNTING_FILE_PATTERN)).alias("name_counts"),
        _flag(F.col("file_name").rlike(PIECE_FILE_PATTERN)).alias("is_piece"),
        _flag(F.col("header") == F.lit(USUAL_HEADER)).alias("header_usual"),
        _flag(F.size(F.array_except(usual, names)) > 0).alias("header_missing"),
        (F.signum(late) * F.log1p(F.abs(late))).alias("hours_late"),
        F.log1p(n).alias("log_lines"),
        _flag(n < 10).alias("few_lines"),
        _flag(n == 0).alias("no_lines"),
        share("zero").alias("zero_share"),
        share("null_amount").alias("null_amount_share"),
        share("negative").alias("negative_share"),
        share("bad_amount").alias("bad_amount_share"),
        share("bad_ts").alias("bad_ts_share"),
        share("null_tx").alias("null_tx_share"),
        _flag((n > 0) & (F.col("zero") == F.col("n"))).alias("all_zero"),
        _flag((n > 0) & (F.col("null_amount") == F.col("n"))).alias("all_null_amount"),
    )


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Each reviewed delivery's latest verdict (latest ``reviewed_at``, then larger ``review_id``)."""
    return reviews.groupBy("delivery_id").agg(
        F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias("verdict")
    )


def delivery_fault_scoring(
    landing: Landing,
    reviews: DataFrame,
    held_out: Column | None = None,
    reg_param: float = 0.01,
) -> DataFrame:
    """Score every delivery: ``delivery_id, p_rejected, predicted``.

    ``held_out`` optionally marks reviewed deliveries to leave out of training
    (for measuring accuracy on verdicts the model has not seen).
    """
    features = checkpoint_small(delivery_features(landing))
    labels = latest_verdicts(reviews).select(
        "delivery_id", _flag(F.col("verdict") == "rejected").alias("label")
    )
    train = features.join(labels, "delivery_id")
    if held_out is not None:
        train = train.where(~held_out)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=200),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(features)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "delivery_id",
        p.alias("p_rejected"),
        F.when(p >= 0.5, F.lit("rejected")).otherwise(F.lit("accepted")).alias("predicted"),
    )
