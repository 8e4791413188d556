"""What a vendor changed when it delivered a file again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.sources.bronze import Bronze, typed_fields

_FIELDS = ["category", "payment_method", "country", "amount_text", "ts_text", "promo_code"]


def redelivery_changes(bronze: Bronze) -> DataFrame:
    """Transactions added, dropped or changed by each redelivery, against the arrival it replaced.

    Lines of one ``tx_id`` (lines without one form a group) are compared as
    delivered, with their number of repeats. Equal lines are counted first, so
    that a large group without ids is shared among tasks.
    """
    by_name = Window.partitionBy("file_name").orderBy("arrived_at", "delivery_id")
    pairs = bronze.arrivals.where("counts").select(
        "dt", F.col("delivery_id").alias("newer"), F.lag("delivery_id").over(by_name).alias("older")
    )
    sides = pairs.where("older is not null").select(
        "dt",
        "newer",
        "older",
        F.inline(
            F.array(
                F.struct(F.col("newer").alias("delivery_id"), F.lit(True).alias("after")),
                F.struct(F.col("older").alias("delivery_id"), F.lit(False).alias("after")),
            )
        ),
    )
    lines = typed_fields(bronze.rows_for(sides)).join(sides, "delivery_id")
    after = F.col("after")
    pair = ["dt", "newer", "older", "tx_id"]
    alike = lines.groupBy(*pair, *_FIELDS).agg(
        F.count_if(~after).alias("lines_before"),
        F.count_if(after).alias("lines_after"),
        F.sum(F.when(~after, F.col("amount_exact"))).alias("amount_before"),
        F.sum(F.when(after, F.col("amount_exact"))).alias("amount_after"),
    )
    sums = ["lines_before", "lines_after", "amount_before", "amount_after"]
    found = alike.groupBy(*pair).agg(
        F.bool_or(F.col("lines_before") != F.col("lines_after")).alias("differs"), *[F.sum(c).alias(c) for c in sums]
    )
    change = F.when(F.col("lines_before") == 0, "added").when(F.col("lines_after") == 0, "dropped").otherwise("changed")
    return found.where("differs").select(
        "dt",
        F.col("newer").alias("delivery_id"),
        F.col("older").alias("replaced_delivery_id"),
        "tx_id",
        change.alias("change"),
        "lines_before",
        "lines_after",
        F.col("amount_before").cast("double").alias("amount_before"),
        F.col("amount_after").cast("double").alias("amount_after"),
    )
