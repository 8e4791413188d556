"""Cheap estimates at any volume: distinct transactions and amount percentiles.

Both are mergeable sketches (HyperLogLog++ and Greenwald-Khanna summaries)
computed map-side per partition and merged after the shuffle, so a hot day
costs one sketch per map task rather than all of its lines in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.gates import Gate, gated_groups
from tillroll.operators.kpis import is_positive, positive_lines
from tillroll.sources.bronze import Bronze

# Relative standard deviation of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile summary: rank error at most lines / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_transactions(bronze: Bronze, rsd: float = DISTINCT_RSD, gate: Gate = Gate()) -> DataFrame:
    """Per passing day: estimated distinct ``tx_id`` of positive sale lines."""
    counted = is_positive() & F.col("tx_id").isNotNull()
    g = gated_groups(
        bronze,
        [],
        {"distinct_tx": F.approx_count_distinct(F.when(counted, F.col("tx_id")), rsd)},
        # every passing day gets a row, 0 when none of its sale lines carries an id
        F.count(F.lit(1)),
        gate=gate,
    )
    return g.select("dt", F.col("distinct_tx").cast("bigint").alias("distinct_tx"))


def approx_amount_percentiles(
    bronze: Bronze, accuracy: int = PERCENTILE_ACCURACY, gate: Gate = Gate()
) -> DataFrame:
    """Per passing day and category: line count and the 50th, 90th and 99th percentile amount."""
    amount = F.when(is_positive(), F.col("amount_eur"))
    g = gated_groups(
        bronze,
        ["category"],
        {
            "lines": positive_lines(),
            "_p": F.percentile_approx(amount, [0.5, 0.9, 0.99], accuracy),
        },
        positive_lines(),
        gate=gate,
    )
    return g.select(
        "dt",
        "category",
        F.col("lines").cast("bigint").alias("lines"),
        F.col("_p")[0].alias("p50"),
        F.col("_p")[1].alias("p90"),
        F.col("_p")[2].alias("p99"),
    )
