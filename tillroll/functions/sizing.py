"""Intermediate results that several branches of a query share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.plans.scratch import shared_dir


def checkpoint_small(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate result once, so several branches read it instead of
    recomputing it from the lines.

    Uses a reliable checkpoint in the session's shared checkpoint folder, which also cuts the
    lineage back to the line scan (a lost executor then re-reads the checkpoint files).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
