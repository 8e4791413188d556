"""From raw documents to a training mix, in stages that each store what they keep.

Every stage is a function of (spark, docs, tables_dir). All but the last return
the columns of ``documents``; the last returns the mixed text in blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import contaminated
from tillroll.llm.frames import cleared, stored
from tillroll.llm.line_dedup import drop_boilerplate_lines
from tillroll.llm.mixing import Mix
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.quality import learn_quality, score_quality
from tillroll.llm.queries import QUALITY_FLOOR, table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all their labels, doesn't reject."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    scores = score_quality(docs, learn_quality(docs.join(labels, "doc_id")))
    bad = stored(scores.where(F.col("score") < QUALITY_FLOOR).select("doc_id"), "rejected")
    return docs.join(bad, "doc_id", "left_anti").select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the boilerplate lines of their source."""
    return drop_boilerplate_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    with cleared(spark):
        copies = stored(near_duplicates(docs).where("not kept").select("doc_id"), "copies", keep=True)
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = stored(contaminated(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct(), "leaks")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: blocks of text from all sources by weight, with the documents they come from."""
    return Mix(docs).blocks()


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_leaks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored and read again by the next."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
