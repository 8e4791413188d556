"""Ready-to-run queries of this package over the tables stored as Parquet under a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.decontamination import contaminated
from tillroll.llm.language import learn_languages, predict_language
from tillroll.llm.line_dedup import drop_boilerplate_lines
from tillroll.llm.mixing import Mix
from tillroll.llm.near_duplicates import near_duplicates
from tillroll.llm.neighbours import nearest
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import learn_quality, score_quality
from tillroll.llm.sentence_dedup import drop_repeated_sentences
from tillroll.llm.toxicity import labelled_sample, learn_toxicity, score_toxicity

QUALITY_FLOOR = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int) -> Column:
    """A stable share of the documents, by id: 0 to ``parts`` - 1."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def _labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Texts with their label, without the fold that is held out for measuring."""
    return docs.join(labels.where(_fold(5) != 0).select("doc_id", F.col(label).alias("label")), "doc_id")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word runs overlap by 80% or more of their union."""
    return near_duplicates(table(spark, tables_dir, "documents"), shingle=2)


def repeated_sentences_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return drop_repeated_sentences(table(spark, tables_dir, "documents").select("doc_id", "text"))


def source_mix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return Mix(table(spark, tables_dir, "documents")).taken()


def language_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(_fold(4) != 2), vocabulary("piece_bpe_32k.model"))
    found = predict_language(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents")
    found = score_quality(docs, learn_quality(_labelled(docs, table(spark, tables_dir, "labels"), "quality")))
    good = (F.col("score") >= QUALITY_FLOOR).cast("int")
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", good.alias("predicted"))


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = table(spark, tables_dir, "documents")
    labels = table(spark, tables_dir, "labels").where(_fold(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    found = score_toxicity(docs, learn_toxicity(labelled_sample(docs, labels)))
    toxic = (F.col("score") >= 0.5).cast("int")
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", toxic.alias("predicted"))


def contaminated_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the edits between the two."""
    return contaminated(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def neighbours_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors found for every fiftieth one."""
    return nearest(table(spark, tables_dir, "embeddings"))


def boilerplate_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand on many pages of its source."""
    return drop_boilerplate_lines(table(spark, tables_dir, "documents"))


def packed_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document lies in training sequences of 1,024 tokens."""
    return pack_documents(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
