"""Corpus preparation, from raw documents to packed training sequences.

Each stage takes (spark, docs, folder), works on what the stage before it kept
and returns a table that :func:`run` writes before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.mixing import mixed_documents
from tessera.llm.near_copies import near_copies
from tessera.llm.packing import pack_documents
from tessera.llm.queries import TOXIC, training_labels
from tessera.llm.repeats import remove_repeats
from tessera.llm.rows import numbered_rows
from tessera.llm.toxicity import fit_toxicity, score_toxicity
from tessera.session import scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = fit_toxicity(docs, training_labels(spark, folder))
    return score_toxicity(docs, model).filter(F.col("toxicity") < TOXIC).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, the one with the smallest id, of each class of near copies.

    Rows without an id come last in their class, and of rows that repeat an id
    and a text one stays.
    """
    rows = numbered_rows(docs)
    classes = near_copies(rows.select(F.col("row_id").alias("doc_id"), "row.text"))
    ids = rows.select("row_id", F.col("row.doc_id").alias("id"))
    order = F.struct(F.isnull("id").alias("missing"), "id", "row_id")
    first = (classes.withColumnRenamed("doc_id", "row_id").join(ids, "row_id")
             .groupBy("class_id").agg(F.min(order).alias("first")).select("first.row_id"))
    return rows.join(first, "row_id").select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier one already has."""
    cut = remove_repeats(docs)
    values = {"text": F.col("kept"), "n_chars": F.length("kept").cast("bigint")}
    return cut.select(*[values[c].alias(c) if c in values else F.col(f"row.`{c}`") for c in docs.columns])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix reads, as often as it reads them."""
    mixed = mixed_documents(docs)
    return mixed.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of equal capacity with the texts they hold."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each result is written and read again."""
    docs, work = spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
