"""Prepare a corpus of documents for training: each stage works on what the one before kept.

Stages take the documents so far and the folder of the input tables.  All but the last
return the columns of ``documents``; the last adds how often each document enters the mix.

Every row is judged by itself, also where ids are missing or repeat.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import decontamination, exact_duplicates, mixing, near_duplicates, toxicity
from ridelake.operators.joins import broadcast_if_bounded
from ridelake.sinks.lake import cut_lineage, lake_base


def _by_row(docs: DataFrame, missing_first: bool = False) -> DataFrame:
    """Add ``row``, a number of each row's own, in the order of ``doc_id``.

    It is the id itself where all ids are there and differ.  Otherwise rows are sorted by id,
    those without one at the end or first, and stored with their numbers.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn("row", F.col("doc_id"))
    order = F.asc_nulls_first("doc_id") if missing_first else F.asc_nulls_last("doc_id")
    # The second key spreads rows of one id over several tasks.
    placed = docs.withColumn("at", F.monotonically_increasing_id()).orderBy(order, "at").drop("at")
    return cut_lineage(placed.withColumn("row", F.monotonically_increasing_id()))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """Documents whose row is not among ``dropped``; only the numbers travel while they are few."""
    return docs.join(broadcast_if_bounded(cut_lineage(dropped.select("row"))), "row", "left_anti").drop("row")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that a model trained on the labelled ones does not find toxic."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    model = toxicity.train(toxicity.labelled_documents(docs, labels))
    return toxicity.severity(docs, model).where("NOT toxicity.toxic").select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each text: the one with the largest id, one without an id only if none has any."""
    rows = _by_row(docs, missing_first=True)
    return _without(rows, exact_duplicates.exact_duplicates(rows, id_column="row").where("row != keep_id")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of similar ones: the one with the smallest id, one without an id only if none has any."""
    rows = _by_row(docs)
    return _without(rows, near_duplicates.near_duplicates(rows, id_column="row").where("row != component_id")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents that do not copy benchmark items."""
    found = decontamination.benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where(~decontamination.is_contaminated()).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that enter the mix, with their number of ``copies`` in it."""
    rows = _by_row(docs)
    taken = cut_lineage(mixing.mixed(rows, id_column="row").where("copies > 0").select("row", "copies"))
    return rows.join(broadcast_if_bounded(taken), "row").select(*docs.columns, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored as Parquet and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{lake_base(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
