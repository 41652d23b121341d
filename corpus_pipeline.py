"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and returns what it keeps of ``docs``, with the
columns of the table ``documents``; the last returns the pieces of the packed sequences. ``run`` applies them, and writes
each result to the shared folder that the session names before the next stage reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailycast.llm import ngram_join, packing, passages, toxicity
from dailycast.llm.queries import select_quality
from dailycast.sources.workspace import workspace_path


def _beside_text(docs: DataFrame) -> DataFrame:
    """Id and text beside the other columns in one, so that none can clash with those of an operator and texts travel once."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), "doc_id", "text")


def _as_before(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` again, some with other values."""
    values = {"text": F.col("text"), **changed}
    return [values[c].cast(docs.schema[c].dataType).alias(c) if c in values else F.col("row")[c].alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic, learned from the labelled ones. Null and empty texts stay."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return toxicity.score(_beside_text(docs), model).filter("toxicity < 0.5").select(*_as_before(docs))


def draw_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn by their importance weight for good quality. Those that tie with the last one drawn stay too."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "quality")
    return select_quality(_beside_text(docs), labels).filter("selected").select(*_as_before(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates; of repeated rows, one."""
    classes = ngram_join.near_duplicates(docs)
    # null ids are one key, so that the join and the removal of repeated rows share one shuffle
    key = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("key")
    first = classes.filter(F.col("class_id").eqNullSafe(F.col("doc_id"))).select(key).distinct()
    kept = docs.select(F.struct("*").alias("row"), key, F.xxhash64("text").alias("text_key")).join(first, "key", "left_semi")
    return kept.dropDuplicates(["key", "text_key"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that start earlier in the corpus. A null text becomes an empty one."""
    kept = passages.remove_repeated_passages(_beside_text(docs))
    return kept.select(*_as_before(docs, text=F.col("kept_text"), n_chars=F.length("kept_text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: the pieces of all documents in them, with their tokens."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", draw_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed sequences of the table ``documents``.

    Every run leaves the results of all stages, copies of what they keep of the corpus, in a new folder of the workspace.
    """
    folder = workspace_path(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
