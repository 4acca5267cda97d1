"""Training sequences from raw documents, in five stages.

Each stage is a function of a session, the documents that the stage before it left, and the
folder of the input tables.  ``run`` writes every stage's result as Parquet and reads it back,
so a stage starts from finished files and a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualitas.llm.benchmark_overlap import remove_benchmark_passages
from qualitas.llm.jobs import TOXIC_FROM, tokenizer_path
from qualitas.llm.near_duplicates import near_duplicate_groups
from qualitas.llm.packing import pack_documents
from qualitas.llm.repeated_passages import remove_repeated_passages
from qualitas.llm.toxicity import score_toxicity, train_toxicity
from qualitas.sources.storage import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, score_col="_toxicity").where(F.col("_toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id stay."""
    copies = near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occur earlier; ``n_chars`` follows the text."""
    return _with_length(remove_repeated_passages(docs), docs, "n_removed")


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; ``n_chars`` follows the text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _with_length(remove_benchmark_passages(docs, benchmark), docs, "n_hit")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


def _with_length(cleaned: DataFrame, docs: DataFrame, changed: str) -> DataFrame:
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("n_chars", F.when(F.col(changed) > 0, length).otherwise(F.col("n_chars")))
    return cleaned.select(*docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the packed sequences."""
    folder = f"{job_dir(spark, 'corpus', sf_dir)}/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}-{name}")
        docs = spark.read.parquet(f"{folder}/{number}-{name}")
    return docs
