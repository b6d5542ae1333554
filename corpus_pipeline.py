"""From raw documents to training sequences, in five steps.

Every step takes the documents that the step before it kept and returns documents again, with
the same columns; the last one returns where each piece of them stands in a training sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.decontamination import benchmark_leaks
from strata.llm.near_dedup import near_duplicates
from strata.llm.packing import pack_documents, read_vocabulary
from strata.llm.secrets import masked
from strata.llm.stages import save
from strata.llm.toxicity import fit_toxicity, toxic_passages
from strata.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``; rows without an id stay."""
    ids = rejected.select(F.col("doc_id").alias("rejected_id")).where("rejected_id is not null").distinct()
    return docs.join(ids, docs["doc_id"] == ids["rejected_id"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic, judged by a model fitted on the labelled ones."""
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels"))
    return _without(docs, toxic_passages(docs, model).where("score >= 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the lowest id of each group of near copies, which share four fifths of their shingles.

    Of several rows with the same id and text one stays.  Rows without id all stay.
    """
    kept = _without(docs, near_duplicates(docs, min_pct=80).where("not kept"))
    again = kept.groupBy("doc_id").count().where("count > 1").select("doc_id")
    # Only rows with a repeated id are shuffled by their text.
    return kept.join(again, "doc_id", "left_anti").unionByName(
        kept.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, benchmark_leaks(docs, read_table(spark, tables_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with their secrets masked and their character counts brought up to date."""
    clean = docs.withColumn("text", masked(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in a training sequence."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All steps over the documents of one data folder, each written before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = save(step(spark, docs, tables_dir), name)
    return docs
