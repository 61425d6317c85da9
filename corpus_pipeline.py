"""The corpus pipeline: from raw documents to a training mixture.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER

Each stage reads what the one before it kept, written as Parquet under the session's checkpoint folder. Documents
without text or without doc_id don't reach the mixture.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.llm.decontamination import remove_contamination
from streamlytics.llm.line_dedup import drop_repeated_lines
from streamlytics.llm.mixing import mix_sources
from streamlytics.llm.near_duplicates import near_duplicates
from streamlytics.llm.quality import keep_good
from streamlytics.llm.shared import table
from streamlytics.session import run_folder


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble text labelled as good."""
    return keep_good(docs, table(spark, sf_dir, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many of them share; those without text go."""
    return drop_repeated_lines(docs).where(F.col("text").rlike(r"\S")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, once if its row is repeated; rows without doc_id go."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return remove_contamination(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents drawn for the training mixture, with n_tokens, epoch and position.

    Columns of these names that documents have already are kept as ``input_<name>``. A repeated row counts once, and
    rows without doc_id go.
    """
    added = ("n_tokens", "epoch", "position")
    docs = docs.dropDuplicates(["doc_id"])
    drawn = mix_sources(docs).select("doc_id", *added)
    return docs.withColumnsRenamed({name: f"input_{name}" for name in added}).join(drawn, "doc_id")


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    folder = run_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).orderBy("position").write.parquet(sys.argv[2])
