"""The corpus pipeline: from raw documents to packed training sequences.

Each stage works on all that the one before it kept, and its result is written
as Parquet before the next one reads it. All stages but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm.decontamination import drop_contaminated
from roadwatch.llm.packing import pack_documents
from roadwatch.llm.personal_data import fit_tagger, mask_personal_data
from roadwatch.llm.quality import drop_low_quality, fit_quality_model
from roadwatch.llm.queries import read_table
from roadwatch.llm.scratch import materialize
from roadwatch.llm.simhash import drop_near_duplicates
from roadwatch.llm.tokens import default_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return drop_low_quality(docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of benchmark items."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts."""
    return mask_personal_data(docs, fit_tagger(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and place each in a training sequence."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark passages", keep_clean_of_benchmarks),
    ("personal data", mask_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
