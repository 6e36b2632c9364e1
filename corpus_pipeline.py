"""From raw documents to training tokens: quality rules, near duplicates, personal data, source mix, encoding.

Each stage takes the documents that the one before kept and returns them with the same columns; the last one returns
their tokens. Between stages the documents are written to the cluster's shared folder, so a lost executor
never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exposurekit.llm import bpe, near_duplicates, personal_data, quality_rules, source_mix
from exposurekit.llm.tables import documents, kept


def apply_quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, which share at least 80 % of their shingles."""
    return near_duplicates.keep_one_of_each(docs, percent=80)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces addresses, card and phone numbers by their kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Trims sources that hold far more than their share of the tokens."""
    return source_mix.keep_mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Encodes the texts as token ids."""
    return bpe.encode_documents(docs, with_tokens=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, source_dir), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, source_dir)
