"""Prepare a training corpus: drop toxic texts and near copies, cut benchmark passages, mask personal data, tokenize.

``run(spark, folder)`` reads ``documents`` and its companion tables from a folder.  Every stage takes all rows that
the one before kept and is written to the shared checkpoint folder, from which the next one reads it; so a lost
executor costs tasks, not stages.  Texts that a stage doesn't object to pass unchanged, NULL and empty ones included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import bpe, decontaminate, jaccard, pii, toxicity
from tarmac.llm.jobs import table
from tarmac.llm.tables import stored


def _measured(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` up to date with a changed text."""
    return docs.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without toxic passages, as the labelled documents show them."""
    return toxicity.without_toxic(docs, toxicity.learn(docs, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return jaccard.without_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of test items; those that mostly consist of them are dropped."""
    return _measured(decontaminate.without_leaks(docs, decontaminate.automata(table(spark, folder, "benchmark"))))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with placeholders for personal data and the terms that disclose it."""
    return _measured(pii.sanitised(docs, pii.disclosing_terms(docs)))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in place of its text, and the text that they decode to."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.round_trip(docs, file).withColumn("n_tokens", F.expr("octet_length(tokens) div 4"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", cut_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
