"""Prepare a document corpus for language-model training.

``STAGES`` name the steps in order.  Each takes the documents that the one before
has kept, with the columns of ``documents``, and its result is written as
Parquet and read again, so that a lost executor repeats no earlier stage.  The
last stage adds the token ids that training reads.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import byte_bpe, decontamination, jaccard_join, line_dedup, quality_rules
from kestrel.llm.queries import RANK_FILE
from kestrel.llm.text import written
from kestrel.runtime import read_table


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed and the learned quality rules."""
    measured = quality_rules.with_statistics(docs)
    rules = quality_rules.learn_rules(measured, read_table(spark, sf_dir, "labels"))
    kept = ~quality_rules.base_failed() & quality_rules.verdict(rules).isNull()
    return measured.where(kept).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without the lines that many of them repeat."""
    kept = line_dedup.drop_repeated(docs, line_dedup.index_lines(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.remove_documents(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with token_ids and n_tokens."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    encoded = byte_bpe.encode_documents(docs, ranks)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("byte-level BPE encoding and decoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the table ``documents`` in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
