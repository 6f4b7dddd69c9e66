"""Queries that apply the text operators to stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm import (
    byte_bpe,
    decontamination,
    html_text,
    jaccard_join,
    language_id,
    line_dedup,
    personal_data,
    quality_rules,
    secrets,
    simhash,
    toxicity,
)
from kestrel.llm.text import written
from kestrel.runtime import read_table

#: The rank file inside the folder that TOKENIZER_DIR names.
RANK_FILE = "byte_bpe_50k.tiktoken"


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items found."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, base_dir, "benchmark"))
    n_hit = decontamination.hit_words()
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, base_dir: str, ranks: str | None = None) -> DataFrame:
    """Per document: token count and digests of its token ids and of their decoding."""
    path = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    docs = read_table(spark, base_dir, "documents")
    return byte_bpe.round_trip_digests(docs, byte_bpe.read_ranks(path))


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its lines, the repeated ones it loses, and a digest of the rest."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    kept = line_dedup.drop_repeated(docs, line_dedup.index_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", "kept_sha256")


def held_out() -> F.Column:
    """Whether a document belongs to the fifth that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the language predicted from its text, and how clearly."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.learn(docs.where(~held_out()))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts of its text and whether the quality rules keep it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    measured = written(quality_rules.with_statistics(docs).drop("text"), "text-statistics")
    rules = quality_rules.learn_rules(measured, read_table(spark, base_dir, "labels"))
    reason = quality_rules.verdict(rules)
    failed = quality_rules.base_failed()
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & reason.isNull()).alias("kept"),
        reason.alias("reason"),
    )


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how likely its text is toxic."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels").where(~held_out())
    found = toxicity.score(docs, toxicity.learn(docs, labels))
    return found.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its number of shingles and the class of similar documents it is in."""
    return jaccard_join.similar_classes(read_table(spark, base_dir, "documents"))


def fingerprint_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal, and the class of near copies it is in."""
    found = simhash.near_duplicate_classes(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _span_columns(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """doc_id, a count for each of ``kinds``, a digest of their spans, and all spans."""

    def of(kind: str) -> F.Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ","
        )

    based = F.filter("spans", lambda span: span["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(listed(based), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: secrets by pattern, and all spans with those the network adds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    network = secrets.fit(secrets.pattern_findings(docs))
    return _span_columns(secrets.find_secrets(docs, network), secrets.KINDS)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: personal data by pattern, and all spans with revealing terms."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = personal_data.find_spans(docs, personal_data.revealing_terms(docs))
    return _span_columns(found, personal_data.KINDS)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: its main text and the characters in it."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    found = html_text.extract_text(pages, html_text.learn_wrappers(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
