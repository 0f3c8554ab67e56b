"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document or
page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ringledger.llm.decontamination import find_leaks
from ringledger.llm.fuzzy_lines import repeated_lines
from ringledger.llm.language_model import score_texts
from ringledger.llm.near_duplicates import mark_near_duplicates
from ringledger.llm.ngram_join import link_similar
from ringledger.llm.packing import pack
from ringledger.llm.quality_votes import judge_quality
from ringledger.llm.repeated_passages import drop_repeated_passages
from ringledger.llm.secret_ledger import find_secrets, summarize_findings
from ringledger.llm.token_counts import count_tokens
from ringledger.llm.web_archive import archive_round_trip
from ringledger.session import new_work_dir
from ringledger.sources.tables import table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Scan a corpus table with the columns that its files declare."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and byte-pair tokens of each document, and whether it exceeds 1024 tokens."""
    return count_tokens(corpus_table(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials, access keys and long hex digests in each document."""
    ledger = new_work_dir(spark, "secret-ledger")
    return summarize_findings(find_secrets(corpus_table(spark, data_dir), ledger))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form counts of each document and whether the quality rules keep it."""
    return judge_quality(corpus_table(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to packaged web archives and read back from them."""
    return archive_round_trip(corpus_table(spark, data_dir, "pages"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under word counts from six sevenths of them."""
    return score_texts(corpus_table(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack(corpus_table(spark, data_dir), tokenizer_path("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document is in, by its four-word shingles."""
    docs = corpus_table(spark, data_dir).select("doc_id", "text")
    return mark_near_duplicates(docs, words=4).select("doc_id", "n_shingles", "component_id", "kept")


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each line that repeats an earlier one, exactly or nearly, and
    where the line that stays is."""
    return repeated_lines(corpus_table(spark, data_dir), shortest=1).drop("row")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """A row for each benchmark item found in a document."""
    return find_leaks(corpus_table(spark, data_dir), corpus_table(spark, data_dir, "benchmark")).drop("row")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of earlier ones are removed."""
    return drop_repeated_passages(corpus_table(spark, data_dir)).drop("kept")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest ID that each document is connected with by links between texts
    that have 85 % of their four-word shingles in common."""
    return link_similar(corpus_table(spark, data_dir), words=4, alike=85)
