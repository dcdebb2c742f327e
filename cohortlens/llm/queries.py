"""The text operators as jobs on the tables of a data folder.

Every job takes a session and the folder and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm import (benchmark_leaks, compression_quality, filter_audit, language_id, license_scan, line_rules,
                            personal_data, piece_encoding, simhash_groups, token_counts, warc_bundles, word_pair_groups)
from cohortlens.llm.texts import read_table
from cohortlens.session import work_dir


def fold(parts: int) -> Column:
    """The document's fold, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over 4096 tokens."""
    return token_counts.count_tokens(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.train(docs))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    folder = work_dir(spark, "archived_pages")
    warc_bundles.write_archives(read_table(spark, data_dir, "pages"), folder)
    return warc_bundles.read_archives(spark, folder)


def document_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return piece_encoding.encoding_digests(read_table(spark, data_dir, "documents"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items found in documents."""
    return benchmark_leaks.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; the held-out quarter of the labels is not learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = compression_quality.train(docs, read_table(spark, data_dir, "labels"), fold(4) != 2)
    return compression_quality.rate(docs.withColumn("held_out", fold(4) == 2), model, keep=["doc_id", "held_out"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; the held-out third of the labels is not learned from."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs, fold(3) != 1)
    return language_id.identify(docs.withColumn("held_out", fold(3) == 1), model, keep=["doc_id", "held_out"])


def document_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return line_rules.judge(read_table(spark, data_dir, "documents")).drop("cleaned")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_groups.group_documents(read_table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return license_scan.find_licenses(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document filter removes per source, in every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by the word pairs it shares with others."""
    return word_pair_groups.group_documents(read_table(spark, data_dir, "documents"))
