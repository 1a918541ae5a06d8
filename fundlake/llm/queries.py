"""Jobs over a data folder: each applies an operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundlake.llm import (
    bpe_tree,
    filter_audit,
    html,
    neighbours,
    packing,
    pii,
    quality,
    simhash,
    token_files,
    urls,
    vector_duplicates,
)
from fundlake.llm.common import read_table


def token_file_positions(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files; position, count and checksum of each."""
    return token_files.token_file_digest(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 ids along the Hilbert curve."""
    return packing.piece_digest(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality counts and the verdict of every document."""
    return quality.quality_report(read_table(spark, root, "documents"))


def encoding_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document, decode its ids, and return hashes of both."""
    return bpe_tree.round_trip_digest(read_table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses, IP addresses, cards and phones of every document."""
    return pii.span_report(read_table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    return urls.judge_urls(read_table(spark, root, "pages"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return html.extract(read_table(spark, root, "pages"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five document filters removes at each step of every order."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding whose cosine with another is at least 0.9."""
    return vector_duplicates.near_duplicates(read_table(spark, root, "embeddings"))
