"""Each operator of this package over the tables stored in one folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding, label), each at ``<folder>/<name>.parquet``. Where a result
would be long, such as token ids, its digest is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.alignment import align_tokens, digest_groups, score_links
from ledgerline.llm.archives import read_archives, write_archives
from ledgerline.llm.credentials import scan_secrets
from ledgerline.llm.encoding import decode_documents, encode_documents
from ledgerline.llm.languages import identify_languages
from ledgerline.llm.lattice import near_duplicate_vectors
from ledgerline.llm.lines import drop_repeated_lines
from ledgerline.llm.middles import move_middles, restore_texts
from ledgerline.llm.neighbours import nearest_vectors
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.private_data import find_private_data, fit_private_data
from ledgerline.llm.simhash import near_duplicate_groups
from ledgerline.llm.wrappers import extract_main_text
from ledgerline.sources.tables import table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens, access keys and random strings in every document."""
    return scan_secrets(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page, and its length in characters."""
    return extract_main_text(_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("long"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near duplicates that it belongs to."""
    return near_duplicate_groups(_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    documents = _table(spark, folder, "documents")
    return find_private_data(documents, fit_private_data(documents))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, predicted by a model that doesn't know a third of them."""
    return identify_languages(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all web pages after writing them to archives and reading those back."""
    return read_archives(write_archives(_table(spark, folder, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's near duplicates by cosine."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    decoded = decode_documents(encode_documents(_table(spark, folder, "documents")))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors to each one whose vec_id is divisible by 100."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual their links are."""
    aligned = align_tokens(_table(spark, folder, "documents"))
    return digest_groups(aligned).join(score_links(aligned), "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def unrepeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it shares with others, as a digest."""
    return drop_repeated_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def moved_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document arranged for fill-in-the-middle training, and put back in order."""
    return restore_texts(move_middles(_table(spark, folder, "documents"))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))
