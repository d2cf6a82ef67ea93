"""One function per corpus query: (spark, tables_dir) -> DataFrame.

A tables folder holds `documents.parquet` (doc_id, text, lang, source, ...)
and `pages.parquet` (page_id, url, html). The functions apply an operator of
this package to the whole table and return its result with digests in place
of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import bpe, extraction, lines, mixing, near, passages, pii, quality, substrings, warc
from shopflow.llm.tables import stored
from shopflow.session import scratch_folder
from shopflow.sources.tables import read_table


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", "taken")


def clean_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    cleaned = lines.drop_boilerplate(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of each document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "base_failed"]
    docs = read_table(spark, tables_dir, "documents")
    measured = stored(quality.measure(docs).select("doc_id", "lang", "source", *counts), "quality-counts")
    judged = quality.judge(measured, quality.ordinary_limits(measured))
    return judged.select("doc_id", *counts, "distance", "kept")


def tokenize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of each document, decoded again; both as digests."""
    coder = bpe.Bpe(spark, bpe.default_ranks_path())
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", coder.encode(F.col("text")).alias("tokens"))
    return encoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2(coder.decode(F.col("tokens")), 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    folder = scratch_folder(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    page = "<urn:page:(.*)>"
    return warc.read_archives(spark, folder).select(
        F.nullif(F.regexp_extract("record_id", page, 1), F.lit("")).cast("long").alias("page_id"),
        "payload_bytes", "payload_digest", "record_type",
        F.regexp_extract("refers_to", page, 1).cast("long").alias("refers_to"))


def find_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Private spans of each document: counts of the fixed kinds, and all spans as text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", pii.find_private(F.col("text")).alias("found"))
    fixed = F.filter("found", lambda s: s.kind.isin(*pii.FIXED_KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    kinds = F.transform("found", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in pii.FIXED_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def drop_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the 13-word passages that an earlier one has; the rest as a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def drop_document_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the 100-byte strings that occurred before; the rest as a digest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return substrings.drop_repeated_substrings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def group_near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, by its smallest id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return near.near_groups(docs, size=4, percent=80).select(
        F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        (F.col("doc") == F.col("component")).alias("kept"))


def extract_page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    texts = extraction.extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
