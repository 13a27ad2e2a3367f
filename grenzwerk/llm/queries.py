"""The operators of this package over a folder of stored tables, as functions of (spark, folder)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from . import collocations, language, licenses, mixture, neardup, packing, passages, quality, tokencount, tokenfiles, warc


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return neardup.near_duplicate_groups(read_table(spark, folder, "documents"), width=2, percent=80)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents, with their family."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that tell prose from junk, and which documents pass the rules."""
    judged = quality.quality_rules(read_table(spark, folder, "documents"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *(F.col(f"signals.{n}") for n in names), "base_failed", "kept")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1, 2 in turn."""
    plan = mixture.mixing_plan(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return plan.select("doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    return tokencount.token_counts(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack(packing.token_pieces(read_table(spark, folder, "documents"), with_ids=False))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives, normalised, and read back by their offsets."""
    root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    pages = read_table(spark, folder, "pages")
    written = warc.write_archives(pages, f"{root}/whole")
    found = warc.read_archives(warc.normalise(written, f"{root}/records"), with_payload=False)
    kind = dict(pages.dtypes)["page_id"]
    return found.select(
        F.col("record_key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a quarter of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    network = language.fit_language_model(docs.filter(~held_out))
    return language.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of some 50 words or more that an earlier document has too."""
    return passages.repeated_passages(read_table(spark, folder, "documents")).drop("text_hash")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of two and three words in each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written to compact files and read back."""
    docs = read_table(spark, folder, "documents")
    root = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tokens/{uuid.uuid4().hex}"
    return tokenfiles.read_token_files(tokenfiles.write_token_files(docs, root), kind=dict(docs.dtypes)["doc_id"])
