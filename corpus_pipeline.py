"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame.  ``run``
writes each stage's rows as a table in the shared checkpoint folder and hands
them to the next, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grenzwerk.llm import language, mixture, neardup, packing, passages
from grenzwerk.session import cut_lineage

#: Texts in known languages, also in several, have a mean certainty of 0.94 and more; random letters have up to 0.91.
CERTAIN = 0.92


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters, and those in no language that the labels teach.

    One in several known languages has no likely one as a whole, but its positions are certain.
    """
    told = language.identify_language(docs, language.fit_language_model(docs), certainty=True)
    known = (F.col("score") >= 0.5) | (F.col("certainty") >= CERTAIN)
    return told.filter((F.col("lang_pred") != language.UNKNOWN) & known).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least key of each group that shares 80 % of its runs of five words."""
    groups = neardup.near_duplicate_groups(docs, width=5, percent=80).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(groups, docs["doc_id"].eqNullSafe(groups["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages out that an earlier document has too."""
    return passages.drop_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin documents until sources have their target weights."""
    return mixture.mix_sources(docs, weights=(3, 1, 2), share=1.5, most=2.0)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens; ids follow from the text."""
    return packing.pack(packing.token_pieces(docs, with_ids=False))


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of ``folder``."""
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
