"""Cleans a folder's ``documents`` table into token ids for training.

Language ID, near duplicates, benchmark passages, personal data, tokens.  Each
stage is written as Parquet in the cluster's shared folder and reread, so a
lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import byte_bpe, contamination, language, near_duplicates, pseudonyms
from larder.llm.common import read, stored, tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without texts that no language, or more than one, fits."""
    return language.keep_identified(docs, language.language_samples(docs))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of copies and near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents of which a twentieth or more are benchmark passages."""
    return contamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pseudonyms for personal data; ``n_chars`` follows the new text."""
    done = pseudonyms.pseudonymise(docs, pseudonyms.pseudonym_key(spark), "__pii").drop("__pii")
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left, and the bytes they decode to."""
    return byte_bpe.encode_texts(docs, byte_bpe.read_ranks(tokenizer_file(byte_bpe.VOCABULARY)), decoded=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", keep_uncontaminated),
    ("personal_data", replace_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of the last stage over the folder's documents."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus_{name}")
    return docs
