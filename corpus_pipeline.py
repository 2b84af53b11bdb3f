"""Prepares the documents for language-model training, one stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import language, mixing, personal_data, pieces, simhash
from carelake.llm.shared import documents, stored

COPY = "mix_copy"  # counts the copies of a document in the mix, which are encoded in different ways


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognisable language and names the language of the others."""
    return language.keep_known(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.first_of_each_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks personal data in the texts."""
    return personal_data.mask(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Samples and repeats documents until each source has its share of words."""
    return mixing.mixed(docs, COPY)


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the texts as vocabulary ids."""
    return pieces.encode(docs, number=COPY if COPY in docs.columns else None)


STAGES = [("language", known_language), ("near_duplicates", without_near_duplicates),
          ("personal_data", without_personal_data), ("mixing", mixed_sources), ("pieces", as_pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each stage's result is stored before the next one reads it.

    Documents whose text is null or has no letter go in the first stage. Repeated rows are near duplicates and leave one;
    rows without an id are kept. Texts are worked on whole, further columns are carried along whatever their names, and
    an empty table gives an empty result.
    """
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
