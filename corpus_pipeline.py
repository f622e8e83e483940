"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept, written as Parquet and read again. All but the
last return the columns of documents; the last returns where each piece of each document
goes in the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakehold.llm.common import fresh_name, stored, table
from lakehold.llm.language import UNDETERMINED, language_of, train
from lakehold.llm.lines import drop_boilerplate
from lakehold.llm.mixing import mix_documents
from lakehold.llm.packing import packed_documents
from lakehold.llm.simhash import drop_near_duplicates


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop null texts and those without a letter, and fill in missing languages.

    Where no document has a language, none can be learned, and lang stays null."""
    found = fresh_name(docs, "found")
    predicted = docs.withColumn(found, language_of(spark, F.col("text"), train(docs)))
    learned = F.nullif(F.col(f"{found}.lang_pred"), F.lit(UNDETERMINED))
    return predicted.where(F.col(f"{found}.n_words") > 0).withColumn("lang", F.coalesce("lang", learned)).drop(found)


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that ten or more sources share, but for their first document."""
    return drop_boilerplate(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=4, most_bits=4)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that each source gets its share of the mix."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 1024 tokens."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", with_language),
    ("line_dedup", without_boilerplate),
    ("near_dedup", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
