"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of the input tables) and returns a DataFrame.
It works on all documents that the stage before it kept; all stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loomwork.llm import packing, personal_data, quality, simhash, toxicity
from loomwork.llm.storage import stored_table
from loomwork.llm.word_bpe import vocabulary_path
from loomwork.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity scorer, trained on the labelled ones among them, lets pass."""
    return toxicity.drop_toxic(docs, read_table(spark, base, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each near-duplicate group: four-word shingles, up to four differing bits."""
    return simhash.keep_one_per_group(docs, shingle_words=4, max_bits=4)


def masked(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents with personal data replaced by its kind."""
    return personal_data.mask(docs)


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents' token ids in sequences of 4,096."""
    return packing.pack(docs, vocabulary_path())


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", without_copies),
    ("personal data", masked),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents; each result is written before the next stage reads it."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = stored_table(stage(spark, docs, base))
    return docs
