"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, folder), works on all documents that the stage before kept, and returns
a DataFrame. The last one returns the token ids of each piece of text and its place in a training
sequence; the others return documents with the columns that came in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.llm import queries
from paytide.llm.mixing import mixed_documents
from paytide.llm.near_duplicates import without_near_duplicates
from paytide.llm.packing import pack_documents
from paytide.llm.quality import good_documents
from paytide.llm.repeats import without_repeats
from paytide.session import new_workspace


def recounted(docs: DataFrame) -> DataFrame:
    """Bring the character count in line with changed texts, where the table has one."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return good_documents(docs, queries.trusted_documents(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose 5-word shingle sets are similar to 0.8 or more."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document has."""
    return recounted(without_repeats(docs))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and thin out documents so that the sources meet their target weights."""
    return recounted(mixed_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 2,048 tokens, with the tokens themselves."""
    return pack_documents(docs, queries.tokenizer_path(), keep_ids=True)


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written as Parquet and read again."""
    docs = queries.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{new_workspace(spark, 'corpus')}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
