"""The operators over the tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paytide.llm.clustering import cluster_vectors
from paytide.llm.fingerprints import similar_fingerprints
from paytide.llm.html_text import extract_text
from paytide.llm.language import identify_languages
from paytide.llm.mixing import mix_sources
from paytide.llm.near_duplicates import near_duplicates
from paytide.llm.neighbours import nearest_neighbours
from paytide.llm.packing import pack_documents
from paytide.llm.quality import judge_quality
from paytide.llm.repeats import remove_repeats
from paytide.llm.toxicity import score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that reviewers marked as good."""
    return table(spark, folder, "labels").where("quality = 1").select("doc_id")


def tokenizer_path() -> str:
    """The tokenizer that sequences are packed for, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 3-word shingles have a similarity of 0.85 or more."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document."""
    return mix_sources(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, score and verdict of each document."""
    return judge_quality(table(spark, folder, "documents"), trusted_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages of earlier documents, with a digest of the words kept."""
    cut = remove_repeats(table(spark, folder, "documents"))
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 2,048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document."""
    return identify_languages(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from the reviewers' labels."""
    return score_toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Article text of each web page."""
    return extract_text(table(spark, folder, "pages"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of each embedding, with a digest of the cluster's centroid."""
    found = cluster_vectors(table(spark, folder, "embeddings"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(centroid, 256).alias("centroid_sha256"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints over 3-word shingles differ in at most three bits."""
    return similar_fingerprints(table(spark, folder, "documents"), shingle=3)
