"""The operators over a folder of corpus tables: `<folder>/<table>.parquet`.

Vocabulary files are taken from the folder that the environment variable TOKENIZER_DIR names.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bit_sliced_search,
    length_buckets,
    mixing,
    packing,
    quartile_digest,
    sentencepiece_bpe,
    simhash,
    suffix_dedup,
    toxicity,
    warc,
    whitening,
    word_window_dedup,
)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and describe each page's record."""
    return warc.archive_round_trip(_table(spark, folder, "pages"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    return sentencepiece_bpe.token_digests(_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in sequences of 4,096, with piece bounds and positions."""
    return packing.pack_documents(_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.tiktoken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model trained on two thirds of the labels."""
    return toxicity.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def repeated_words_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without word sequences that start earlier too."""
    return word_window_dedup.remove_repeated_words(_table(spark, folder, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten other vectors of highest inner product for each hundredth vector id."""
    return bit_sliced_search.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus with evened-out sources, in random order."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def document_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Quartile digest of every document and of an edited copy, and their likeness."""
    return quartile_digest.compare_with_edits(_table(spark, folder, "documents"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings that an earlier document has too."""
    return suffix_dedup.removal_digests(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates on the 32 strongest components, uncorrelated and of unit variance."""
    return whitening.whiten(_table(spark, folder, "embeddings"))


def sequences_of_equal_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences whose lengths are powers of two, up to 2,048 tokens."""
    return length_buckets.piece_digests(_table(spark, folder, "documents"), vocabulary("word_bpe_49k.json"))
