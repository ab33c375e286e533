"""Jobs over a folder of Parquet tables: each applies one operator to a whole table.

Files of tokenizers are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names, on the driver and on every executor.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.llm import (
    language_id,
    license_scan,
    neighbour_search,
    ngram_join,
    packing,
    piece_sampling,
    quality_rules,
    sequence_files,
    sharding,
)
from matchcast.session import fresh_output_dir
from matchcast.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces with the training sequence and offset they are packed at."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack(packing.document_pieces(docs, tokenizer_file("byte_bpe_50k.json")))


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place in it; shards are contiguous in id and nearly equal in bytes."""
    placed = sharding.balanced_shards(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to sequence files and list the documents found in them."""
    docs = read_table(spark, tables_dir, "documents")
    folder = fresh_output_dir(spark, "token-sequences")
    return sequence_files.read_documents(
        sequence_files.write_sequences(docs, tokenizer_file("word_bpe_49k.json"), folder)
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's plain measures and the verdict of the quality model fitted to the whole table."""
    docs = read_table(spark, tables_dir, "documents")
    return quality_rules.judge_documents(docs, quality_rules.fit_quality(docs, read_table(spark, tables_dir, "labels")))


def held_out() -> Column:
    """One document in five is never learned from, so that accuracy can be measured on it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language as told from its text by filters learned on four fifths of the table."""
    docs = read_table(spark, tables_dir, "documents")
    filters = language_id.fit_languages(docs.where(~held_out()))
    told = language_id.identify_languages(docs, filters)
    return told.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License statements found in every document."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents"))


def sampled_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One random, reproducible segmentation of every document into subword pieces."""
    return piece_sampling.sampled_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, exactly as far as links reach."""
    return ngram_join.near_copies(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched for among all."""
    table = read_table(spark, tables_dir, "embeddings")
    index = neighbour_search.index_vectors(table, most_nearest=5)
    return neighbour_search.nearest_vectors(index, table.where("vec_id % 50 = 0"), nearest=5)
