"""The operators applied to whole tables: each takes (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.columns import crc32_mod
from tidemark.llm.compression_classifier import CompressionClassifier, fit_classifier, sample_labels
from tidemark.llm.compression_rules import judge_quality
from tidemark.llm.embedding_links import embedding_links
from tidemark.llm.inner_product_search import largest_products
from tidemark.llm.language_model import score_texts
from tidemark.llm.main_text import extract_main_text
from tidemark.llm.near_duplicates import near_duplicate_classes
from tidemark.llm.packing import pack_documents
from tidemark.llm.sentencepiece_tokens import encode_pieces
from tidemark.llm.subwords import read_pipeline
from tidemark.llm.token_store import read_token_store, write_token_store
from tidemark.plans.warehouse import new_workspace
from tidemark.sources.tables import read_table

#: Remainder of a document's CRC-32 by 3 that keeps its label from the quality classifier.
HELD_OUT_FOLD = 1


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return judge_quality(read_table(spark, tables, "documents").select("doc_id", "text"))


def fitted_quality_classifier(spark: SparkSession, tables: str) -> CompressionClassifier:
    """The quality classifier, fitted on at most 1,500 labelled documents of either label.

    Only labels outside the held-out fold are read. The bound is on labels, so that no more
    than 3,000 texts come to the driver however many are labelled.
    """
    labels = read_table(spark, tables, "labels").where(crc32_mod("doc_id", 3) != HELD_OUT_FOLD)
    chosen = sample_labels(labels, "doc_id", "quality")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return fit_classifier(docs.join(F.broadcast(chosen), "doc_id"), "text", "quality")


def document_quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document: doc_id, held_out, score, predicted."""
    scored = fitted_quality_classifier(spark, tables).score(
        read_table(spark, tables, "documents").select("doc_id", "text")
    )
    held_out = F.coalesce(crc32_mod("doc_id", 3) == HELD_OUT_FOLD, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _tokenizer_file(name: str, folder: str | None) -> str:
    """Path of a public tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def stored_document_tokens(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Position, size and CRC-32 of every document's ids, read back from a token store.

    The store holds byte-level BPE ids in ascending order of doc_id, each document ended by id 0.
    """
    store = new_workspace(spark, "token-store")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    write_token_store(docs, store, read_pipeline(_tokenizer_file("byte_bpe_50k.json", tokenizers)))
    return read_token_store(spark, store).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Every document packed into sequences of at most 2,048 ids: one row per piece."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    pieces = pack_documents(docs, read_pipeline(_tokenizer_file("word_bpe_49k.json", tokenizers)))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, checked against the SentencePiece library and decoded again."""
    with open(_tokenizer_file("piece_bpe_32k.model", tokenizers), "rb") as file:
        model = file.read()
    encoded = encode_pieces(read_table(spark, tables, "documents").select("doc_id", "text"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "same_ids", "round_trip")


def document_log_probabilities(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Log10 probability of every document under counts and an attention model learned from nine tenths of them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return score_texts(docs, read_pipeline(_tokenizer_file("byte_bpe_50k.json", tokenizers)), end_id=50256)


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class of every document: doc_id, class_id, kept."""
    return near_duplicate_classes(read_table(spark, tables, "documents").select("doc_id", "text"))


def vector_links(spark: SparkSession, tables: str) -> DataFrame:
    """Links of every embedding to others of its label with a cosine of 0.98 or more."""
    return embedding_links(read_table(spark, tables, "embeddings").select("vec_id", "embedding", "label"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors with the largest inner products for every fiftieth embedding."""
    vectors = read_table(spark, tables, "embeddings").select("vec_id", "embedding")
    found = largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
