"""The corpus operators applied to the tables of a folder: documents, pages, benchmark, labels.

Each function takes a session and the folder's path, reads the whole table and returns the
operator's result, with texts and token ids reduced to digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.storage import read_table

from . import decontamination, html_text, language_model, licenses, near_duplicates, packing, piece_counts, quality, source_terms, substrings, toxicity

#: Files in the tokenizer folder: a word tokenizer, and ranks of byte-level tokens.
TOKENIZER, VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.tiktoken"


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and other extras."""
    pages = read_table(spark, tables_dir, "pages")
    return html_text.extract_text(pages, html_text.train(pages))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that hold a benchmark item, up to a few changed words."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in passages that occur earlier, and a digest of the others."""
    found = substrings.remove_repeats(read_table(spark, tables_dir, "documents"))
    kept = F.regexp_replace(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", " "), "^ | \\z", "")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 percent of their word pairs."""
    return near_duplicates.group_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic; a quarter of the labels is held out of training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scores = toxicity.score_toxicity(docs, toxicity.train(docs, labels.where(_fold(4) != 2)))
    return scores.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every text is under a model of nine tenths of the documents."""
    scores = language_model.score_texts(read_table(spark, tables_dir, "documents"), _fold(10) != 0)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many words and greedy word pieces every document has."""
    return piece_counts.count_tokens(read_table(spark, tables_dir, "documents"), piece_counts.read_vocabulary(_tokenizer_file(VOCABULARY, tokenizer_dir)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of every document, and whether it is good enough to keep."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.score_quality(docs, quality.train(docs, read_table(spark, tables_dir, "labels")))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of every document lies in sequences that fill a window of 4096."""
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer_file(TOKENIZER, tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set each one apart."""
    return source_terms.audit_sources(read_table(spark, tables_dir, "documents"))
