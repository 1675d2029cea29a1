"""Entry points of the text operators: ``(spark, source_dir)`` to a DataFrame.

Each job reads whole tables (``documents``, ``labels``, ``benchmark``,
``embeddings`` or ``pages``) and applies one operator to all of their rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnmart.llm.components import shared_folder
from learnmart.llm.contamination import contaminated
from learnmart.llm.language import fit_language_model, identify_language
from learnmart.llm.lines import duplicate_lines
from learnmart.llm.minhash import near_duplicates
from learnmart.llm.nearest import nearest_neighbours
from learnmart.llm.packing import pack_documents
from learnmart.llm.quality import QualityModel, score_quality
from learnmart.llm.repeats import repeated_spans
from learnmart.llm.samples import held_out, labelled_texts
from learnmart.llm.simhash import simhash_groups
from learnmart.llm.toxicity import ToxicityModel, score_toxicity
from learnmart.llm.warc import read_archives, write_archives
from learnmart.sources.tables import read_table

GOOD = 0.3  # documents that score less are rejected


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(docs.filter(~held_out("doc_id", 4, 2)))
    return identify_language(docs, model).select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, source_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest neighbours of each vector whose id is divisible by ``every``."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), lambda key: key % every == 0)


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line that repeats an earlier one, exactly or nearly, with the line that stays."""
    return duplicate_lines(read_table(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place and similarity."""
    return contaminated(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def word_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def training_sequences(spark: SparkSession, source_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    return pack_documents(read_table(spark, source_dir, "documents"), tokenizer_file or word_tokenizer())


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents")
    model = ToxicityModel.fit(*labelled_texts(docs, read_table(spark, source_dir, "labels"), "toxic"))
    return score_toxicity(docs, model).select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = read_table(spark, source_dir, "documents")
    model = QualityModel.fit(*labelled_texts(docs, read_table(spark, source_dir, "labels"), "quality"))
    return score_quality(docs.select("doc_id", "text"), model, score="score").select(
        "doc_id", held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(read_table(spark, source_dir, "documents"), words=3, radius=2)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and report each record."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4().hex[:12]}"
    index = write_archives(read_table(spark, source_dir, "pages"), folder)
    return read_archives(index).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage that an earlier place holds too, with that place."""
    return repeated_spans(read_table(spark, source_dir, "documents"))


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of every document among those that share 80 % or more of their four-word shingles."""
    return near_duplicates(read_table(spark, source_dir, "documents"), words=4, percent=80)
