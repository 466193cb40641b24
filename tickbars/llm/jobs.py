"""Runnable jobs over a folder of stored tables (``root/<table>.parquet``), one per operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import contamination, fingerprints, language, licenses, near_duplicates, packing, passages, personal_data, records, source_divergence, toxicity
from tickbars.llm.tokens import tokenizer_path
from tickbars.session import fresh_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_records(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token records and read them back: place, length and checksum of each."""
    folder = fresh_folder(spark, "records")
    index = records.write_records(table(spark, root, "documents"), folder, tokenizer_path(), end_id=1)
    return records.read_records(index, folder)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(table(spark, root, "documents"), tokenizer_path(), capacity=2048, end_id=0)
    return packing.pack(pieces, capacity=2048)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document lies in passages of ten words or more of benchmark items, and of which items."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = contamination.find_items(docs, table(spark, root, "benchmark"), window=10)
    hit = contamination.n_hit()
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to, by five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), n=5, percent=75)


def held_out(modulus: int, remainder: int):
    """Rows kept apart for evaluation: a fixed share of the document ids."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by models that have not seen a quarter of them."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    languages = language.learn_languages(docs.where(~held_out(4, 2)))
    found = language.predict_language(docs.select("doc_id", "text"), languages)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "bits_per_letter", "rejected")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a classifier that has not seen a fifth of the labels."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    labelled = docs.where(~held_out(5, 0)).join(table(spark, root, "labels").select("doc_id", "toxic"), "doc_id")
    found = toxicity.score_toxicity(docs, toxicity.learn_toxicity(labelled))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """I-Match fingerprints of all documents, and how they bear an edit of a quarter of the text."""
    return fingerprints.edited_fingerprints(table(spark, root, "documents").select("doc_id", "text"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that documents share with an earlier one, exactly or nearly."""
    return passages.shared_passages(table(spark, root, "documents"), least_words=50)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts and digest of what the patterns find, and all spans."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_tagger(docs))
    by_pattern = F.filter(F.arrays_zip("kinds", "base"), lambda s: s["base"] == 1)["kinds"]
    count = lambda number: F.size(F.filter(by_pattern, lambda kind: kind == number)).cast("long")
    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(only_base=True), 256).alias("base_sha256"), personal_data.spans_text().alias("spans"))


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the 50 terms that mark each source."""
    return source_divergence.source_divergence(table(spark, root, "documents"), least_docs=30, top=50)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in each document."""
    return licenses.find_licenses(table(spark, root, "documents"))
