"""Prepare a table of documents for language-model training, one stored stage after another.

A document is dropped if its language cannot be told, and if it nearly equals one with a smaller
id. Passages of benchmark items are cut out and personal data is masked. What remains is packed
into sequences for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickbars.llm import contamination, language, near_duplicates, packing, personal_data
from tickbars.llm.batches import stored
from tickbars.llm.tokens import tokenizer_path


def _recounted(docs: DataFrame) -> DataFrame:
    """n_chars of the texts as they are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the table's languages; a missing ``lang`` is filled in.

    Null texts and texts without letters have no language and go. If no document names its
    language, none can be learned, and all documents stay as they are.
    """
    languages = language.learn_languages(docs)
    if not languages.names:
        return docs
    # Columns of the documents that are named like a prediction keep their values under another name.
    own = {c: f"_own_{c}" for c in docs.columns if c in language.ADDED}
    found = language.predict_language(docs.withColumnsRenamed(own), languages).where("NOT rejected")
    filled = found.withColumn("lang", F.coalesce("lang", "lang_pred")).drop(*language.ADDED)
    return filled.withColumnsRenamed({new: old for old, new in own.items()}).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies, once. Rows without an id stay."""
    groups = near_duplicates.near_duplicates(docs.where("doc_id IS NOT NULL"))
    kept = groups.where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without benchmark passages; a document that is mostly made of them goes."""
    return _recounted(contamination.remove_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with personal data replaced by its kind."""
    return _recounted(personal_data.mask_personal_data(docs, personal_data.learn_tagger(docs)))


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of each document's tokens in sequences of at most 2048."""
    # Python workers live on after this stage, so their words are freed for whatever runs next.
    pieces = packing.token_pieces(docs, tokenizer_path(), capacity=2048, end_id=0, keep_words=False)
    return packing.pack(pieces, capacity=2048)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage reads what the one before has stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
