"""The whole pipeline over a small stored table."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root
from tickbars.llm.batches import stored


def test_each_stage_takes_what_the_one_before_kept(spark):
    root = data_root("odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.8 * counts[0]
    assert docs.select("doc_id").distinct().count() == counts[-1]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.select("doc_id").distinct().count() == counts[-1]
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_language_stage_keeps_columns_and_unlabelled_tables(spark, odd_docs, no_docs):
    """A table that names no language stays whole; columns named like a prediction keep their values."""
    from tests.llm.conftest import prose

    unnamed = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unnamed, "").count() == odd_docs.count()
    assert corpus_pipeline.known_language(spark, no_docs, "").count() == 0
    rows = [(i, prose(i, 60), "xx" if i % 2 else None, f"own {i}", i / 8) for i in range(40)] + [(40, None, "xx", "own 40", 5.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, lang_pred string, score double")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [(i, t, "xx", p, s) for i, t, _, p, s in rows[:40]]
