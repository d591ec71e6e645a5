"""The corpus pipeline from documents to token blocks."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from velostar.llm import queries


def test_each_stage_keeps_its_promise(spark, odd):
    docs = before = spark.read.parquet(f"{odd}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = stage(spark, docs, odd).checkpoint()
        if name != "token_output":
            assert docs.schema.names == before.schema.names and 0 < docs.count()
    ids = {name: {r[0] for r in df.select("doc_id").collect()} for name, df in results.items()}
    judged = queries.document_quality(spark, odd)
    assert ids["quality_rules"] == {r[0] for r in judged.where("kept").select("doc_id").collect()}
    assert ids["near_dedup"] < ids["quality_rules"]
    hit = {r[0] for r in queries.benchmark_overlap(spark, odd).where("contaminated").select("doc_id").collect()}
    assert ids["decontamination"] == ids["near_dedup"] - hit
    assert ids["source_mixing"] == ids["token_output"] == ids["decontamination"]
    assert results["source_mixing"].count() == results["token_output"].count()


def test_other_columns_pass_unchanged_and_sources_stay_mixed(spark, odd):
    # The columns are made up for the test; operators use such names for their results.
    given = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    docs = before = given.select("*", F.lit(-5).alias("n_words"), F.lit(-6).alias("Weight"), F.col("doc_id").alias("a.b"), F.lit("x").alias("Row"), F.lit(0).alias("Position")).checkpoint()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.schema.names == before.schema.names and docs.count() > 0 and docs.exceptAll(before.union(before)).count() == 0
    sources = {r["doc_id"]: r["source"] for r in docs.collect()}
    index = corpus_pipeline.token_output(spark, docs, odd).orderBy("start").collect()
    changes = sum(sources[a["doc_id"]] != sources[b["doc_id"]] for a, b in zip(index, index[1:]))
    by_chance = 1 - sum((n / len(index)) ** 2 for n in Counter(sources[r["doc_id"]] for r in index).values())
    assert changes > 0.8 * by_chance * len(index)


def test_an_empty_corpus_passes_through(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd).checkpoint()
    assert docs.count() == 0
