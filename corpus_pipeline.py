"""From raw documents to token ids: each stage reads what the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import decontaminate, mixing, quality, simhash, tokens
from velostar.llm.common import column, table
from velostar.llm.queries import END_ID, MAX_REPEATS, SIMHASH
from velostar.sources.store import scratch_folder


def carried(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``text`` beside the whole row as ``row``, whose columns then may have any names."""
    return docs.select("doc_id", "source", "text", F.struct(*map(column, docs.columns)).alias("row"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or come from a source that mostly fails them."""
    return quality.judge(quality.assess(carried(docs)), "source").where("kept").select("row.*")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, **SIMHASH)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.find_passages(carried(docs), table(spark, sf_dir, "benchmark")).where("n_hit = 0").select("row.*")


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, for a more even mix, and put all in an order that keeps it."""
    mixed = mixing.mix(carried(docs), max_repeats=MAX_REPEATS)
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return mixed.repartitionByRange(files, "position").sortWithinPartitions("position").select("row.*")


def token_output(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents into token blocks, in the order of the mix, and list what the blocks hold for each."""
    path = scratch_folder(spark, "tokens")
    tokens.write_token_blocks(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID, by_doc_id=False)
    return tokens.read_token_index(spark, path)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("token_output", token_output),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written as Parquet and read again."""
    docs, folder = table(spark, sf_dir, "documents"), scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
