"""Corpus jobs: each applies one operator to a whole table under ``sf_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostar.llm import centroids, chat, decontaminate, licences, lines, mixing, quality, sharding, simhash, tokens, toxicity, urls
from velostar.llm.common import stored, table
from velostar.sources.store import scratch_folder

#: Words in a shingle and differing bits at most, for near-duplicate documents.
SIMHASH = {"shingle": 3, "distance": 3}
#: How often a small source may be repeated for one pass over the largest.
MAX_REPEATS = 2.0
#: Id that closes each document in the token files.
END_ID = 1
TOXIC_FROM = 0.7

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Eight shards in two regions of two racks, and a ninth that joins in a region of its own.
SHARDS = [sharding.Shard(i, f"region{i // 4}", f"rack{i // 2}") for i in range(8)]
ADDED_SHARD = sharding.Shard(8, "region2", "rack4")


def digest(text: Column) -> Column:
    """Lowercase hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines dropped from each document because at least three documents have them, and a digest of what is kept."""
    kept = lines.drop_repeated_lines(table(spark, sf_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", digest(F.col("text")).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of each document. A third of the documents, picked by doc_id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    terms, weights = toxicity.learn(docs.where(~held_out), table(spark, sf_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, terms, weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to crawl each page, by host and path rules or else by a model.

    The model learns from the pages' own URLs, labelled as unwanted if a part
    of the host is a known unwanted word.
    """
    pages = table(spark, sf_dir, "pages").select("page_id", "url")
    unwanted = F.arrays_overlap(F.split(urls.host_of(F.col("url")), "[.-]"), F.array(*map(F.lit, urls.UNWANTED)))
    rates, model = urls.train(pages.where("url is not null").select("url", unwanted.cast("int").alias("label")))
    return urls.judge_urls(pages, URL_RULES, rates, model)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document that lie in a passage of ten words of a benchmark item, and the items concerned."""
    found = decontaminate.find_passages(table(spark, sf_dir, "documents").select("doc_id", "text"), table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        digest(F.array_join("item_ids", ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices and texts found in the documents."""
    return licences.licence_matches(table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates that it belongs to."""
    return simhash.near_duplicates(table(spark, sf_dir, "documents"), **SIMHASH)


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into token blocks, and list what the blocks hold for each.

    The environment variable TOKENIZER_DIR names the folder of ``word_bpe_49k.json``.
    """
    path = scratch_folder(spark, "tokens")
    tokens.write_token_blocks(table(spark, sf_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return tokens.read_token_index(spark, path)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of each document and whether it and its source pass the rules."""
    assessed = stored(quality.assess(table(spark, sf_dir, "documents").select("doc_id", "source", "text")).drop("text"))
    return quality.judge(assessed, "source").drop("source")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) for training and digest what reads back.

    Every row is a message of its own, also where rows share a turn.
    """
    events = conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.monotonically_increasing_id().alias("message"), F.lit("message").alias("kind"), "role", "text"
    )
    read = chat.read_back(chat.render(chat.fold_events(events)))
    said = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit("\n"), m["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return read.select(
        "conv_id", F.size("messages").cast("long").alias("n_turns"), digest(said).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), digest(learned).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Order in which to read the documents, small sources up to twice, for a more even mix of sources."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs, max_repeats=MAX_REPEATS).drop("text")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place in it of each document by its doc_id, and the shard it moves to if one is added."""
    docs, text = table(spark, sf_dir, "documents"), F.coalesce("text", F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        sharding.shard_of(F.col("doc_id"), SHARDS).alias("shard"), sharding.shard_of(F.col("doc_id"), [*SHARDS, ADDED_SHARD]).alias("grown_shard"),
    )
    return sharding.with_slots(placed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster of each embedding, its distance to the centroid, and how tight its cluster and all clusters are."""
    assigned, around = centroids.cluster_vectors(table(spark, sf_dir, "embeddings"))
    inertia = F.lit(around.agg(F.sum("inertia")).first()[0]).cast("long").alias("inertia")
    clusters = around.select("cluster", F.col("inertia").alias("cluster_inertia"), inertia, digest(F.array_join("centroid", ",")).alias("centroid_sha256"))
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
