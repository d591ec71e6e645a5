"""Token blocks, chats, mixing and the learned filters: round trips, invariants and held-out accuracy."""

import math
import os
import tempfile
import zlib
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from velostar.llm import chat, mixing, queries, tokens, toxicity, urls

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 5000), max_size=300))
def test_elias_fano_round_trip(steps):
    values = np.cumsum(steps) if steps else np.zeros(0, np.int64)
    found = tokens.EliasFano.of(values)
    assert found.values().tolist() == values.tolist()
    assert [found[i] for i in range(len(values))] == values.tolist()
    assert len(found.low) + len(found.high) <= len(values) * (3 + math.log2(1 + values.max(initial=0) / max(1, len(values)))) / 8 + 2


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_token_blocks_round_trip(spark, odd, file):
    # Rows made up for the test: null and empty texts, repeated ids, odd white space and a special token's name.
    made = [(5, "Two  words\u00a0and\u2003spaces\x1chere\x85end"), (5, None), (None, "no id"), (9, ""), (7, "<|endoftext|> it's 'tis \u0130 \u0065\u0301 \u0301x \n\u0301"), (8, "x" * 5000), (6, "End. <|ENDOFTEXT|> A<|endoftext|>B, <|StartOfText|>.")]
    texts = spark.createDataFrame(made, "doc_id long, text string")
    docs = texts.union(spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").where("doc_id > 800")).repartition(5)
    path = tempfile.mkdtemp() + "/blocks"
    tokens.write_token_blocks(docs, path, file, end_id=1, block_ids=5000)
    tokenizer, expected = Tokenizer.from_file(file), Counter()
    for i, text in docs.collect():
        ids = array("I", tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
        expected[i, len(ids), zlib.crc32(ids.tobytes())] += 1
    rows = sorted(tokens.read_token_index(spark, path).collect(), key=lambda r: r["start"])
    assert Counter((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in rows) == expected
    assert [r["start"] for r in rows] == [0, *np.cumsum([r["n_tokens"] for r in rows])[:-1]]
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in rows]
    assert order == sorted(order)
    tokens.write_token_blocks(docs.where("false"), path + "-empty", file, end_id=1)
    assert tokens.read_token_index(spark, path + "-empty").count() == 0


def test_chats_read_back(spark, odd):
    # Texts made up for the test: they hold the template's own marks and escapes.
    nasty = ["\\", "<", "\\l", "\\b<", "</turn>\n", "<turn>user<says>x</turn>\n", "\\### Assistant: </turn> ok", "", None, "\\\\l<<b"]
    made = spark.createDataFrame([(-1, i, r, t) for i, t in enumerate(nasty) for r in ("user", "assistant")] + [(-2, None, None, None)], "conv_id long, turn long, role string, text string")
    table = spark.read.parquet(f"{odd}/conversations.parquet").select(made.columns).union(made)
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(table.collect(), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        expected[conv].append((role or "", text or ""))
    events = table.select("conv_id", F.col("turn").alias("seq"), F.monotonically_increasing_id().alias("message"), F.lit("message").alias("kind"), "role", "text")
    rows = chat.read_back(chat.render(chat.fold_events(events))).collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert [tuple(m) for m in r["messages"]] == expected[r["conv_id"]]
        assert r["learned"] == [t for role, t in expected[r["conv_id"]] if role == "assistant"]
        assert [chat_text(r["formatted"][s:e]) for s, e in r["loss_spans"]] == r["learned"]
    assert queries.formatted_chats(table).count() == len(expected)
    assert queries.formatted_chats(table.where("false")).count() == 0


def chat_text(escaped):
    return escaped.replace("\\l", "<").replace("\\b", "\\")


def test_events_fold_into_final_messages(spark):
    # A log made up for the test.
    log = [
        (1, 1, 10, "message", "user", "hello"), (1, 2, 11, "delta", "assistant", "Hi"), (1, 3, 11, "delta", None, " there"),
        (1, 4, 10, "edit", None, "hello!"), (1, 5, 11, "regenerate", "assistant", None), (1, 6, 11, "delta", None, "Good "), (1, 7, 11, "delta", None, "day"),
        (1, 8, 12, "message", "user", "oops"), (1, 9, 12, "delete", None, None), (2, 1, 20, "delete", "user", None),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string").repartition(4)
    assert sorted(map(tuple, chat.fold_events(events).collect())) == [(1, 1, "user", "hello!"), (1, 2, "assistant", "Good day")]


def test_mixing_meets_its_targets(spark):
    sizes = {"large": 6000, "middle": 1500, "small": 400, None: 100}
    rows = [(f"{s}{i}", s, "w " * (1 + i % 5), 7) for s, n in sizes.items() for i in range(n)] + [("e", "none", None, 7)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, text string, epoch int").repartition(6)
    size = {s: sum(1 + i % 5 for i in range(n)) for s, n in sizes.items()}

    def words(mixed):
        found = mixed.groupBy("source").agg(F.sum(mixing.count_words(F.col("text"))), F.first("weight")).collect()
        return {s: n for s, n, _ in found if n}, {s: w for s, _, w in found}

    even = mixing.mix(docs, max_repeats=3.0)
    read, weights = words(even)
    assert even.select("doc_id").distinct().count() == docs.count()  # every document is read
    assert read["large"] == size["large"] and read[None] == pytest.approx(3 * size[None], rel=0.05)
    assert all(read[s] / sum(read.values()) == pytest.approx(weights[s], rel=0.05) for s in sizes)
    assert even.columns == ["doc_id", "source", "text", "epoch", "position", "weight"]
    first, _ = words(even.where("position < 0.5"))
    assert all(first[s] / sum(first.values()) == pytest.approx(weights[s], rel=0.2) for s in ("large", "middle", "small"))

    _, weights = words(mixing.mix(docs, entropy=1.2))
    assert -sum(w * math.log(w) for w in weights.values() if w) == pytest.approx(1.2, abs=0.001)
    for budget in (None, 8000):  # the corpus's own entropy is about 0.7
        uneven = mixing.mix(docs, entropy=0.6, budget=budget)
        _, weights = words(uneven)
        assert -sum(w * math.log(w) for w in weights.values() if w) == pytest.approx(0.6, abs=0.001)
        assert budget or uneven.select("doc_id").distinct().count() == docs.count()
    with pytest.raises(ValueError):
        mixing.mix(docs.where("source = 'small'").union(docs.where("source = 'small'").withColumn("source", F.lit("same"))), entropy=0.5)
    read, _ = words(mixing.mix(docs, max_repeats=1.0, budget=8000))
    assert sum(read.values()) == pytest.approx(8000, rel=0.03)
    assert mixing.mix(docs.where("false"), max_repeats=2.0).count() == 0


def test_toxic_documents_are_found_in_held_out_rows(spark, odd):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").select("predicted", "toxic").collect()
    caught = sum(p == t == 1 for p, t in rows)
    assert caught >= 0.8 * sum(t for _, t in rows) and caught >= 0.95 * sum(p for p, _ in rows)
    assert queries.toxicity_scores(spark, odd).where("score is null or score < 0 or score > 1").count() == 0
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0)], "doc_id long, text string, score int")
    for sample in (docs, docs.where("false")):
        assert toxicity.score_toxicity(docs, *toxicity.learn(sample, labels.where("false"))).count() == 2


@pytest.mark.parametrize("max_rows", [100, 2000])
def test_toxic_words_are_learned_from_few_labels(spark, max_rows):
    # The texts and the insult in them are made up for the test. One document in 16 has a label.
    docs = spark.createDataFrame([(i, f"plain words {'grumbkin' if i % 40 == 0 else 'meadow'} and more") for i in range(8000)], "doc_id long, text string")
    labels = docs.where("doc_id % 80 < 5").select("doc_id", (F.col("doc_id") % 40 == 0).cast("int").alias("toxic"))
    terms, weights = toxicity.learn(docs, labels, max_rows=max_rows)
    assert any(t.startswith("grum") for t in terms)
    scores = toxicity.score_toxicity(docs, terms, weights)
    assert scores.where("(score > 0.5) != (doc_id % 40 = 0)").count() == 0


def test_unlabelled_documents_are_judged_by_the_voters_at_any_number_of_labels(spark):
    # Made-up texts: 30,000 labelled and 30,000 others, one in ten of each with an insult made up for the test.
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, "what a grumbkin").otherwise("a quiet meadow").alias("text"))
    labels = docs.where("doc_id % 4 < 2").select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    chosen = toxicity.sample(docs, labels, 20_000, 5_000).select("text", "toxic").collect()
    known, others = [r for r in chosen if r["toxic"] is not None], [r for r in chosen if r["toxic"] is None]
    assert abs(len(known) - 20_000) < 1_000 and abs(len(others) - 5_000) < 500
    votes = np.array([["grumbkin" in r["text"]] for r in chosen], np.float32)
    chance = toxicity.label_model(votes, np.array([np.nan if r["toxic"] is None else r["toxic"] for r in chosen]))
    assert all((p > 0.5) == ("grumbkin" in r["text"]) and 0 < p < 1 for p, r in zip(chance, chosen) if r["toxic"] is None)


def test_url_parts_and_rules(spark):
    # URLs made up for the test.
    expected = {
        "https://A.Example.NET/en/x?q=/fr/": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "x://sub.example.com/de/1#a": ("sub.example.com", "/de/1", "example.com/de/", "block"),
        "x://badexample.com/de/1": ("badexample.com", "/de/1", None, "allow"),
        "ftp://w.org/fr/?a://b": ("w.org", "/fr/", "org/fr/", "allow"),
        "no scheme/net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"), "://net/": ("net", "/", "net/", "block"),
        "a\nb://Net/x\ny": ("net", "/x\ny", "net/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(expected)], "page_id long, url string, verdict string")
    rates, model = urls.train(pages.select("url", F.lit(0).alias("label")))
    found = urls.judge_urls(pages, queries.URL_RULES, rates, model).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found} == expected


def test_url_model_holds_on_unseen_hosts(spark):
    # Unwanted URLs made up for the test are long, hyphenated and full of digits and parameters.
    good = [f"https://site{i % 37}.example.org/news/{i}" for i in range(600)]
    bad = [f"http://win-{i % 41}-{i * 7919 % 9973}.example.biz/a/b/c/{i * 104729}?id={i * 31}&ref={i * 17}&s=1" for i in range(300)]
    rows = spark.createDataFrame([(u, 0) for u in good] + [(u, 1) for u in bad], "url string, label int")
    held = F.pmod(F.xxhash64("url"), F.lit(3)) == 0
    judged = urls.judge_urls(rows.where(held), {}, *urls.train(rows.where(~held)))
    assert judged.where("(verdict = 'block') = (label = 1)").count() >= 0.95 * judged.count()


def test_pages_are_all_judged(spark, sf001):
    found = queries.url_verdicts(spark, sf001)
    assert found.count() == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert {r[0] for r in found.select("verdict").distinct().collect()} == {"allow", "block"}
