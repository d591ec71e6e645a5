"""Text operators against brute force, over the given documents and rows made up for the tests."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from velostar.llm import decontaminate, licences, lines, queries, quality, simhash

SPACE = " \t\n\v\f\r"
PASSAGE = "seven quiet herons waded across the flooded lower meadow before anybody woke"

#: Made up for the tests: nulls, empty and very long texts, copies, shared lines, and a clashing extra column.
TEXTS = [
    None, "", "\n\n", "   ", "one", "two words", "a b c", "\n".join(["A line shared by many documents"] * 3 + ["own 1"]),
    "  a LINE shared by many documents\t\nown 2", "A line shared by many documents", "Ünïcode line of läst résort\nx", "ünïcode line of läst résort",
    "Ünïcode line of läst résort ", "word " * 60_000, " ".join(f"w{i}" for i in range(30_000)), " ".join(f"w{i % 40}" for i in range(200)),
    f"intro {PASSAGE.upper()} outro", f"{PASSAGE}, {PASSAGE}! and {PASSAGE.split(' ', 3)[3]}", "x# $y % & | <z> *\nx# $y % & | <z> *\n \n ",
    " ".join(f"u{i}" for i in range(100)), " ".join(f"u{i}" for i in range(99)) + " other", "Crlf line that is long enough\r\nCrlf line that is long enough",
    "crlf line that is long enough",
]


@pytest.fixture(scope="module")
def made(spark):
    rows = [(i, t, f"host{i % 3}", "kept as it is") for i, t in enumerate(TEXTS)] + [(None, "A line shared by many documents", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, digests string").repartition(5)


@pytest.fixture(scope="module", params=["made", "odd"])
def docs(request, spark, odd, made):
    if request.param == "made":
        return made
    return spark.read.parquet(f"{odd}/documents.parquet").where("doc_id is null or doc_id % 3 = 0").repartition(4)


def empty(docs):
    return docs.where("false")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_repeated_lines_are_dropped(docs):
    rows = docs.select("doc_id", "text").collect()
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    holders = defaultdict(list)
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            if len(k) >= 20:
                holders[k].append(i)
    keeper = {k: max((i for i in v if i is not None), default=None) for k, v in holders.items() if len(v) >= 3}
    expected = Counter()
    for i, text in rows:
        split = (text or "").split("\n")
        kept = [x for x in split if key(x) not in keeper or keeper[key(x)] == i]
        expected[i, "\n".join(kept), len(split), len(split) - len(kept)] += 1
    result = lines.drop_repeated_lines(docs)
    assert result.columns == [*(c for c in docs.columns if c != "text"), "text", "n_lines", "n_dropped"]
    assert Counter(map(tuple, result.select("doc_id", "text", "n_lines", "n_dropped").collect())) == expected
    assert any(key[3] for key in expected)
    assert lines.drop_repeated_lines(empty(docs)).count() == 0


def test_a_full_filter_loses_no_line(made):
    least = lines.drop_repeated_lines(made, bits_per_key=0).select("doc_id", "text").collect()
    assert Counter(least) == Counter(lines.drop_repeated_lines(made).select("doc_id", "text").collect())


def test_fingerprints_and_groups(docs):
    def fingerprint(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or "")) if w]
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.select("doc_id", "text").collect()
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    distinct = {p: i for i, p in enumerate(prints)}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, p in enumerate(prints):
        group[find(i)] = find(distinct[p])
    for a, b in itertools.combinations(distinct, 2):
        if (a ^ b).bit_count() <= 3:
            group[find(distinct[a])] = find(distinct[b])
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min((x for x in (doc, least.get(find(i))) if x is not None), default=None)
    expected = Counter((doc, f"{prints[i]:016x}", least[find(i)]) for i, (doc, _) in enumerate(rows))
    assert Counter(map(tuple, simhash.near_duplicates(docs, 3, 3).collect())) == expected
    assert simhash.near_duplicates(empty(docs), 3, 3).count() == 0
    kept = simhash.keep_one_of_each(docs, 3, 3)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {x for x in least.values()}


def test_only_copies_are_dropped_where_ids_are_missing_or_shared(spark):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(50)) for x in "abcd")
    rows = [(5, a), (7, a), (3, b), (5, b), (None, b), (None, c), (None, d), (9, d)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), 3, 3)
    assert Counter(map(tuple, kept.collect())) == Counter([(5, a), (3, b), (None, c), (9, d)])


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_all_close_fingerprints_are_found(spark, distance):
    base = [xxhash.xxh64_intdigest(str(i)) for i in range(40)]
    near = [b ^ sum(1 << (7 * j * (i + 1)) % 64 for j in range(i % 8)) for i, b in enumerate(base)]
    values = sorted({x - (1 << 64) if x >> 63 else x for x in [*base, *near]})
    expected = {(a, b) for a, b in itertools.combinations(values, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= distance}
    prints = spark.createDataFrame([(v,) for v in values], "fp long")
    assert set(map(tuple, simhash.close_pairs(prints, distance).collect())) == expected


def test_thresholds_keep_the_pigeonhole_promise():
    both = np.full((64, 64), 0.25) + np.eye(64) * 0.25
    for total in (10, 10**6, 10**10):
        layout = simhash.allocate(total, both, 3)
        assert sum(t + 1 for _, t in layout) == 4


def brute_windows(text, items, size=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t or ""))
    own, hit, found = words(text), set(), set()
    places = defaultdict(list)
    for i, w in enumerate(own):
        places[w].append(i)
    for item, passage in items:
        them = words(passage)
        for i in range(max(1, len(them) - size + 1) if them else 0):
            window = them[i : i + size]
            for s in places[window[0]]:
                if own[s : s + len(window)] == window:
                    hit.update(range(s, s + len(window)))
                    found.add("" if item is None else str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [16_000_000, 300])
def test_benchmark_passages_are_found(spark, sf001, docs, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes if "digests" in docs.columns else 16_000_000)
    own = [(900, PASSAGE), (901, "two words"), (902, None), (903, "..."), (None, "u3 u4 u5 u6 u7 u8 u9 u10 u11 u12 u13"), (900, "w1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11")]
    items = spark.read.parquet(f"{sf001}/benchmark.parquet") if "digests" not in docs.columns else spark.createDataFrame(own, "item_id long, text string")
    known = items.collect()
    expected = Counter((r["doc_id"], *map(str, brute_windows(r["text"], known))) for r in docs.collect())
    found = decontaminate.find_passages(docs, items)
    assert Counter((r["doc_id"], str(r["n_words"]), str(r["n_hit"]), str(r["item_ids"])) for r in found.collect()) == expected
    assert decontaminate.find_passages(docs, items.where("false")).agg(F.sum("n_hit")).first()[0] == 0
    assert decontaminate.find_passages(empty(docs), items).count() == 0


def test_quality_measures(docs):
    expected = Counter()
    for r in docs.collect():
        text = r["text"] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        full = [x for x in text.split("\n") if x.strip(SPACE)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[r["doc_id"], len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(full) - len(set(full)), len(repeated), failed] += 1
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = quality.judge(quality.assess(docs), "source")
    assert Counter(map(tuple, judged.select(names).collect())) == expected
    assert judged.where("base_failed and kept").count() == 0
    assert quality.judge(quality.assess(empty(docs)), "source").count() == 0


def test_a_host_that_mostly_fails_is_dropped_whole(spark):
    good = " ".join(f"word{i}" for i in range(80))
    hosts = [("bad", i, good if i == 0 else "short") for i in range(100)] + [("good", i, good if i % 10 else "short") for i in range(100)]
    hosts += [("small", 0, "short"), ("small", 1, good)] + [(f"other{k}", i, good) for k in range(10) for i in range(20)]
    docs = spark.createDataFrame([(i, h, t) for i, (h, _, t) in enumerate(hosts)], "doc_id long, source string, text string")
    kept = quality.judge(quality.assess(docs), "source").where("kept").groupBy("source").count().collect()
    found = dict(map(tuple, kept))
    assert "bad" not in found and found["good"] == 90 and found["small"] == 1 and found["other3"] == 20


def test_licences_are_found(spark):
    filler = " ".join(f"filler{i}" for i in range(300))
    rows = [(i, f"{filler} {text}\n{filler}") for i, text in enumerate(licences.TEMPLATES.values())]
    edited = licences.TEMPLATES["MIT"].replace("free of charge", "gratis").replace("publish, ", "")
    rows += [(100, edited), (101, filler), (102, None), (103, ""), (104, "Released under the MIT"), (105, "the MIT License was released under the")]
    found = defaultdict(set)
    for r in licences.licence_matches(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r["doc_id"]].add(r["licence"])
    assert all(name in found[i] for i, name in enumerate(licences.TEMPLATES))
    assert found[100] == {"MIT"} and not {101, 102, 103, 104, 105} & found.keys()


def test_similar_licences_are_told_apart(spark):
    filler = " ".join(f"filler{i}" for i in range(200))
    texts = {name: licences.TEMPLATES[name] for name in ("GPL", "LGPL", "AGPL", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "MIT", "ISC")}
    rows = [(name, f"{filler} {text.replace('version 3', version)} {filler}") for name, text in texts.items() for version in ("version 3", "version 2.1")]
    rows.append(("GPL LGPL", f"{texts['GPL']} {filler} {texts['LGPL']}"))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = defaultdict(set)
    for r in licences.licence_matches(docs).collect():
        found[r["doc_id"]].add(r["licence"])
    assert [found[i] for i in range(len(rows))] == [set(names.split()) for names, _ in rows]


def test_short_templates_are_found_within_texts(spark):
    filler = " ".join(f"filler{i}" for i in range(300))
    texts = [f"{filler}\nPublic domain. {filler}", "public DOMAIN", f"{filler} CC0", "domain public", "public", "all rights", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    templates = {"public": "Public domain", "zero": "CC0", "four": "No rights reserved here", "none": "..."}
    assert {(r["doc_id"], r["licence"]) for r in licences.licence_matches(docs, templates).collect()} == {(0, "public"), (1, "public"), (2, "zero")}
    assert licences.licence_matches(docs, {"none": "..."}).count() == licences.licence_matches(docs, {"none": ""}).count() == 0


def test_licences_in_the_documents(spark, odd):
    notices = {
        "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.", "All rights reserved notice": "All rights reserved.",
        "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.", "MIT notice": "Released under the MIT License.",
        "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    }
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    held = {x for r in docs.collect() for x in (r["text"] or "").split("\n") if re.search("licen[sc]e|rights reserved", x, re.I) and len(x) < 100}
    assert held == set(notices.values())
    expected = {(r["doc_id"], k) for r in docs.collect() for k, v in notices.items() if v in (r["text"] or "")}
    assert expected and {(r["doc_id"], r["licence"]) for r in queries.licence_scan(spark, odd).collect()} == expected
