"""Operators against plain Python versions of the same work. Texts and urls are made up for these tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from pathlib import Path

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from tillscope.llm import mixture, nearest, repeats, token_counts, url_filter, warc
from tillscope.session import scratch_path

VOCABULARIES = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.skipif(not VOCABULARIES, reason="TOKENIZER_DIR names no folder of vocabularies")
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_equal_the_library(spark, name):
    path = Path(VOCABULARIES, name)
    if path.suffix == ".json":
        from tokenizers import Tokenizer

        library = Tokenizer.from_file(str(path))
        library.no_truncation()
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_file=str(path))
        count = lambda text: len(library.encode(text))
    pick = random.Random(5)
    pieces = ["the ", "naïve", "  ", "\n\n", "\t", "12,345", "don't", "<|endoftext|>", "<s>", "é́", "漢字", "😀", " ", " ", "A" * 30, "."]
    texts = ["".join(pick.choice(pieces) for _ in range(pick.randint(0, 40))) for _ in range(400)] + ["", "word " * 50_000]
    rows = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(rows, str(path)).collect()}
    assert found == {-1: (0, 0), **{i: (len(t.encode()), count(t)) for i, t in enumerate(texts)}}


def test_url_verdicts_equal_trying_every_rule(spark):
    pick = random.Random(9)
    labels, paths = ["a", "b", "net", "org", "example", "EXAMPLE"], ["/", "/x", "/x/y", "/de/", "", "/é"]
    host = lambda: ".".join(pick.choice(labels) for _ in range(pick.randint(1, 4)))
    rules = {(host().lower(), pick.choice(["/", "/x", "/x/", "/de/"])): pick.choice(["allow", "block"]) for _ in range(25)}
    urls = [pick.choice(["http://", "https://", ""]) + host() + pick.choice(paths) + pick.choice(["", "?q=/x", "#/x"]) for _ in range(600)]
    urls += [None, "", "://", "http://" + "a." * 5000 + "net/x"]

    def judged(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
        name, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for (h, p), v in rules.items() if ("." + name).endswith("." + h) and path.startswith(p)]
        return (max(fits)[1], max(fits)[2]) if fits else (None, "allow")

    listed = spark.createDataFrame([(h, p, v) for (h, p), v in rules.items()], "host string, path string, verdict string")
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, verdict string")
    for row in url_filter.judge_urls(pages, listed).collect():
        assert (row["rule"], row["verdict"]) == judged(row["url"]), row["url"]


def test_mix_equals_sharing_out_by_hand(spark):
    pick = random.Random(3)
    sources = [None, "a", "b", "c", "d"]
    rows = [(i, pick.choice(sources), "word " * pick.choice([0, 1, 7, 90])) for i in range(300)] + [(300, "b", "word " * 5000), (301, "c", None)]
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_sources:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        open_sources = open_sources - full if full else set()
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
    taken = defaultdict(int)
    for r in mixture.mix_sources(documents).collect():
        source, size = rows[r["doc_id"]][1], len((rows[r["doc_id"]][2] or "").split())
        assert r["size"] == size and r["taken"] <= 2 * size and abs(r["target"] - target[source]) < 1e-6
        taken[source] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_a_mix_can_be_mixed_again_whatever_its_columns(spark):
    rows = [(i, "ab"[i % 2], "some words of text", i, i, i, i) for i in range(40)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, key int, size int, copy_no int, _key int")
    once = mixture.write_out_mix(documents, mixture.mix_sources(documents))
    again = mixture.write_out_mix(once, mixture.mix_sources(once))
    assert again.columns == once.columns and len(set(once.columns)) == 7
    assert once.filter("doc_id != key OR doc_id != size OR doc_id != _key").isEmpty()
    assert once.count() < again.count()


def test_archives_of_large_pages_stay_small(spark, monkeypatch):
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 40_000)
    path = scratch_path(spark, "small-archives")
    pages = spark.range(60).select("id", F.lit("http://a.org/").alias("url"), F.repeat(F.col("id").cast("string"), 3000).alias("html")).coalesce(1)
    warc.write_archives(pages, path, "id", "url", "html", F.lit("2024-01-01").cast("timestamp"))
    sizes = [r["length"] for r in spark.read.format("binaryFile").load(path).select("length").collect()]
    assert len(sizes) > 10 and max(sizes) <= 40_000
    assert warc.capture_histories(warc.read_runs(spark, path)).count() == 60


def test_queries_of_another_length_find_nothing(spark):
    vectors = spark.createDataFrame([(i, [float(i + 1), 1.0, 2.0]) for i in range(9)], "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(0, [1.0, 1.0, 2.0]), (1, [1.0]), (2, [1.0]), (3, [2.0])], "vec_id long, embedding array<double>")
    assert {r["query_id"] for r in nearest.nearest_neighbours(vectors, queries, 3).collect()} == {0}


def test_recall_on_the_given_embeddings(spark):
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "embeddings.parquet"))
    queries = table.filter("vec_id % 20 = 0")
    pairs = queries.select(F.col("vec_id").alias("q"), F.col("embedding").alias("a")).join(table, F.col("q") != F.col("vec_id"))
    product = F.aggregate(F.zip_with("a", "embedding", lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)
    best = pairs.groupBy("q").agg(F.slice(F.sort_array(F.collect_list(F.struct(product, -F.col("vec_id"))), False), 1, 20).alias("best"))
    wanted = {(r["q"], -v[1]) for r in best.collect() for v in r["best"]}
    found = {(r["query_id"], r["vec_id"]) for r in nearest.nearest_neighbours(table, queries, 20).collect()}
    assert len(found & wanted) >= 0.9 * len(wanted)


def test_repeats_equal_a_search_of_every_window(spark):
    pick = random.Random(3)
    words = lambda n: " ".join(pick.choice(["tea", "cup", "naïve", "jar", "of", "the", "blue"]) for _ in range(n))
    common, other = words(20), words(12)
    texts = [f"{words(pick.randint(0, 9))} {common} {words(pick.randint(0, 9))}" for _ in range(60)]  # one passage in many surroundings
    texts += [common] * 40 + [other + other, "a" * 300, "a" * 49, "", None, words(400)]
    length, places = 50, defaultdict(int)
    bodies = [(t or "").encode() for t in texts]
    for body in bodies:
        for i in range(len(body) - length + 1):
            places[body[i : i + length]] += 1

    def kept(body):
        gone = {j for i in range(len(body) - length + 1) if places[body[i : i + length]] > 1 for j in range(i, i + length)}
        return bytes(c for i, c in enumerate(body) if i not in gone)

    documents = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: bytes(r["kept"]) for r in repeats.remove_repeats(documents, length).collect()}
    assert found == dict(enumerate(map(kept, bodies)))
