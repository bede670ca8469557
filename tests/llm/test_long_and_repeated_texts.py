"""Long texts, repeated rows and column names that clash. All texts, credentials included, are made up for these tests."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tillscope.llm import decontamination, secret_scan, toxicity


def test_passages_are_found_alike_in_one_slice_and_in_several(spark):
    pick = random.Random(2)
    words = [f"w{i}" for i in range(500)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    items = [(f"i{n}", prose(30)) for n in range(12)] + [(None, prose(30)), ("short", "three odd words"), ("none", None)]
    texts = [prose(40) + " " + (items[n % 14][1] or "") + " " + prose(20) for n in range(30)] + [None, "", "three odd words"]
    rows = [(n, t) for n, t in enumerate(texts)] + [(3, texts[3]), (3, texts[3]), (4, texts[5]), (None, texts[6])]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id string, text string")
    found = [
        sorted(map(repr, decontamination.find_test_passages(documents, tests, slice_bytes=size).collect())) for size in (1 << 20, 300)
    ]
    assert found[0] == found[1] and len(found[0]) == len(rows)


@pytest.fixture(scope="module")
def sentence_model():
    pick = random.Random(8)
    word = lambda: "".join(pick.choice("abcdefghij") for _ in range(5))
    harmless = [word() for _ in range(3000)]
    sentence = lambda: " ".join(pick.choice(harmless) for _ in range(8))
    texts = [". ".join([sentence() for _ in range(12)] + ["you zubrik"] * (n % 8 == 0)) for n in range(1500)]
    return toxicity.Scorer(toxicity.fit_sentence_model(texts, [int(n % 8 == 0) for n in range(1500)])), sentence


def test_length_makes_no_text_toxic(sentence_model):
    scorer, sentence = sentence_model
    long = ". ".join(sentence() for _ in range(100_000))
    assert scorer.score(long)[0] < 0.1
    score, offending = scorer.score(long + ". You zubrik.")
    assert score > 0.7 and len(offending) == 1


def known_spans(text):
    assign = [m for m in re.finditer(secret_scan.ASSIGN.replace(r"\x20", " "), text) if len(m[2]) >= 6]
    found = [(m.start(), 0, m.end()) for m in assign]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found)


def test_known_secrets_and_their_redaction_equal_a_plain_search(spark):
    pick = random.Random(6)
    chars = lambda alphabet, n: "".join(pick.choice(alphabet) for _ in range(n))
    parts = [
        lambda: "password = '" + chars("abcXYZ019", pick.randint(3, 12)) + "'",
        lambda: "API_KEY:" + chars("0123456789abcdef", 30),
        lambda: "AKIA" + chars("ABCDEFGH0123", pick.randint(12, 20)),
        lambda: chars("0123456789abcdef", pick.randint(20, 40)),
        lambda: "é😀 plain words",
        lambda: "token=secret:",
    ]
    texts = [pick.choice(["", " ", "\n"]).join(pick.choice(parts)() for _ in range(pick.randint(0, 25))) for _ in range(80)]
    rows = spark.createDataFrame([(t, "kept") for t in texts], "text string, secret_spans string")
    for row in secret_scan.find_secrets(rows).collect():
        assert [tuple(s) for s in row["secret_spans"] if s["kind_no"] < 3] == known_spans(row["text"])

    both = secret_scan.find_secrets(rows.select("text", F.col("text").alias("_spans")), spans_col="all")
    both = secret_scan.redact_secrets(both)
    for row in both.collect():
        text, reached, out = row["_spans"], 0, []
        for start, _, end in row["all"]:
            if start > reached or not out:
                out += [text[reached:start], "[SECRET]"]
            reached = max(reached, end)
        assert row["text"] == "".join(out) + text[reached:]


def test_a_text_full_of_secrets_takes_time_in_proportion(spark):
    pick = random.Random(7)
    text = " ".join("".join(pick.choice("0123456789abcdef") for _ in range(32)) for _ in range(30_000))
    start = time.perf_counter()
    found = secret_scan.redact_secrets(spark.createDataFrame([(text,)], "text string")).first()["text"]
    assert found == " ".join(["[SECRET]"] * 30_000)
    assert time.perf_counter() - start < 60
