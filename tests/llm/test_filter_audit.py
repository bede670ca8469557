"""The audit of filter orders against applying every order to every document. All texts are made up here."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from tillscope.llm.filter_audit import audit_filters


def failures(documents):
    found = []
    for number, _, text in documents:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rank = lambda n: (n is None, n)
        found.append(
            ("A" if len(words) < 50 else "")
            + ("B" if 100 * len(set(words)) < 65 * len(words) else "")
            + ("C" if 100 * len(re.findall("[A-Z]", text)) > 5 * len(text) else "")
            + ("D" if re.search(r"[#$%&*|]", text) else "")
            + ("E" if any((t or "") == text and rank(n) < rank(number) for n, _, t in documents) else "")
        )
    return found


def expected(documents, good, toxic):
    fails = failures(documents)
    rows, shapley = {}, Counter()
    for part in {p or "" for _, p, _ in documents}:
        members = [(n, f) for (n, p, _), f in zip(documents, fails) if (p or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, letter in enumerate(order, 1):
                out = [m for m in left if letter in m[1]]
                left = [m for m in left if letter not in m[1]]
                failing = sum(letter in f for _, f in members)
                shapley[part, letter] += len(out)
                alone = sum(f == letter for _, f in members)
                lost = [sum(n in marked for n, _ in out) for marked in (good, toxic)]
                rows[part, order, step] = (len(left), len(out), failing - len(out), alone, *lost)
    return {(p, o, s): (*v, shapley[p, o[s - 1]]) for (p, o, s), v in rows.items()}


def test_equals_applying_every_order(spark):
    pick = random.Random(11)
    vocabulary = ["".join(pick.choice("abcdefgé") for _ in range(5)) for _ in range(300)]
    texts = [None, "", " \n\t", "word " * 60, "A" * 50_000]
    for _ in range(60):
        words = [pick.choice(vocabulary[: pick.choice([20, 300])]) for _ in range(pick.choice([10, 49, 50, 80]))]
        text = pick.choice([" ", "\n", " \v "]).join(words)
        texts.append((text.upper() if pick.random() < 0.2 else text) + pick.choice(["", "", " #", "|"]))
    documents = [(n, pick.choice([None, "a", "b"]), pick.choice(texts)) for n in range(150)]
    documents += [(None, "a", texts[3]), (None, "b", texts[3]), (None, "a", "only without an id"), (None, "a", "only without an id"), (5, "b", documents[5][2])]
    good, toxic = set(range(0, 150, 3)), set(range(0, 150, 7))
    labels = [(n, int(n in good), int(n in toxic) or None) for n in range(160)] + [(3, None, None), (None, 1, 1)]
    rows = audit_filters(
        spark.createDataFrame([(n, p, t, 1) for n, p, t in documents], "doc_id long, source string, text string, mask int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()
    assert len(rows) == 3 * 600
    assert {(r[0], r[1], r[2]): tuple(r)[3:] for r in rows} == expected(documents, good, toxic)


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, source string, text string")
    assert audit_filters(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()
