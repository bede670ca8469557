"""Shared lines against a count of every line, on small documents made up here."""

from __future__ import annotations

import random
from collections import defaultdict

from tillscope.llm import shared_lines

SPACE = " \t\n\v\f\r"


def expected(rows, min_documents=3):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))
    holders = defaultdict(set)
    for number, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if number is None else number)
    out = []
    for number, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= 20 and len(holders[k]) >= min_documents and max(holders[k]) != (-1 if number is None else number)
        stay = [line for line in lines if not gone(key(line))]
        out.append((number, len(lines), len(lines) - len(stay), "\n".join(stay)))
    return sorted(out, key=repr)


def found(spark, rows):
    docs = spark.createDataFrame([(n, t, "x", 0) for n, t in rows], "doc_id long, text string, slice string, digest int")
    return sorted((tuple(r) for r in shared_lines.drop_shared_lines(docs).collect()), key=repr)


def test_equals_a_count_of_every_line(spark):
    pick = random.Random(3)
    common = [f"Licence line number {i} of éveryone" for i in range(12)] + ["short", "x" * 19, "é" * 20]
    rows = [(None, common[0]), (None, common[0] + "\n" + common[1]), (50, None), (51, ""), (52, "\n\n"), (53, "own line that is long " * 20_000 + "\n" + common[2])]
    for number in range(45):
        lines = [pick.choice(common) if pick.random() < 0.6 else f"only document {number} has line {i}" for i in range(pick.randint(1, 15))]
        lines = [pick.choice(["", " ", "\t\v"]) + (line.upper() if pick.random() < 0.3 and line.isascii() else line) + pick.choice(["", "\r"]) for line in lines]
        rows.append((number, "\n".join(lines)))
    rows += [(7, rows[13][1]), (8, "another text\nunder an id that repeats\n" + common[3])]
    assert found(spark, rows) == expected(rows)


def test_a_line_of_every_document_stays_in_the_last(spark):
    rows = [(i, f"the same line in every document\nand one that only {i} has") for i in range(500)]
    assert found(spark, rows) == expected(rows)


def test_no_rows(spark):
    assert found(spark, []) == []


def test_slices_let_every_repeated_hash_through(spark, monkeypatch):
    monkeypatch.setattr(shared_lines, "SLICE_LINES", 64)
    monkeypatch.setattr(shared_lines, "CHUNK", 100)
    docs = spark.createDataFrame([(i, "\n".join(f"line number {(i * 7 + j) % 900} of this test" for j in range(10))) for i in range(150)], "id long, text string")
    holders = defaultdict(set)
    for row in docs.collect():
        for digest in shared_lines.line_digests(row["text"].split("\n"), 20):
            holders[digest].add(row["id"])
    suspects = {(r["id"], bytes(r["digest"])) for r in shared_lines.suspected_repeats(docs, 20).collect()}
    assert suspects >= {(i, digest) for digest, ids in holders.items() if len(ids) > 1 for i in ids}
    alone = sum(len(ids) == 1 for ids in holders.values())
    assert sum(len(holders[digest]) == 1 for _, digest in suspects) < 0.2 * alone
