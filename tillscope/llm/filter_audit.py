"""What each filter removes in every order of applying them.

A document's outcome in any order depends only on which filters it fails, so the
documents are first counted by that mask. A recursive query then builds all
orders letter by letter: each level extends every prefix by the filters it has
not used, carries the filters applied so far, and states for each mask what the
new step does to it. Its size depends on the number of filters alone. Joined
with the counts, the levels give the figures of every step of every order.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import store

_SPACE = r"[\x20\x09-\x0D]+"

#: Every prefix of every order, and what its last step does to documents of each mask.
STEPS_SQL = """
WITH RECURSIVE steps (prefix, applied, bit, mask) AS (
    SELECT '' AS prefix, 0 AS applied, 0 AS bit, mask FROM {masks}
    UNION ALL
    SELECT concat(prefix, next.letter), applied | next.bit, next.bit, mask
    FROM (
        SELECT prefix, applied, mask, explode(filter({letters}, f -> (applied & f.bit) = 0)) AS next
        FROM steps
    )
)
SELECT prefix, mask,
       (mask & applied) = 0 AS kept,
       (mask & bit) != 0 AND (mask & applied) = (mask & bit) AS removed,
       (mask & bit) != 0 AND (mask & applied) != (mask & bit) AS redundant,
       mask = bit AS unique_fails
FROM steps
WHERE prefix != ''
"""


def text_rules(text: Column) -> dict[str, Column]:
    """When a text fails: few words, repeated words, capitals, symbols. Words are stretches without white space."""
    words = lambda then: F.transform(F.array(F.filter(F.split(text, _SPACE), lambda w: w != "")), then)[0]
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return {
        "A": words(lambda w: F.size(w) < 50),
        "B": words(lambda w: 100 * F.size(F.array_distinct(w)) < 65 * F.size(w)),
        "C": 100 * capitals.cast("long") > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def _cells(docs: DataFrame, labels: DataFrame, rules: Mapping[str, Column], duplicate_bit: int) -> DataFrame:
    """``part, mask, documents, good, toxic``: documents by the filters they fail.

    Equal texts fail the same rules, so the duplicates among them follow from
    the counts: all documents less those with the smallest id of their text.
    """
    mask = reduce(Column.bitwiseOR, [F.when(rule, 1 << i).otherwise(0) for i, rule in enumerate(rules.values())])
    facts = docs.select("id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy("id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    is_one = lambda name: F.coalesce((F.col(name) == 1).cast("long"), F.lit(0))
    facts = facts.join(marks, "id", "left").select("id", "part", "mask", "digest", is_one("quality").alias("good"), is_one("toxic").alias("toxic"))
    facts = store(facts, "filter-outcomes")
    first = facts.groupBy("digest").agg(F.min("id").alias("first_id"))
    is_first = (facts["digest"] == first["digest"]) & facts["id"].eqNullSafe(first["first_id"])
    firsts = facts.join(first, is_first, "left_semi")

    def counted(rows: DataFrame, sign: int, mask: Column) -> DataFrame:
        return rows.groupBy("part", mask.alias("mask")).agg(
            (sign * F.count("*")).alias("documents"), (sign * F.sum("good")).alias("good"), (sign * F.sum("toxic")).alias("toxic")
        )

    own, repeated = F.col("mask"), F.col("mask").bitwiseOR(F.lit(duplicate_bit))
    parts = [counted(facts, 1, repeated), counted(firsts, -1, repeated), counted(firsts, 1, own)]
    return reduce(DataFrame.unionByName, parts).groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("documents", "good", "toxic")])


def audit_filters(docs: DataFrame, labels: DataFrame, part_col: str = "source", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Figures of each step of each order of the filters A to E, for every part of the documents.

    The filters are those of ``text_rules`` and E, which removes a text that a
    document with a smaller id has as well, wherever that one is and whether or
    not it was removed. Returns ``part``, ``filter_order``, ``step`` and how many
    documents of the part the step has ``kept`` or ``removed``; how many fail its
    filter but were removed before (``redundant``) or fail no other
    (``unique_fails``); how many of those removed the labels call good or toxic;
    and ``shapley``, what the filter removes in all orders together.

    A null text is an empty one and a null part an empty string. A document
    without an id comes after all others; rows that repeat an id do not make each
    other duplicates. Where labels repeat a document, one mark is enough;
    documents without labels count as neither good nor toxic. Tables without
    documents give no rows. Other columns are not read.
    """
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), blank(part_col).alias("part"), blank(text_col).alias("text"))
    labels = labels.select(F.col(id_col).alias("id"), "quality", "toxic")
    rules = text_rules(F.col("text"))
    letters = [*rules, "E"]
    cells = store(_cells(docs, labels, rules, 1 << len(rules)).filter("documents > 0"), "filter-cells")

    listed = "array({})".format(", ".join(f"named_struct('letter', '{letter}', 'bit', {1 << i})" for i, letter in enumerate(letters)))
    steps = docs.sparkSession.sql(STEPS_SQL.replace("{letters}", listed), masks=cells.select("mask").distinct())
    total = lambda flag, amount: F.coalesce(F.sum(F.when(F.col(flag), F.col(amount))), F.lit(0)).alias
    figures = steps.join(cells, "mask").groupBy("part", "prefix").agg(
        total("kept", "documents")("kept"),
        total("removed", "documents")("removed"),
        total("redundant", "documents")("redundant"),
        total("unique_fails", "documents")("unique_fails"),
        total("removed", "good")("good_lost"),
        total("removed", "toxic")("toxic_lost"),
    )
    figures = store(figures, "filter-steps")

    orders = figures.filter(F.length("prefix") == len(letters)).select("part", F.col("prefix").alias("filter_order"))
    step = F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")
    orders = orders.select("part", "filter_order", step).withColumn("prefix", F.expr("substring(filter_order, 1, step)"))
    audit = orders.join(figures, ["part", "prefix"]).withColumn("filter", F.expr("substring(filter_order, step, 1)"))
    shapley = audit.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return audit.join(shapley, ["part", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
