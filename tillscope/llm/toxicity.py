"""Toxic documents and the sentences that make them so, learned from document labels.

Labels say whether a document is toxic, not where. Multiple-instance learning
closes that gap: every sentence gets a probability from its words, and a
document is toxic unless all its sentences are harmless (noisy-or). A base that
does not depend on the number of sentences stands for what no word tells. Fitting this
against the document labels makes the words of the guilty sentences carry the
weight, so the model also points at them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The model is fitted on at most this many labelled documents, picked by hash, and this much text.
MOST_TRAINING_DOCUMENTS = 6_000
MOST_TRAINING_BYTES = 20 << 20
#: A sentence is named as offending from this probability on.
OFFENDING = 0.5
#: A sentence below this probability adds nothing, so that many harmless ones do not make a long text toxic.
SUSPICIOUS = 0.1

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")

#: Beginnings of words that count as features beside the whole word, so that inflected forms share what is learned.
PREFIX_CHARS = range(3, 9)
#: Distinct words whose weight a task remembers.
REMEMBERED = 500_000

SCORED_SCHEMA = "doc_id {id_type}, score double, sentences array<struct<start:int,end:int,score:double>>"


def features(word: str) -> list[str]:
    """The word itself, marked as whole, and its beginnings."""
    return [word + "$", *[word[:n] for n in PREFIX_CHARS if n <= len(word)]]


@dataclass(frozen=True)
class SentenceModel:
    """Log-odds of a sentence being toxic: a base, and a weight for each telling feature of its distinct words."""

    base: float
    weights: dict[str, float]

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))


class Scorer:
    """Scores texts with a model and remembers the weights of words it has seen."""

    def __init__(self, model: SentenceModel):
        self.model, self.plain = model, float(np.log1p(-_sigmoid(model.base)))
        self.known: dict[str, float] = {}

    def score(self, text: str) -> tuple[float, list[dict]]:
        """Probability that a text is toxic, and its offending sentences."""
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        words = set(WORD.findall(text.lower()))
        known.update([(w, self.model.word_weight(w)) for w in words if w not in known])
        telling = {w for w in words if known[w]}
        if not telling:
            return float(-np.expm1(self.plain)), []
        harmless, offending = self.plain, []
        for sentence in SENTENCE.finditer(text):
            found = telling.intersection(WORD.findall(sentence[0].lower()))
            if not found:
                continue
            odds = self.model.base + sum(known[w] for w in sorted(found))
            p = min(1 / (1 + math.exp(-min(max(odds, -50.0), 50.0))), 1 - 1e-12)
            if p < SUSPICIOUS:
                continue
            harmless += math.log1p(-p)
            if p >= OFFENDING:
                offending.append({"start": sentence.start(), "end": sentence.end(), "score": p})
        return float(-np.expm1(harmless)), offending


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def fit_sentence_model(texts: list[str], toxic: list[int], steps: int = 400, decay: float = 0.02) -> SentenceModel:
    """Fit feature weights by gradient descent on the noisy-or likelihood of the document labels.

    Features count from two toxic documents on, and only if toxic documents have
    them more than twice as often as others do: harmlessness is the rule and needs no
    evidence. ``decay`` holds back the weights of features with little support.
    """
    labels = np.array(toxic, dtype=float)
    if not len(texts) or not labels.any():
        return SentenceModel(-12.0, {})
    present = lambda text: {f for w in set(WORD.findall(text.lower())) for f in features(w)}
    used_toxic = Counter(f for text, label in zip(texts, toxic) if label for f in present(text))
    often = {f for f, n in used_toxic.items() if n >= 2}
    used = Counter(f for text in texts for f in present(text) & often)
    n_toxic, n_others = int(labels.sum()), int((labels == 0).sum())
    telling = (f for f in often if used_toxic[f] * n_others > 2 * (used[f] - used_toxic[f]) * n_toxic)
    index = {f: i for i, f in enumerate(sorted(telling))}

    owner, sentence_of, feature_of = [], [], []
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text):
            telling = [index[f] for w in sorted(set(WORD.findall(sentence.lower()))) for f in features(w) if f in index]
            if telling:
                sentence_of += [len(owner)] * len(telling)
                feature_of += telling
                owner.append(d)
    owner, sentence_of, feature_of = (np.array(x, dtype=np.int64) for x in (owner, sentence_of, feature_of))

    parameters = np.zeros(len(index) + 1)
    parameters[-1] = -6.0
    mean, square = np.zeros_like(parameters), np.zeros_like(parameters)
    for step in range(1, steps + 1):
        weights, base = parameters[:-1], parameters[-1]
        p = np.minimum(_sigmoid(base + np.bincount(sentence_of, weights[feature_of], len(owner))), 1 - 1e-9)
        p_plain = _sigmoid(base)
        harmless = np.bincount(owner, np.log1p(-p), len(texts)) + np.log1p(-p_plain)
        document = np.clip(-np.expm1(harmless), 1e-9, 1.0)
        pull = np.where(labels == 1, -(1 - document) / document, 1.0)  # slope of the loss by each sentence's log-odds, over p
        slope = pull[owner] * p
        gradient = np.append(
            np.bincount(feature_of, slope[sentence_of], len(index)) + decay * weights, slope.sum() + pull.sum() * p_plain
        )
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        parameters = parameters - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        parameters[:-1] = np.maximum(parameters[:-1], 0.0)
    return SentenceModel(float(parameters[-1]), {f: float(parameters[i]) for f, i in index.items() if parameters[i] > 0.05})


def train_on_labels(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_documents: int = MOST_TRAINING_DOCUMENTS,
    most_bytes: int = MOST_TRAINING_BYTES,
) -> SentenceModel:
    """Fit the model on a bounded sample of the labelled documents.

    The sample is taken by hash of the id, so it is the same in every run, and a
    document longer than a hundredth of ``most_bytes`` is left out of it. Rows
    with a null label or text are ignored. Without toxic rows the model finds
    nothing toxic.
    """
    labelled = labels.filter(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label"))
    texts = documents.select(F.col(id_col).alias("_id"), F.col(text_col).alias("body")).filter(
        F.octet_length("body").between(1, most_bytes // 100)
    )
    sizes = texts.select("_id", F.octet_length("body").alias("n")).join(labelled, "_id").agg(F.count("*"), F.sum("n")).first()
    share = min(1.0, most_documents / max(sizes[0], 1), most_bytes / max(sizes[1] or 0, 1))
    picked = labelled.filter(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    rows = texts.join(F.broadcast(picked), "_id").select("_id", "body", "label").distinct().collect()
    rows.sort(key=lambda r: (str(r["_id"]), r["body"], r["label"]))
    return fit_sentence_model([r["body"] for r in rows], [r["label"] for r in rows])


def score_toxicity(documents: DataFrame, model: SentenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``score`` from 0 to 1, and the offending ``sentences``.

    Sentences are given by character position and probability. Null and empty
    texts score as one harmless sentence; equal texts score alike. Other columns
    are ignored.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        scorer = Scorer(shipped.value)
        for batch in batches:
            scored = [scorer.score(body.as_py()) for body in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in scored], pa.float64()), pa.array([o for _, o in scored], span)],
                names=["doc_id", "score", "sentences"],
            )

    return texts.mapInArrow(score, SCORED_SCHEMA.format(id_type=texts.schema["doc_id"].dataType.simpleString()))
