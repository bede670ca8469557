"""Token counts of documents without encoding whole texts.

A byte-level BPE tokenizer cuts a text into pre-tokens and encodes each on its
own. So a text's token count is the sum, over its distinct pre-tokens, of
frequency times pieces. Each task gathers the distinct pre-tokens of a block of
documents, counts the pieces of every new one once, joins the counts to the
per-document frequencies and sums them. No token ids are kept, and no text or
frequency leaves its task.

Pre-tokens are taken together from one space that a word follows to the next,
because a pre-token always begins at such a space.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct stretches that a task remembers between blocks; more only cost time.
REMEMBERED = 400_000
#: Texts are read together up to this many characters, however many rows a batch has.
BLOCK_CHARS = 8_000_000

_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_OTHER_SPACE = re.compile(r" (?:\s|\Z)")


def cuts_at_spaces(definition: dict) -> bool:
    """Whether a tokenizer definition encodes the stretches between spaces independently."""
    steps = definition.get("pre_tokenizer") or {}
    return (
        steps.get("type") == "ByteLevel"
        and not steps.get("add_prefix_space")
        and steps.get("use_regex", True)
        and not definition.get("normalizer")
        and not definition.get("post_processor")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in definition.get("added_tokens", []))
    )


def stretches(text: str) -> list[str]:
    """Cut a text into parts that a byte-level tokenizer encodes independently; together they give the text."""
    if not _OTHER_SPACE.search(text):
        first, *rest = text.split(" ")
        return [first, *[" " + part for part in rest]]
    starts = [0, *[m.start() for m in _SPACE_BEFORE_WORD.finditer(text) if m.start()], len(text)]
    return [text[a:b] for a, b in zip(starts, starts[1:])]


class PieceCounter:
    """Counts the pieces of every distinct stretch once."""

    def __init__(self, model: bytes, suffix: str):
        if suffix == ".model":
            import sentencepiece

            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            self.count = lambda parts: [len(ids) for ids in processor.encode(parts, num_threads=1)]
            self.cut = lambda text: [text]
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(model.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.count = lambda parts: [len(e) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]
            self.cut = stretches if cuts_at_spaces(json.loads(model)) else lambda text: [text]
        self.known: dict[str, int] = {}

    def totals(self, texts: list[str]) -> list[int]:
        """Tokens of each text of a block."""
        frequencies = [Counter(self.cut(text)) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [part for part in set().union(*frequencies) if part not in self.known]
        for start in range(0, len(new), 10_000):
            part = new[start : start + 10_000]
            self.known.update(zip(part, self.count(part)))
        known = self.known
        return [sum([n * known[part] for part, n in frequency.items()]) for frequency in frequencies]


def count_tokens(documents: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``doc_id``, ``n_bytes``, ``n_tokens``.

    ``tokenizer_path`` is a ``.json`` definition for the tokenizers library or a
    ``.model`` for sentencepiece, read where the job is started. No begin, end or
    other special token is added; nothing is truncated or padded. Null texts
    count as empty; repeated rows are counted each. Other columns are ignored.
    """
    path = Path(tokenizer_path)
    model = documents.sparkSession.sparkContext.broadcast(path.read_bytes())
    suffix = path.suffix
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")).select(
        "doc_id", F.octet_length("body").cast("long").alias("n_bytes"), "body"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(model.value, suffix)
        for batch in batches:
            totals: list[int] = []
            block: list[str] = []
            size = 0
            for value in batch.column(2):
                block.append(value.as_py())
                size += len(block[-1])
                if size >= BLOCK_CHARS:
                    totals += counter.totals(block)
                    block, size = [], 0
            totals += counter.totals(block)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
