"""WARC archives of web captures, and their capture histories.

Archives are written with Spark's text writer: a record is text, and the blank
lines that end it are the line separator. Each archive, read back, gives one run
of captures sorted by url key and time. The runs are cut at common boundaries
and merged with a loser tree, so every task orders one range of keys and the
ranges follow one another.
"""

from __future__ import annotations

import bisect
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscope.llm.storage import store

#: Payloads from this size on are stored once; further captures of them refer to the first.
REVISIT_BYTES = 1000
#: An archive holds at most so many records, and fewer where payloads are large: it is read back whole.
RECORDS_PER_ARCHIVE, ARCHIVE_BYTES = 4000, 256 << 20
#: Room for the headers of a record.
HEADER_BYTES = 4096
#: Keys sampled for each range of the merged index.
SAMPLED_PER_RANGE = 60

_ID = "urn:capture:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")

CAPTURE = pa.schema(
    [
        ("url_key", pa.string()),
        ("captured_at", pa.string()),
        ("capture_id", pa.string()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)
CAPTURE_SCHEMA = (
    "url_key string, captured_at string, capture_id string, url string, record_type string, refers_to string, "
    "payload_bytes long, payload_digest string"
)


def revisits(digests: DataFrame) -> DataFrame:
    """For each payload captured more than once, the capture that keeps it: the one with the largest id."""
    return (
        digests.filter(F.col("n_bytes") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("id").alias("kept_by"), F.count("*").alias("captures"))
        .filter("captures > 1")
        .drop("captures")
    )


def write_archives(
    captures: DataFrame, path: str, id_col: str, url_col: str, payload_col: str, captured_at: Column
) -> None:
    """Write one WARC record per row to archives under ``path``.

    The payload is the text in UTF-8, empty for null. Of captures with the same
    payload of at least ``REVISIT_BYTES``, one is stored whole and the others
    are revisit records that refer to it. Line breaks in a url are written as
    %0D and %0A; a null url is left out of its record. Ids must be unique.
    """
    rows = captures.select(
        F.col(id_col).alias("id"),
        F.replace(F.replace(F.col(url_col), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).alias("payload"),
        F.date_format(captured_at, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("captured_at"),
    ).withColumns({"n_bytes": F.octet_length("payload"), "digest": F.sha1(F.col("payload").cast("binary"))})
    payloads = store(rows.select("id", "n_bytes", "digest"), "warc-payloads")
    kept = store(revisits(payloads), "warc-revisits")
    largest = (payloads.agg(F.max("n_bytes")).first()[0] or 0) + HEADER_BYTES
    joined = rows.join(kept, "digest", "left")
    revisit = F.col("kept_by") != F.col("id")
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), line("Content-Length", F.col("n_bytes")), F.lit("\r\n")
    )
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.lit(f"<{_ID}"), F.col("id"), F.lit(">")),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        F.coalesce(line("WARC-Date", F.col("captured_at")), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha1:"), F.col("digest")),
        F.when(
            revisit,
            F.concat(line("WARC-Profile", F.lit(_REVISIT_PROFILE)), line("WARC-Refers-To", F.lit(f"<{_ID}"), F.col("kept_by"), F.lit(">"))),
        ).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(http) + F.octet_length(body)),
        F.lit("\r\n"),
        http,
        body,
    )
    writer = joined.select(record.alias("value")).write.option("lineSep", "\r\n\r\n")
    writer.option("maxRecordsPerFile", max(1, min(RECORDS_PER_ARCHIVE, ARCHIVE_BYTES // largest))).text(path)


def url_key(url: str | None) -> str:
    """Sorting key of a url: host labels from the last to the first, then path and query, without scheme and ``www``."""
    parts = re.match(r"[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)([^#]*)", url or "")
    if not parts:
        return url or ""
    labels = parts[1].lower().split(".")
    return ",".join(reversed(labels[1:] if labels[0] == "www" and len(labels) > 1 else labels)) + ")" + (parts[2] or "/")


def parse_archive(content: bytes) -> Iterator[dict]:
    """Captures of one archive, in file order. Digest and size are those of the full payload."""
    at = 0
    while at < len(content):
        start = content.index(b"\r\n\r\n", at) + 4
        fields = {k.decode(): v.decode() for k, v in _HEADER.findall(content, at, start)}
        end = start + int(fields["Content-Length"])
        payload = content.index(b"\r\n\r\n", start) + 4
        whole = fields["WARC-Type"] == "response"
        http = dict(_HEADER.findall(content, start, payload))
        yield {
            "url_key": url_key(fields.get("WARC-Target-URI")),
            "captured_at": fields.get("WARC-Date", ""),
            "capture_id": fields["WARC-Record-ID"][1 + len(_ID) : -1],
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": None if whole else fields["WARC-Refers-To"][1 + len(_ID) : -1],
            "payload_bytes": end - payload if whole else int(http[b"Content-Length"]),
            "payload_digest": hashlib.sha1(content[payload:end]).hexdigest() if whole else fields["WARC-Payload-Digest"][5:],
        }
        at = end + 4


def _order(row: dict) -> tuple[str, str, str]:
    return row["url_key"], row["captured_at"], row["capture_id"]


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Captures of all archives under ``path``; those of one archive form a run sorted by url key and time."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                run = sorted(parse_archive(content.as_py()), key=_order)
                table = pa.RecordBatch.from_pylist(run, schema=CAPTURE)
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * len(run), pa.string()), *table.columns], names=["run", *CAPTURE.names])

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, f"run string, {CAPTURE_SCHEMA}")


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree: run and position of each entry in common order.

    Inner nodes keep the loser of their match, so when the winner's run moves on,
    only the matches on its way to the top are played again.
    """
    n, done = len(runs), (1,)
    at = [0] * n
    heads = [(0, run[0]) if run else done for run in runs]
    losers: list[int | None] = [None] * max(n, 1)

    def play(winner: int) -> None:
        node = (winner + n) // 2
        while node:
            if losers[node] is None:
                losers[node] = winner
                return
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        losers[0] = winner

    for run in range(n):
        play(run)
    while n and heads[losers[0]] != done:
        run = losers[0]
        yield run, at[run]
        at[run] += 1
        heads[run] = (0, runs[run][at[run]]) if at[run] < len(runs[run]) else done
        play(run)


def capture_histories(runs: DataFrame) -> DataFrame:
    """All captures in one order by url key, time and id.

    Adds ``range_no`` and ``position``: ranges follow one another, and positions
    order the captures of a range. Boundaries come from a bounded sample of the
    keys; as they include time and id, a url with many captures spans ranges.
    """
    spark = runs.sparkSession
    runs = store(runs, "capture-runs")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["url_key", "captured_at", "capture_id"]
    sample = sorted(tuple(r) for r in runs.select(*keys).orderBy(F.xxhash64(*keys)).limit(ranges * SAMPLED_PER_RANGE).collect())
    bounds = [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack each run's captures of a range into one row."""
        for batch in batches:
            order = list(zip(*[batch.column(name).to_pylist() for name in ["run", *keys]]))
            start = 0
            packed = []
            while start < len(order):
                number = bisect.bisect_right(bounds, order[start][1:])
                end = start + 1
                limit = bounds[number] if number < len(bounds) else None
                while end < len(order) and order[end][0] == order[start][0] and (limit is None or order[end][1:] < limit):
                    end += 1
                sink = pa.BufferOutputStream()
                part = batch.slice(start, end - start).select(CAPTURE.names)
                with pa.ipc.new_stream(sink, part.schema) as stream:
                    stream.write_batch(part)
                packed.append((number, sink.getvalue().to_pybytes()))
                start = end
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in packed], pa.int32()), pa.array([b for _, b in packed], pa.binary())], names=["range_no", "segment"])

    def merge(table: pa.Table) -> pa.Table:
        parts = [pa.ipc.open_stream(segment.as_py()).read_all() for segment in table["segment"]]
        offsets = [0]
        for part in parts:
            offsets.append(offsets[-1] + part.num_rows)
        order = [offsets[run] + at for run, at in merge_runs([list(zip(*[p[k].to_pylist() for k in keys])) for p in parts])]
        merged = pa.concat_tables(parts).take(order)
        number = table["range_no"][0].as_py()
        return merged.add_column(0, "range_no", pa.array([number] * len(order), pa.int32())).add_column(1, "position", pa.array(range(len(order)), pa.int32()))

    segments = runs.mapInArrow(cut, "range_no int, segment binary")
    return segments.groupBy("range_no").applyInArrow(merge, f"range_no int, position int, {CAPTURE_SCHEMA}")
