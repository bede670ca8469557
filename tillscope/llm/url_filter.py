"""Block and allow lists for urls, tested with a cascade of Bloom filters.

The first filter encodes the listed keys. It also lets some other keys of the
corpus through; the second filter encodes exactly those, the third the listed
keys that the second lets through by mistake, and so on until no mistake is
left. As every key that the corpus can ask about took part, the cascade answers
for each of them exactly, and urls are judged by a projection, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillscope.llm.storage import store

BITS_PER_KEY = 12
HASHES = 4
#: Largest filter that is sent to every task; longer rule lists are joined instead.
MOST_FILTER_BYTES = 64 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(text, parts, 1), _UPPER, _LOWER), F.regexp_extract(text, parts, 2)


@dataclass(frozen=True)
class Level:
    """One Bloom filter: its number in the cascade, its bits and their number."""

    number: int
    size: int
    bits: bytes

    def positions(self, key: Column) -> list[Column]:
        return [bit_position(key, self.number, i, self.size) for i in range(HASHES)]

    def holds(self, key: Column) -> Column:
        """Whether the filter lets a key through."""
        passes = F.lit(True)
        for at in self.positions(key):
            byte = F.conv(F.hex(F.substring(F.lit(self.bits), F.shiftright(at, 3).cast("int") + 1, 1)), 16, 10).cast("int")
            passes = passes & (F.getbit(byte, at.bitwiseAND(7).cast("int")) == 1)
        return passes


def bit_position(key: Column, level: int, i: int, size: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size))


def encode(keys: DataFrame, number: int) -> Level:
    """Bloom filter over the column ``key``; its words are combined on the executors."""
    count = keys.count()
    size = -(-max(count, 1) * BITS_PER_KEY // 64) * 64
    bits = keys.select(F.explode(F.array(*[bit_position(F.col("key"), number, i, size) for i in range(HASHES)])).alias("at"))
    words = (
        bits.select(F.shiftright("at", 6).alias("word"), F.expr("shiftleft(1L, cast(at & 63 as int))").alias("bit"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    out = bytearray(size // 8)
    for row in words.toLocalIterator():
        out[row["word"] * 8 : row["word"] * 8 + 8] = row["bits"].to_bytes(8, "little", signed=True)
    return Level(number, size, bytes(out))


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Filters that tell exactly which keys of the universe are listed.

    Both tables have one column ``key``. Only keys that pass the first filter
    are gathered from the universe; what remains shrinks from level to level.
    """
    inside = store(listed.distinct(), "cascade-listed")
    levels = [encode(inside, 0)]
    passing = universe.filter(levels[0].holds(F.col("key"))).distinct()
    outside = store(passing.join(inside, "key", "left_anti"), "cascade-mistakes")
    encoded, other = inside, outside
    while not other.isEmpty():
        levels.append(encode(other, len(levels)))
        encoded, other = other, store(encoded.filter(levels[-1].holds(F.col("key"))), "cascade-mistakes")
    return levels


def is_listed(levels: list[Level], key: Column) -> Column:
    """Membership of a key of the universe: the first filter that stops it decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for level in reversed(levels):
        answer = F.when(level.holds(key), answer).otherwise(F.lit(level.number % 2 == 1))
    return answer


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the ``rule`` that fits and the ``verdict`` to every row.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule fits
    its host and all its subdomains where the url's path starts with the rule's;
    of several the longest wins. A url that no listed rule fits gets ``default``
    and a null rule. Null urls and urls without ``://`` have an empty host and
    path. Where rules repeat with both verdicts, allow wins. All rows stay;
    columns of these names in the input are replaced.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"), "verdict")
    shapes = [tuple(r) for r in rules.select("labels", "chars").distinct().collect()]
    host, path = host_and_path(F.col(url_col))
    parsed = urls.withColumns({"host": host, "path": path})

    def key(labels: int, chars: int) -> Column:
        """The only rule of this shape that can fit: so many last labels of the host and first characters of the path."""
        fits = (F.size(F.split("host", r"\.")) >= labels) & (F.length("path") >= chars)
        return F.when(fits, F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)))

    keys = F.array_compact(F.array(*[key(*shape) for shape in shapes])) if shapes else F.array().cast("array<string>")
    longest = lambda found: F.array_max(F.transform(found, lambda k: F.struct(F.length(k).alias("n"), k.alias("key"))))["key"]
    allowed = rules.filter("verdict = 'allow'").select("key")
    if rules.count() * BITS_PER_KEY // 8 > MOST_FILTER_BYTES:
        return _judge_by_join(parsed, rules, keys, default)
    listed = build_cascade(rules.select("key"), parsed.select(F.explode(keys).alias("key")))
    allowing = build_cascade(allowed, rules.select("key"))
    verdict = F.when(F.col("rule").isNull(), default).when(is_listed(allowing, F.col("rule")), "allow").otherwise("block")
    return parsed.withColumn("rule", longest(F.filter(keys, lambda k: is_listed(listed, k)))).withColumn("verdict", verdict)


def _judge_by_join(parsed: DataFrame, rules: DataFrame, keys: Column, default: str) -> DataFrame:
    """The same for rule lists whose filter is too large to send to every task."""
    best = rules.groupBy("key").agg(F.min("verdict").alias("verdict"))
    asked = parsed.select("host", "path", F.explode(keys).alias("key")).distinct()
    fitting = asked.join(best, "key").groupBy("host", "path")
    found = fitting.agg(F.max(F.struct(F.length("key").alias("n"), "key", "verdict")).alias("best"))
    joined = parsed.drop("rule", "verdict").join(found, ["host", "path"], "left")
    return joined.select(
        *[c for c in parsed.columns if c not in ("rule", "verdict")],
        F.col("best.key").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
