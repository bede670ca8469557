"""Find credentials in texts, with DataFrame functions only.

Known forms (assignments to password-like names, access key ids, long hex
strings) are found by pattern. Other secrets look random: a window slides over
every long unbroken string, and the Shannon entropy of its characters is kept up
to date from counts, one character entering and one leaving at each step. A
string counts as a secret when a window of it reaches the limit for its
character class, unless the allow-list knows it to be harmless. Known forms and
placeholder words are blanked in the whole text first, and what remains is judged.

Every step takes time in proportion to the text or little more, also where a text
is full of matches: places come from running sums, not from arrays that grow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE_CHARS = 6
#: Runs of these characters are always taken whole, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Unbroken strings that may hold a random secret. They have at least one digit and one letter.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least bits per character in some window, by the characters that the string uses.
HEX_BITS = 3.0
WIDE_BITS = 3.6
#: Harmless long strings: UUIDs, dates and times, paths of plain words.
ALLOWED = (
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$"
    r"|^[0-9_/-]+$"
    r"|^/?([A-Za-z]+[0-9]{0,4}[/_=-]+)+[A-Za-z]*[0-9]{0,4}/?$"
)
#: Harmless parts of long strings, in either case: placeholders and sequences.
HARMLESS_PARTS = ("example", "placeholder", "redacted", "xxxx", "0123456789", "abcdefghij")

_PLACED = "array<struct<start:int,found:string>>"
_ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of numbers: each pass joins values twice as far apart."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + F.lit(1.0))).cast("int"))

    def one_pass(totals: Column, k: Column) -> Column:
        apart = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(totals, lambda v, i: F.coalesce(join(v, F.get(totals, i - apart)), v))

    return F.aggregate(passes, values, one_pass)


def matches_with_start(text: Column, pattern: str) -> Column:
    """All matches of a pattern, left to right: array of (start, found) in characters.

    ``split`` gives the pieces between the matches; their lengths place each match.
    """

    def placed(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        ends = _running(F.zip_with(found, gaps, lambda m, gap: F.length(m) + F.length(gap)), lambda a, b: a + b)
        return F.zip_with(ends, found, lambda end, m: F.struct((end - F.length(m)).alias("start"), m.alias("found")))

    return _bound(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(F.array().cast(_PLACED)),
    )


def _blanked(text: Column, pattern: str, chosen: Callable[[Column], Column] = lambda found: F.lit(True)) -> Column:
    """The text with spaces in place of the chosen matches of a pattern; all places stay as they were."""

    def joined(found: Column) -> Column:
        blank = lambda m: F.when(chosen(m), F.repeat(F.lit(" "), F.length(m))).otherwise(m)
        pieces = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.concat(gap, F.coalesce(blank(m), F.lit(""))))
        return F.array_join(pieces, "")

    return _bound(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, joined(found)).otherwise(text)
    )


def max_window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any full window of the string.

    The state holds the count of each character and the sum of c log c over the
    counts. At each step one character enters and one leaves, which changes two
    counts and the sum.
    """

    def place(i: Column) -> Column:
        return F.instr(F.lit(_ALPHABET), F.substr(string, i, F.lit(1)))

    def weight(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(0.0)

    def change(state: Column, at: Column, by: int) -> Column:
        before = F.coalesce(F.get(state["counts"], at - 1), F.lit(0))
        return F.struct(
            F.transform(state["counts"], lambda c, k: F.when(k == at - 1, c + by).otherwise(c)).alias("counts"),
            (state["total"] + F.when(at > 0, weight(before + by) - weight(before)).otherwise(0.0)).alias("total"),
            state["best"].alias("best"),
        )

    def measure(state: Column, i: Column) -> Column:
        bits = F.log2(F.lit(float(window))) - state["total"] / window
        return F.struct(
            state["counts"].alias("counts"),
            state["total"].alias("total"),
            F.when(i >= window, F.greatest(state["best"], bits)).otherwise(state["best"]).alias("best"),
        )

    def step(state: Column, move: Column) -> Column:
        entered = change(state, move["enters"], 1)
        return measure(change(entered, move["leaves"], -1), move["i"])

    moves = F.transform(
        F.sequence(F.lit(1), F.length(string)),
        lambda i: F.struct(
            i.alias("i"), place(i).alias("enters"), F.when(i > window, place(i - window)).otherwise(0).alias("leaves")
        ),
    )
    start = F.struct(
        F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best")
    )
    return F.aggregate(moves, start, step, lambda s: s["best"])


def _spans(found: Column, kind: str) -> Column:
    """Sortable spans of one kind from placed matches."""
    return F.transform(
        found,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(KINDS.index(kind)).alias("kind_no"),
            (m["start"] + F.length(m["found"])).alias("end"),
        ),
    )


def looks_random(string: Column) -> Column:
    """Whether some window of a string is too random for its character class, and no allow-list entry fits."""
    limit = F.when(string.rlike("^[0-9a-fA-F]+$"), HEX_BITS).otherwise(WIDE_BITS)
    return string.rlike("[0-9]") & string.rlike("[A-Za-z]") & ~string.rlike(ALLOWED) & (max_window_entropy(string) >= limit)


def _is_assignment(found: Column) -> Column:
    return F.length(F.regexp_extract(found, ASSIGN, 2)) >= ASSIGN_VALUE_CHARS


def _unknown_strings(text: Column) -> Column:
    """Placed strings that may hold a random secret, outside known forms and harmless parts."""
    steps = [
        lambda t: _blanked(t, CANDIDATE, lambda m: m.rlike(ALLOWED)),
        lambda t: _blanked(t, ASSIGN, _is_assignment),
        lambda t: _blanked(t, ACCESS),
        lambda t: _blanked(t, HEX),
        lambda t: _blanked(t, "(?i)" + "|".join(HARMLESS_PARTS)),
    ]
    rest = F.array(text)
    for step in steps:
        rest = F.transform(rest, step)
    bare = lambda string: F.regexp_replace(string, "^[/_=-]+|[/_=-]+$", "")
    return F.filter(F.flatten(F.transform(rest, lambda t: matches_with_start(t, CANDIDATE))), lambda m: ~bare(m["found"]).rlike(ALLOWED))


def find_secrets(documents: DataFrame, text_col: str = "text", spans_col: str = "secret_spans") -> DataFrame:
    """Add the secrets of each text: array of (start, kind_no, end), sorted; ``KINDS[kind_no]`` names the kind.

    Positions count characters, the end is exclusive. Matches of one kind do not
    overlap. Random-looking strings are added only where no known form lies.
    Null and empty texts have no spans. All rows and columns stay; a column named
    ``spans_col`` is replaced.
    """

    def spans(text: Column) -> Column:
        assign = F.filter(matches_with_start(text, ASSIGN), lambda m: _is_assignment(m["found"]))
        random = F.filter(_unknown_strings(text), lambda m: looks_random(m["found"]))
        random = F.when(text.rlike(CANDIDATE), random).otherwise(F.array().cast(_PLACED))
        kinds = zip((assign, matches_with_start(text, ACCESS), matches_with_start(text, HEX), random), KINDS)
        return F.array_sort(F.concat(*[_spans(found, kind) for found, kind in kinds]))

    columns = [c for c in documents.columns if c != spans_col]
    return documents.select(*columns, _bound(F.coalesce(F.col(text_col), F.lit("")), spans).alias(spans_col))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")


def redact_secrets(documents: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the texts by a mark; all rows and columns stay.

    Overlapping and touching spans become one mark. A text without secrets,
    null included, is left as it is.
    """
    text = F.col(text_col)

    def redacted(spans: Column) -> Column:
        """The text between the spans, each piece but the last followed by the mark. Four bytes a character make cuts quick."""
        piece = lambda wide, start, end: F.decode(F.substring(wide, 4 * start + 1, 4 * (end - start)), "UTF-32")

        def before(wide: Column, reached: Column, span: Column, i: Column) -> Column:
            last = F.coalesce(F.get(reached, i - 1), F.lit(0))
            return F.when((span["start"] > last) | (i == 0), F.concat(piece(wide, last, span["start"]), F.lit(mark))).otherwise("")

        def whole(wide: Column, reached: Column) -> Column:
            rest = piece(wide, F.array_max(reached), F.length(text))
            return F.concat(F.array_join(F.transform(spans, lambda s, i: before(wide, reached, s, i)), ""), rest)

        ends = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
        return _bound(F.encode(text, "UTF-32"), lambda wide: _bound(ends, lambda reached: whole(wide, reached)))

    spans_col = "_".join(["spans", *documents.columns])  # longer than any other name
    found = find_secrets(documents, text_col, spans_col)
    clean = F.when(F.size(spans_col) > 0, _bound(F.col(spans_col), redacted)).otherwise(text)
    return found.select(*[clean.alias(c) if c == text_col else F.col(c) for c in documents.columns])
