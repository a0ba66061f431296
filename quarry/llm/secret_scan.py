"""Secrets in texts, as Spark column expressions.

Known formats are matched by patterns.  Any other long token is judged by the
Shannon entropy of its characters in a sliding window: random keys spread
evenly over their alphabet, and names or numbers do not.  The window keeps one
count per character and updates its sum as one character enters and another
leaves.  Tokens of a form that is known to be harmless are passed over.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.arrays import bind, block_size, running

#: Kinds in the order in which spans with the same start are listed.
ASSIGN, ACCESS, HEX, ENTROPY = "assign", "access", "hex", "entropy"
KINDS = (ASSIGN, ACCESS, HEX, ENTROPY)

ASSIGN_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_PATTERN = r"(AKIA[A-Z0-9]+)"
HEX_PATTERN = r"([0-9a-f]+)"
# Tokens outside of assignments.
TOKEN_PATTERN = (
    r"""[A-Za-z0-9+/_=-]*?(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}"""
    r"|([A-Za-z0-9+/_=-]+)"
)

ALPHABET = string.ascii_letters + string.digits + "+/_=-"
WINDOW = 20

#: Least entropy in bits of a window, by the characters that the token consists of.
#: Twenty random characters of 16, 36 and 64 reach about 3.4, 4.0 and 4.1 bits.
CLASSES = (
    (r"^(?:[0-9a-f]+|[0-9A-F]+)$", 3.0),
    (r"^(?:[0-9a-z]+|[0-9A-Z]+)$", 3.5),
    (r"", 3.7),
)

#: Tokens that are no secrets or have another kind: access keys, long hexadecimal numbers,
#: identifiers in the UUID form, and placeholders.
ALLOWED = (
    r"^AKIA[A-Z0-9]{16,}$",
    r"^[0-9a-f]{24,}$",
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"(?i)example|placeholder|changeme|dummy|sample|xxxx|0123456789|abcdefgh",
)

#: Tokens without this are words and numbers, alone or joined by separators.
MIXED = r"[A-Za-z][0-9]|[0-9][A-Za-z]"


_SPAN = "struct<start: int, rank: int, end: int, kind: string, value: string>"


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, spans`` for every document; see :func:`secret_spans`.

    Repeated rows each get a row, and other columns are ignored.
    """
    return docs.select(id_column, secret_spans(F.col(text_column)).alias("spans"))


def secret_spans(text: Column) -> Column:
    """All secrets in a text as sorted ``(start, rank, end, kind)``, in characters, end exclusive.

    Spans of different kinds may overlap, but a token found by its entropy is
    left out if it lies in another span.  A null or empty text has none.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    known = F.concat(
        _matches(text, ASSIGN, ASSIGN_PATTERN, 6, ASSIGN_PATTERN),
        _matches(text, ACCESS, ACCESS_PATTERN, 20, "AKIA[A-Z0-9]{16}"),
        _matches(text, HEX, HEX_PATTERN, 24, "[0-9a-f]{24}"),
    )
    tokens = _matches(text, ENTROPY, TOKEN_PATTERN, WINDOW, f"[A-Za-z0-9+/_=-]{{{WINDOW}}}")
    unknown = F.filter(tokens, lambda t: _is_random(t["value"]))
    plain = lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])
    return F.array_sort(F.transform(F.concat(known, unknown), plain))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by a mark.

    The text is cut into a segment for each block of spans first, as finding a
    place in a text takes the longer the farther it is from its beginning.
    """

    def replaced(spans: Column, ends: Column) -> Column:
        size, n = block_size(F.size(spans)), F.size(spans)

        def block(first: Column) -> Column:
            offset = F.get(ends, first)
            segment = F.substring(text, offset + 1, F.get(ends, F.least(first + size, n)) - offset)

            def piece(segment: Column, span: Column, i: Column) -> Column:
                before = F.get(ends, first + i)
                between = F.substring(segment, before - offset + 1, span["start"] - before)
                return F.when(span["start"] >= before, F.concat(between, F.lit(mark))).otherwise(F.lit(""))

            own = F.slice(spans, first + 1, size)
            return bind(segment, lambda seg: F.array_join(F.transform(own, lambda s, i: piece(seg, s, i)), ""))

        blocks = F.transform(F.sequence(F.lit(0), n - 1, size), block)
        return F.concat(F.array_join(blocks, ""), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    def merged(spans: Column) -> Column:
        ends = running(F.transform(spans, lambda s: s["end"]), F.greatest, F.lit(0))
        return bind(ends, lambda ends: replaced(spans, ends))

    return F.when(F.size(spans) > 0, bind(spans, merged)).otherwise(text)


def _matches(text: Column, kind: str, pattern: str, least: int, gate: str) -> Column:
    """Non-overlapping matches whose first group has ``least`` characters or more.

    Only texts that match ``gate`` are searched in full.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1))
    # The last gap has no match behind it.
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    length = lambda piece: F.length(piece["gap"]) + F.coalesce(F.length(piece["whole"]), F.lit(0))

    def spans(pieces: Column, ends: Column) -> Column:
        span = lambda piece, i: F.struct(
            (F.get(ends, i) + F.length(piece["gap"])).alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            F.get(ends, i + 1).alias("end"),
            F.lit(kind).alias("kind"),
            piece["value"].alias("value"),
        ).cast(_SPAN)
        return F.filter(F.transform(pieces, span), lambda s: F.length(s["value"]) >= least)

    add = lambda a, b: a + b
    found = bind(pieces, lambda own: bind(running(F.transform(own, length), add, F.lit(0)), lambda ends: spans(own, ends)))
    return F.when(text.rlike(gate), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _is_random(token: Column) -> Column:
    allowed = ~token.rlike(MIXED)
    for pattern in ALLOWED:
        allowed = allowed | token.rlike(pattern)
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(token.rlike(pattern), F.lit(bits)).otherwise(least)
    return F.when(allowed, F.lit(False)).otherwise(window_entropy(token) >= least)


def window_entropy(token: Column, window: int = WINDOW) -> Column:
    """The highest entropy in bits among all windows of a token; null if it is shorter than one."""
    characters = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    move = lambda codes, code, i: F.struct(
        i.alias("at"),
        code.alias("enters"),
        F.when(i >= window, F.get(codes, i - window)).otherwise(F.lit(-1)).alias("leaves"),
    )
    moves = bind(characters, lambda codes: F.transform(codes, lambda code, i: move(codes, code, i)))
    term = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def step(state: Column, move: Column) -> Column:
        counts = state["counts"]
        enters, leaves = F.get(counts, move["enters"]), F.coalesce(F.get(counts, move["leaves"]), F.lit(0))
        change = term(enters + 1) - term(enters) + term(leaves - 1) - term(leaves)
        total = state["total"] + F.when(move["enters"] == move["leaves"], F.lit(0.0)).otherwise(change)
        return F.struct(
            F.transform(
                counts,
                lambda n, i: n + (i == move["enters"]).cast("int") - (i == move["leaves"]).cast("int"),
            ).alias("counts"),
            total.alias("total"),
            F.when(move["at"] >= window - 1, F.greatest(state["best"], math.log2(window) - total / window))
            .otherwise(state["best"])
            .alias("best"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET) + 1).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(None).cast("double").alias("best"),
    )
    return F.when(F.length(token) >= window, F.aggregate(moves, start, step, lambda s: s["best"]))
