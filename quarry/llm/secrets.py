"""Finding secrets in texts: known forms of credentials and strings too random for language.

Three patterns find assigned passwords and tokens, access keys and long hexadecimal strings.  Beyond them, every
unbroken string long enough for a key is judged by Shannon entropy: a window slides over its characters, and the
counts of the one that enters and the one that leaves are all that changes.  Each class of characters has its own
threshold, as sixteen digits can't reach the entropy of sixty-four.  An allow-list keeps identifiers, paths and
placeholders out.  Only DataFrame functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Form:
    """A kind of credential: its pattern, the group that holds the value, and the least length of that."""
    kind: str
    pattern: str
    group: int
    least: int


@dataclass(frozen=True)
class Alphabet:
    """A class of characters and the bits of entropy from which a window of them is no language."""
    pattern: str
    symbols: str
    bits: float


FORMS = (
    Form("assign", r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 2, 6),
    Form("access", r"AKIA[A-Z0-9]+", 0, 20),
    Form("hex", r"[0-9a-f]{24,}", 0, 24),
)
WINDOW = 20
# An assigned value is read with its name, so that it is no candidate of its own.
CANDIDATE = Form("random", rf"{FORMS[0].pattern}|[A-Za-z0-9+/_=-]{{{WINDOW},}}", 0, WINDOW)
HEX, BASE64 = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_="
ALPHABETS = (Alphabet(r"^(?:[0-9a-f]+|[0-9A-F]+)$", HEX, 3.0), Alphabet(r"^[A-Za-z0-9+/_=-]+$", BASE64, 3.9))
# Strings that look random but give nothing away.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # identifiers of the UUID form
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|xxxx|qwerty|0123456789|abcdefgh",
    r"^/?(?:[A-Za-z]?[a-z]*[0-9]{0,4}[/_=-]+)*[A-Za-z]?[a-z]*[0-9]{0,4}$",  # words and short numbers, as in paths
)
BLOCK = 1000


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """The sums of the first, the first two, and so on of an array of longs.

    Works in blocks, so that appending to an array costs little even with millions of numbers.
    """
    def totals(values: Column) -> Column:
        return F.aggregate(values, F.array(F.lit(0).cast("long")),
                           lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    def joined(blocks: Column) -> Column:
        starts = totals(F.transform(blocks, lambda sums: F.element_at(sums, -1)))
        return _bind(starts, lambda at: F.flatten(F.transform(blocks, lambda sums, i: F.transform(
            F.slice(sums, 2, BLOCK), lambda x: x + F.get(at, i)))))

    def split(values: Column) -> Column:
        last = F.greatest(F.ceil(F.size(values) / BLOCK) - 1, F.lit(0)).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: totals(F.slice(values, i * BLOCK + 1, F.lit(BLOCK))))

    return _bind(numbers, lambda values: _bind(split(values), joined))


def located(text: Column, form: Form) -> Column:
    """All matches of a form whose value is long enough: ``start``, ``end`` (characters, exclusive) and ``match``.

    Matches are found from left to right without overlap; those that are too short are left out afterwards.
    """
    pattern = F.lit(form.pattern)

    def spans(x: Column) -> Column:
        sizes = F.transform(x["found"], lambda match, i: (F.length(F.get(x["between"], i)) + F.length(match)).cast("long"))
        return _bind(running_totals(sizes), lambda ends: F.transform(x["found"], lambda match, i: F.struct(
            (F.get(ends, i) - F.length(match)).alias("start"), F.get(ends, i).alias("end"), match.alias("match"))))

    def long_enough(span: Column) -> Column:
        value = F.regexp_extract(span["match"], form.pattern, form.group) if form.group else span["match"]
        return F.length(value) >= form.least

    def placed(found: Column) -> Column:
        both = F.struct(found.alias("found"), F.split(text, form.pattern, -1).alias("between"))
        return F.when(F.size(found) > 0, F.filter(_bind(both, spans), long_enough))

    nothing = F.array().cast("array<struct<start:bigint,end:bigint,match:string>>")
    return F.coalesce(_bind(F.regexp_extract_all(text, pattern, F.lit(0)), placed), nothing)


def entropy(text: Column, symbols: str, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``window`` characters in a row; NULL if there are fewer.

    ``symbols`` lists the characters that may occur.  A window's entropy follows from the sum of n log2 n over the
    counts n of its characters, which changes only for the characters that enter and leave.
    """
    parts = F.array(*[F.lit(n * math.log2(n) if n else 0.0) for n in range(window + 1)])
    start = F.struct(F.array_repeat(F.lit(0), len(symbols)).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(float(window * window)).alias("least"), F.lit(0).alias("read"))

    def moved(state: Column, codes: Column) -> Column:
        entering = F.get(codes, state["read"])
        leaving = F.when(state["read"] >= window, F.get(codes, state["read"] - window)).otherwise(F.lit(-1))
        left = F.transform(state["counts"], lambda n, i: F.when(i == leaving, n - 1).otherwise(n))
        gone = F.coalesce(F.get(state["counts"], F.nullif(leaving, F.lit(-1))), F.lit(0))
        less = state["total"] - F.when(gone > 0, F.get(parts, gone) - F.get(parts, gone - 1)).otherwise(0.0)

        def entered(counts: Column) -> Column:
            n = F.get(counts, entering)
            total = less + F.get(parts, n + 1) - F.get(parts, n)
            return F.struct(F.transform(counts, lambda m, i: F.when(i == entering, m + 1).otherwise(m)).alias("counts"),
                            total.alias("total"),
                            F.when(state["read"] >= window - 1, F.least(state["least"], total))
                            .otherwise(state["least"]).alias("least"),
                            (state["read"] + 1).alias("read"))

        return _bind(left, entered)

    def highest(codes: Column) -> Column:
        return F.aggregate(codes, start, lambda state, _: moved(state, codes),
                           lambda state: F.when(state["read"] >= window, math.log2(window) - state["least"] / window))

    codes = F.transform(F.regexp_extract_all(text, F.lit("."), F.lit(0)), lambda x: F.instr(F.lit(symbols), x) - 1)
    return _bind(codes, highest)


def looks_random(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Whether a string mixes letters and digits and passes its class's entropy somewhere.

    Strings on the allow-list and those that are a known form as a whole don't count.
    """
    mixed = text.rlike("[0-9]") & text.rlike("[A-Za-z]")
    for pattern in [*allowed, *(f"^(?:{form.pattern})$" for form in FORMS)]:
        mixed = mixed & ~text.rlike(pattern)
    high = F.lit(False)
    for alphabet in reversed(ALPHABETS):
        spelled = F.lower(text) if alphabet.symbols == HEX else text
        high = F.when(text.rlike(alphabet.pattern), entropy(spelled, alphabet.symbols) >= alphabet.bits).otherwise(high)
    return F.when(mixed, high).otherwise(False)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """The secrets in every whole text: ``key`` and ``secrets``, a list of ``start``, ``end``, ``kind`` and ``match``.

    Positions count characters from 0, ends exclusive; spans are ordered by start, then as the kinds are listed.
    ``random`` strings that a span of another kind covers are not repeated.  NULL counts as empty and has none.
    Rows with the same key each keep a row of their own; other columns are ignored.
    """
    full = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("full"))
    forms = (*FORMS, CANDIDATE)
    found = full.select("key", *[located(F.col("full"), form).alias(form.kind) for form in forms])
    found = found.withColumn(CANDIDATE.kind, F.filter(CANDIDATE.kind, lambda x: looks_random(x["match"], allowed)))

    def ranked(rank: int, kind: str) -> Column:
        return F.transform(kind, lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), x["end"].alias("end"), x["match"].alias("match")))

    spans = F.array_sort(F.concat(*[ranked(rank, form.kind) for rank, form in enumerate(forms)]))
    kinds = F.array(*[F.lit(form.kind) for form in forms])
    return found.select(F.col("key").alias(key), F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), F.get(kinds, x["rank"]).alias("kind"),
        x["match"].alias("match"))).alias("secrets"))
