"""Finds secrets in texts: known forms by pattern, unknown ones by their entropy.

A random key spends nearly all bits its alphabet offers, prose and code do
not.  Long unbroken strings are therefore read through a sliding window, per
character class.  When the window moves by one, only two characters change
their count, so the entropy is updated from these two and never summed anew.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkaudit.functions.speed import int_div

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_VALUE = 6
# {n,} finds the same as a run of any length that is then checked, as no shorter match can hide a longer one.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"

WINDOW = 20
# Candidates are unbroken strings of these characters.  The least entropy of a secret's window, in bits per character, depends on its class.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
CLASSES = {"hex": ("^[0-9A-F]+$", 3.0), "base64": ("", 3.8)}
PLACEHOLDER = "(?i:example|sample|placeholder|xxxx|1234567|abcdef)"
# Strings of high entropy that may be harmless as a whole: no digit, one case only beside letters of words, paths, placeholders.
ALLOWED = rf"^[^0-9]*$|^[^A-Z]*[g-z][^A-Z]*$|/[a-z]+/|{PLACEHOLDER}"
# Parts between / - _ + that look like words: no five consonants in a row, capitals only before words or at the end, digits only at the end.
WORD = (
    r"(?<![A-Za-z0-9])(?=[A-Za-z0-9])(?!(?i:[a-z]*[b-df-hj-np-tv-xz]{5}))"
    r"[a-z]*+(?:[A-Z]++[a-z]{2,}+)*+[A-Z]*+[0-9]{0,8}+(?![A-Za-z0-9])"
)
KINDS = ("assign", "access", "hex", "entropy")
MASK = "[SECRET]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of some integers, 0 combined with all before it (a sum, or the greatest).

    Appending to an array copies it, so long arrays are done in parts of about
    the square root of their length, and the parts are joined at the end.
    """
    last = lambda done: F.element_at(done, -1)
    append = lambda done, value: F.array_append(done, combine(last(done), value))

    def scan(whole: Column) -> Column:
        part = F.ceil(F.sqrt(F.size(whole))).cast("int")
        parts = F.transform(F.sequence(F.lit(1), F.size(whole), part), lambda i: F.slice(whole, i, part))
        return F.transform(parts, lambda some: F.aggregate(some, F.array(F.lit(0)), append))

    def join(all_parts: Column) -> Column:
        before = F.aggregate(all_parts, F.array(F.lit(0)), lambda done, some: append(done, last(some)))
        moved = lambda tops: F.transform(
            all_parts, lambda some, i: F.transform(F.slice(some, 1, F.size(some) - 1), lambda v: combine(v, F.get(tops, i)))
        )
        return F.flatten(_let(before, moved))

    none = F.array().cast("array<int>")
    return _let(values, lambda whole: F.when(F.size(whole) > 0, _let(scan(whole), join)).otherwise(none))


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """(start, end, value) of all matches, in code points; ``value`` is the given group."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = hits if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    length = lambda strings: F.transform(strings, F.char_length)
    # Behind the last match is one more gap, which zipping leaves without a match.
    parts = F.arrays_zip(length(F.split(text, pattern, -1)).alias("gap"), length(hits).alias("hit"), values.alias("value"))

    def place(rows: Column) -> Column:
        offsets = running(F.transform(rows, lambda r: r["gap"] + r["hit"]), lambda a, b: a + b)
        start = lambda r: r["offset"] + r["row"]["gap"]
        found = lambda r: F.struct(start(r).alias("start"), (start(r) + r["row"]["hit"]).alias("end"), r["row"]["value"].alias("value"))
        return F.transform(F.arrays_zip(offsets.alias("offset"), rows.alias("row")), found)

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), _let(F.filter(parts, lambda r: r["hit"].isNotNull()), place)).otherwise(none)


def window_entropy(value: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of 20 characters; 0 for shorter strings.

    How often each character is in the window is kept in a few integers, five
    bits for each.  A step changes the counts of two characters, and the sum of
    n log n by the terms of these two.  Characters outside the alphabet count as one.
    """
    terms = F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1)))
    term = lambda n: F.get(terms, n)
    none, zero = F.array_repeat(F.lit(0).cast("long"), len(ALPHABET) // 8 + 1), F.lit(0).cast("long")

    def place(character: Column) -> Column:
        code = F.instr(F.lit(ALPHABET), character)
        one = F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(5) * (code % 8))
        return F.struct(F.shiftright(code, 3).alias("word"), one.alias("one"))

    def step(places: Column) -> Callable[[Column, Column], Column]:
        def move(done: Column, i: Column) -> Column:
            full, enters, leaves = i >= WINDOW, F.get(places, i), F.get(places, i - WINDOW)
            count = lambda c: (int_div(F.get(done["counts"], c["word"]), c["one"]) % 32).cast("int")
            left = count(enters) - F.when(full & (enters == leaves), 1).otherwise(0)
            gone = F.when(full, term(count(leaves) - 1) - term(count(leaves))).otherwise(F.lit(0.0))
            total = done["sum"] + gone + term(left + 1) - term(left)
            change = lambda c, k: F.when(c["word"] == k, c["one"]).otherwise(zero)
            counts = F.transform(done["counts"], lambda n, k: n + change(enters, k) - F.when(full, change(leaves, k)).otherwise(zero))
            entropy = F.when(i >= WINDOW - 1, math.log2(WINDOW) - total / WINDOW).otherwise(F.lit(0.0))
            return F.struct(counts.alias("counts"), total.alias("sum"), F.greatest(done["best"], entropy).alias("best"))

        return move

    first = F.struct(none.alias("counts"), F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    slide = lambda places: F.aggregate(F.sequence(F.lit(0), F.size(places) - 1), first, step(places), lambda done: done["best"])
    return F.when(F.char_length(value) >= WINDOW, _let(F.transform(F.split(value, ""), place), slide)).otherwise(F.lit(0.0))


def _random_strings(text: Column) -> Column:
    """Candidates that look random.

    One that the allow list clears as a whole can still hold a key, as a web
    address does.  Its words are taken out, and what is left between them is
    judged, both in one piece, as keys may contain / - and _, and part by part.
    """
    (hexadecimal, least_hex), (_, least) = CLASSES.values()

    def holds_key(value: Column, enough: Column) -> Column:
        rest = F.regexp_replace(value, WORD, " ")
        pieces = F.array_union(F.split(rest, " "), F.split(rest, "[ /_-]"))
        return F.exists(pieces, lambda p: (F.char_length(p) >= WINDOW) & ~p.rlike(PLACEHOLDER) & (window_entropy(p) >= enough))

    def looks_random(value: Column) -> Column:
        enough = F.when(value.rlike(hexadecimal), least_hex).otherwise(least)
        return F.when(value.rlike(ALLOWED), holds_key(value, enough)).otherwise(window_entropy(value) >= enough)

    return F.filter(_matches(text, CANDIDATE), lambda x: looks_random(x["value"]))


def _without_covered(spans: Column) -> Column:
    """Sorted spans without those of kind ``entropy`` that overlap one of another kind."""
    is_known = lambda s: s["kind"] != "entropy"
    far = 1 << 30  # beyond any text; the nearest start behind a span is the greatest distance from there
    ends = F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0))
    starts = F.transform(spans, lambda s: F.when(is_known(s), far - s["start"]).otherwise(0))
    rows = F.arrays_zip(
        spans.alias("span"),
        running(ends, F.greatest).alias("reached"),
        F.reverse(running(F.reverse(starts), F.greatest)).alias("ahead"),
    )
    free = lambda r: is_known(r["span"]) | ((r["reached"] <= r["span"]["start"]) & (far - r["ahead"] >= r["span"]["end"]))
    return F.transform(F.filter(rows, free), lambda r: r["span"])


def _spans(kind: str, found: Column) -> Column:
    order = F.lit(KINDS.index(kind))
    return F.transform(
        found, lambda x: F.struct(x["start"].alias("start"), order.alias("order"), x["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def find_secrets(df: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """Add ``name``, an array of (start, order, end, kind) sorted by start, then kind.

    Positions count code points, ``end`` is exclusive.  Kinds: ``assign``, a
    value given to a password, token or key; ``access``, access key ids;
    ``hex``, hexadecimal runs; ``entropy``, other strings that look random,
    unless the allow list clears all their parts or another kind covers them.  A null or
    empty text has none.  A column called ``name`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    assign = F.filter(_matches(whole, ASSIGN, 1), lambda x: F.char_length(x["value"]) >= MIN_VALUE)
    spans = {"assign": assign, "access": _matches(whole, ACCESS), "hex": _matches(whole, HEX), "entropy": _random_strings(whole)}
    found = F.array_sort(F.concat(*(_spans(kind, matches) for kind, matches in spans.items())))
    return df.withColumn(name, _let(found, _without_covered))


def redact(df: DataFrame, text: str = "text", name: str = "secrets") -> DataFrame:
    """Replace each span of ``name`` in the text by ``[SECRET]``, and drop ``name``; overlapping spans give one mask.

    ``name`` is as ``find_secrets`` made it, sorted by start.  A null text stays null.
    """

    def clean(characters: Column) -> Column:
        ends = F.transform(name, lambda s: s["end"])
        between = lambda a, b: F.array_join(F.slice(characters, a + 1, b - a), "")

        def masked(reached: Column) -> Column:
            rows = F.arrays_zip(F.col(name).alias("span"), reached.alias("reached"))
            openings = F.filter(rows, lambda r: r["span"]["start"] >= r["reached"])
            kept = F.transform(openings, lambda r: between(r["reached"], r["span"]["start"]))
            return F.array_join(F.concat(kept, F.array(between(F.array_max(ends), F.size(characters)))), MASK)

        return _let(running(ends, F.greatest), masked)

    return df.withColumn(text, F.when(F.size(name) > 0, _let(F.split(F.col(text), ""), clean)).otherwise(F.col(text))).drop(name)
