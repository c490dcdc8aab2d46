"""Splits texts into the pieces that byte-level BPE encodes one by one.

The split pattern of the public byte-level vocabularies is::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

It is compiled here into a deterministic transducer.  Every character becomes
a symbol that already holds the look-ahead the pattern needs, and a transition
says whether a piece starts at that character.  A chunk of text acts on the
transducer as a map from states to states.  There are only a few dozen such
maps, so each is a small integer and composing two of them is a table look-up.
All chunks of a batch are mapped at once, a prefix scan composes the maps, and
a second pass marks the piece starts from the then known states.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np

# Character classes.
OTHER, LETTER, NUMBER, SPACE, BLANK, QUOTE, END, INSIDE = range(8)

# Symbols: a class with its look-ahead.
(S_OTHER, S_LETTER, S_NUMBER, S_SPACE_LAST, S_BLANK_LAST, S_GAP, S_SHORT, S_LONG, S_END, S_INSIDE) = range(10)

# States: what the text before the next character leaves open.
(FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_GAP, JOIN, ONE_MORE, TWO_MORE) = range(8)

CHUNK = 256
SLICE_CHARS = 2_000_000


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """``step[state, symbol]`` and ``starts[state, symbol]`` (1 where a piece starts)."""
    step = np.full((8, 10), FRESH, dtype=np.uint8)
    starts = np.ones((8, 10), dtype=np.uint8)
    for symbol, run in ((S_LETTER, IN_LETTERS), (S_NUMBER, IN_NUMBERS), (S_OTHER, IN_OTHERS), (S_GAP, IN_GAP)):
        step[:, symbol] = run
        starts[run, symbol] = 0
    starts[JOIN, [S_LETTER, S_NUMBER, S_OTHER, S_SHORT, S_LONG]] = 0
    step[:, S_SPACE_LAST] = JOIN
    # A quote opens a contraction unless it continues a run of symbols.
    step[:, S_SHORT], step[:, S_LONG] = ONE_MORE, TWO_MORE
    step[[IN_OTHERS, JOIN], S_SHORT] = step[[IN_OTHERS, JOIN], S_LONG] = IN_OTHERS
    starts[IN_OTHERS, [S_SHORT, S_LONG]] = 0
    step[ONE_MORE, S_LETTER], step[TWO_MORE, S_LETTER] = FRESH, ONE_MORE
    starts[[ONE_MORE, TWO_MORE], S_LETTER] = 0
    starts[:, S_INSIDE] = 0
    return step, starts


@cache
def _machine() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The transducer and the table that composes its state maps."""
    step, starts = _transitions()
    maps = {tuple(range(8)): 0}
    for symbol in range(10):
        maps.setdefault(tuple(step[:, symbol].tolist()), len(maps))
    todo = list(maps)
    while todo:
        first = todo.pop()
        for symbol in range(10):
            both = tuple(int(step[s, symbol]) for s in first)
            if both not in maps:
                maps[both] = len(maps)
                todo.append(both)
    table = np.array(list(maps), dtype=np.intp)
    compose = np.array([[maps[tuple(b[a].tolist())] for b in table] for a in table], dtype=np.uint16)
    of_symbol = np.array([maps[tuple(step[:, s].tolist())] for s in range(10)], dtype=np.uint16)
    return step, starts, table, compose, of_symbol


def character_classes() -> bytes:
    """The class of every code point, as the tokenizers library's own patterns see it.

    One byte for each of the 1,114,112 code points.  Made once on the driver:
    the library's Unicode version decides, not Python's.
    """
    from tokenizers import Regex, pre_tokenizers

    assigned = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c)[0] in "LNZC" and unicodedata.category(c) not in ("Cn", "Co", "Cs"))
    codes = np.frombuffer(assigned.encode("utf-32-le"), dtype=np.uint32)
    classes = np.zeros(sys.maxunicode + 1, dtype=np.uint8)
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER), (r"\s+", BLANK)):
        found = pre_tokenizers.Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(assigned)
        for _, (start, end) in found:
            classes[codes[start:end]] = kind
    classes[ord(" ")] = SPACE
    classes[ord("'")] = QUOTE
    return classes.tobytes()


def state_scan(maps: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Inclusive prefix scan: entry i composes maps 0 to i, in log2(n) rounds."""
    out, reach = maps.copy(), 1
    while reach < len(out):
        out[reach:] = compose[out[:-reach], out[reach:]]
        reach *= 2
    return out


def mark_starts(symbols: np.ndarray) -> np.ndarray:
    """1 for every symbol at which a piece starts; the text begins in state FRESH."""
    step, starts, table, compose, of_symbol = _machine()
    n = len(symbols)
    lanes = -(-n // CHUNK)
    padded = np.full(lanes * CHUNK, S_END, dtype=np.uint8)
    padded[:n] = symbols
    columns = np.ascontiguousarray(padded.reshape(lanes, CHUNK).T)

    by_symbol = compose[:, of_symbol].ravel().astype(np.intp)
    acc = np.zeros(lanes, dtype=np.intp)
    for column in columns:
        acc = by_symbol[acc * 10 + column]
    before = state_scan(acc.astype(np.uint16), compose)

    state = np.full(lanes, FRESH, dtype=np.intp)
    state[1:] = table[before[:-1], FRESH]
    next_state, start_flag = step.ravel().astype(np.intp), starts.ravel()
    marks = np.empty_like(columns)
    for j, column in enumerate(columns):
        at = state * 10 + column
        marks[j] = start_flag[at]
        state = next_state[at]
    return marks.T.reshape(-1)[:n]


class Lexer:
    """Cuts lists of texts into pieces; special strings are pieces of their own."""

    def __init__(self, classes: bytes, specials: list[str]):
        self.classes = np.frombuffer(classes, dtype=np.uint8)
        self.specials = specials

    def _symbols(self, text: str, ends: np.ndarray) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        kind = self.classes[codes]
        kind[ends] = END
        for special in self.specials:
            at = text.find(special)
            while at >= 0:
                kind[at], kind[at + 1 : at + len(special)] = END, INSIDE
                at = text.find(special, at + len(special))
        symbols = np.array([S_OTHER, S_LETTER, S_NUMBER, S_GAP, S_GAP, S_OTHER, S_END, S_INSIDE], dtype=np.uint8)[kind]
        full = np.append((kind != SPACE) & (kind != BLANK) & (kind != END), False)[1:]
        symbols[(kind == SPACE) & full] = S_SPACE_LAST
        symbols[(kind == BLANK) & full] = S_BLANK_LAST
        quotes = np.flatnonzero(kind == QUOTE)
        for at in quotes[np.append(kind, END)[quotes + 1] == LETTER].tolist():
            if text[at + 1] in "stmd":
                symbols[at] = S_SHORT
            elif text[at + 1 : at + 3] in ("re", "ve", "ll"):
                symbols[at] = S_LONG
        return symbols

    def _slice(self, texts: list[str]) -> tuple[bytes, list[int], np.ndarray]:
        # One separator after each text; its symbol is set by position, so texts may hold any character.
        joined = "\0".join(texts) + "\0"
        ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1) - 1
        starts = np.flatnonzero(mark_starts(self._symbols(joined, ends)))
        last = np.searchsorted(starts, ends)
        data = joined.encode("utf-8")
        if len(data) > len(joined):
            first_bytes = (np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80
            starts = np.flatnonzero(first_bytes)[starts]
        at = starts.tolist()
        at.append(len(data))
        return data, at, last

    def split(self, texts: list[str]):
        """Yield ``(first, data, at, last)`` for slices of consecutive texts.

        Piece ``p`` is ``data[at[p] : at[p + 1]]``, in UTF-8.  Those of text
        ``first + i`` are numbered from ``last[i - 1] + 1`` to ``last[i] - 1``;
        ``last[i]`` is the separator behind it.  A text longer than a slice comes
        in several parts, each with the same number, cut where a blank follows
        a non-blank, which is always the start of a piece.
        """
        batch, first, size = [], 0, 0
        for i, text in enumerate(texts):
            if size + len(text) > SLICE_CHARS and batch:
                yield first, *self._slice(batch)
                batch, size = [], 0
            if not batch:
                first = i
            while len(text) > SLICE_CHARS:
                cut = self._cut(text)
                yield i, *self._slice([text[:cut]])
                text = text[cut:]
            batch.append(text)
            size += len(text)
        if batch:
            yield first, *self._slice(batch)

    def _cut(self, text: str) -> int:
        """A place behind SLICE_CHARS // 2 where a space follows a non-blank, or the text's end."""
        at = text.find(" ", SLICE_CHARS // 2)
        while at > 0 and self.classes[ord(text[at - 1])] in (SPACE, BLANK):
            at = text.find(" ", at + 1)
        inside = any(s.find(" ") >= 0 for s in self.specials)
        return len(text) if at <= 0 or inside else at
