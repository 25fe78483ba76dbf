"""Text deobfuscation using a noisy channel model.

Each character has several candidates: itself, the letter it imitates, or a deletion if it elongates
or separates a word. Viterbi decoding finds the candidate sequence that minimizes the character
model cost plus the channel cost of the assumed obfuscations.

After two consecutive unambiguous characters, all paths converge to the same state. The lattice
therefore splits into short independent fragments, most of which are served from a cache.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from lendwheel.llm.arrays import to_code_points, lengths_to_offsets
from lendwheel.llm.character_model import BOUNDARY_SYMBOL, to_symbols

# Maps each leetspeak character to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "+": "t",
    "|": "il",
}
# Characters other than spaces that are inserted between the letters of a word.
SEPARATORS = ".-_*~\N{MIDDLE DOT}\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}"

# Channel costs in nats. A non-letter inside a word is unlikely whether or not it is obfuscation.
_HOMOGLYPH_COST = 3.0
_PUNCTUATION_COST = 4.0
_REPEATED_PUNCTUATION_COST = 0.5
_BROKEN_WORD_COST = 6.0
_DOUBLED_CHAR_COST = 5.0
_ELONGATION_COST = 0.5
_SEPARATOR_COST = 3.0

_CONTEXT_SIZE = 2
_LETTER, _LOOKALIKE, _SPACER, _SPACE = 1, 2, 4, 8
_WORDLIKE = _LETTER | _LOOKALIKE
_REMEMBERED_FRAGMENTS = 2**18
_REMEMBERED_LENGTH = 32


class Deobfuscator:
    """Deobfuscates text using a model from ``train_character_model``."""

    def __init__(self, character_model: np.ndarray):
        self._costs = character_model.tolist()
        symbols = to_symbols(np.arange(2**16))
        self._kinds = np.where(symbols == BOUNDARY_SYMBOL, 0, _LETTER).astype(np.uint8)
        for kind, chars in (
            (_LOOKALIKE, HOMOGLYPHS),
            (_SPACER, SEPARATORS),
            (_SPACE, " "),
        ):
            self._kinds[list(map(ord, chars))] = kind
        self._symbol_of = {
            chr(code_point): symbol
            for code_point, symbol in enumerate(symbols.tolist())
            if symbol
        }
        self._remembered = lru_cache(_REMEMBERED_FRAGMENTS)(self._decode)

    def restore(self, texts: list[str]) -> list[str]:
        """Return the most likely deobfuscated form of each text, in lowercase."""
        padding = "\n" * _CONTEXT_SIZE
        padded = [padding + text.lower() for text in texts]
        joined = "".join([*padded, padding])
        offsets = lengths_to_offsets(list(map(len, padded)))
        starts, ends = self._fragments(to_code_points(joined))
        span_offsets = np.searchsorted(starts, offsets).tolist()
        spans = list(zip(starts.tolist(), ends.tolist(), strict=True))

        restored = []
        for i, cursor in enumerate((offsets[:-1] + _CONTEXT_SIZE).tolist()):
            parts = []
            for start, end in spans[span_offsets[i] : span_offsets[i + 1]]:
                decode = (
                    self._remembered
                    if end - start <= _REMEMBERED_LENGTH
                    else self._decode
                )
                parts += joined[cursor:start], decode(
                    joined[start - _CONTEXT_SIZE : end + _CONTEXT_SIZE]
                )
                cursor = end
            restored.append("".join([*parts, joined[cursor : offsets[i + 1]]]))
        return restored

    def _fragments(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the spans that contain ambiguous characters."""
        kinds = self._kinds.take(code_points, mode="clip")
        wordlike = kinds & _WORDLIKE > 0
        kind = kinds[2:-2]
        in_word = wordlike[1:-3] & wordlike[3:-1]
        ambiguous = kind == _LOOKALIKE
        ambiguous |= (kind == _LETTER) & (code_points[2:-2] == code_points[1:-3])
        ambiguous |= in_word & (kind == _SPACER)
        ambiguous |= in_word & (kind == _SPACE) & ~wordlike[:-4] & ~wordlike[4:]
        positions = np.flatnonzero(ambiguous) + 2
        gaps = (
            np.diff(positions, prepend=-len(code_points), append=2 * len(code_points))
            > _CONTEXT_SIZE
        )
        return positions[gaps[:-1]], positions[gaps[1:]] + 1

    def _decode(self, fragment: str) -> str:
        """Return the lowest-cost decoding of a fragment, excluding the context at both ends."""
        paths = {(BOUNDARY_SYMBOL, BOUNDARY_SYMBOL): (0.0, None)}
        for pos in range(len(fragment)):
            next_paths = {}
            for candidate, channel_cost in self._readings(fragment, pos):
                symbol = self._symbol_of.get(candidate, BOUNDARY_SYMBOL)
                for (prev2, prev1), (cost, backpointer) in paths.items():
                    if not (candidate or prev1):
                        continue
                    state = (prev2, prev1)
                    total_cost = cost + channel_cost
                    if candidate and (symbol or prev1):
                        total_cost += self._costs[prev2][prev1][symbol]
                        state = (prev1 if symbol else BOUNDARY_SYMBOL, symbol)
                    if state not in next_paths or total_cost < next_paths[state][0]:
                        next_paths[state] = total_cost, (backpointer, candidate)
            paths = next_paths

        ((_, backpointer),), decoded = paths.values(), []
        while backpointer:
            backpointer, candidate = backpointer
            decoded.append(candidate)
        return "".join(reversed(decoded[_CONTEXT_SIZE:-_CONTEXT_SIZE]))

    def _readings(self, fragment: str, pos: int) -> Iterator[tuple[str, float]]:
        """Yield a character's candidates and their costs. Deletion is only valid after a letter."""
        char = fragment[pos]
        if not _CONTEXT_SIZE <= pos < len(fragment) - _CONTEXT_SIZE:
            yield char, 0.0
            return
        window = fragment[pos - 2 : pos + 3]
        wordlike = [c in self._symbol_of or c in HOMOGLYPHS for c in window]
        is_repeated = char == window[1]
        in_word = wordlike[1] and wordlike[3]
        if char in HOMOGLYPHS:
            breaks_word = window[3] in self._symbol_of
            punctuation_cost = (
                _REPEATED_PUNCTUATION_COST if is_repeated else _PUNCTUATION_COST
            )
            yield char, punctuation_cost + breaks_word * _BROKEN_WORD_COST
            yield from ((letter, _HOMOGLYPH_COST) for letter in HOMOGLYPHS[char])
        elif in_word and char in f"{SEPARATORS} " and not (wordlike[0] or wordlike[4]):
            yield from ((char, _BROKEN_WORD_COST), ("", 0.0))
        elif in_word and char in SEPARATORS:
            yield from ((char, _PUNCTUATION_COST), ("", _SEPARATOR_COST))
        else:
            yield char, 0.0
        if is_repeated and wordlike[2]:
            yield "", _ELONGATION_COST if char * 3 in window else _DOUBLED_CHAR_COST
