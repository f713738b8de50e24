"""Multi-pattern term matching (Aho and Corasick, 1975) for text that may be obfuscated to evade a blocklist."""

import re
import unicodedata
from collections.abc import Sequence

from ahocorasick import Automaton

# Map Cyrillic, Greek and other homoglyphs to the Latin letters they resemble.
HOMOGLYPHS = dict(zip("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw", strict=True))
HOMOGLYPHS |= dict(zip("αβεζηικμνορτυχ", "abeznikmvoptux", strict=True))
HOMOGLYPHS |= dict(zip("ıɑɡ", "iag", strict=True))
# Map leetspeak digits and symbols to the letters they replace.
LEET_SUBSTITUTIONS = dict(zip("01345789@$!", "oieastbgasi", strict=True))

_LEET_PATTERN = re.compile(r"[0-9@$!]+")
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)


class _CharNormalizationCache(dict):
    """A lazily populated translation table from case-folded code points to their normalized forms."""

    def __missing__(self, code_point: int) -> int | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        # Treat "i" and "l" as equivalent: "1" can mean either, and a capital "I" looks like "l".
        letter = HOMOGLYPHS.get(character, character).replace("l", "i")
        self[code_point] = (
            None if category == "Cf" else ord(letter if category[0] in "LMN" else " ")
        )
        return self[code_point]


_CHAR_NORMALIZATION_CACHE = _CharNormalizationCache()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols adjacent to a letter, dropping those that act as leading or trailing punctuation."""
    follows_letter = run.string[run.start() - 1 : run.start()].isalpha()
    precedes_letter = run.string[run.end() : run.end() + 1].isalpha()
    if not follows_letter and not precedes_letter:
        return run[0]
    stripped = (
        run[0]
        .lstrip("" if follows_letter else "@!")
        .rstrip("" if precedes_letter else "@$!")
    )
    return stripped.translate(_LEET_TRANSLATION)


def normalize_text(text: str) -> str:
    """Return case-folded, single-spaced words, with homoglyphs and leetspeak decoded and invisible characters removed.

    Accents are preserved, since they distinguish words in most languages that use them.
    """
    decoded = _LEET_PATTERN.sub(
        _decode_leetspeak, unicodedata.normalize("NFKC", text).casefold()
    )
    return " ".join(decoded.translate(_CHAR_NORMALIZATION_CACHE).split())


class TermMatcher:
    """Finds terms in normalized text, ignoring matches contained in an exception phrase.

    A term or exception is one or more whole words. One that ends in ``*`` matches all longer words with that prefix.
    """

    _EXCEPTION = -1

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str] = ()):
        self._automaton = Automaton()
        entries = [
            *enumerate(terms),
            *[(self._EXCEPTION, phrase) for phrase in exceptions],
        ]
        for term_idx, phrase in entries:
            if normalized := normalize_text(phrase):
                is_prefix = phrase.endswith("*")
                pattern = f" {normalized}" if is_prefix else f" {normalized} "
                self._automaton.add_word(pattern, (term_idx, len(pattern), is_prefix))
        self._automaton.make_automaton()

    def matches(self, normalized_text: str) -> list[int]:
        """Return the term index of each match."""
        padded = f" {normalized_text} "
        hits, exception_ends = [], {}
        for last, (term_idx, length, is_prefix) in (
            self._automaton.iter(padded) if len(self._automaton) else ()
        ):
            first = last + 1 - length
            if is_prefix and padded[last + 1] == " ":
                continue
            if term_idx != self._EXCEPTION:
                hits.append((term_idx, first, last))
                continue
            end = padded.index(" ", last)
            exception_ends.update(
                {
                    pos: max(end, exception_ends.get(pos, 0))
                    for pos in range(first, last)
                }
            )
        return [
            term_idx
            for term_idx, first, last in hits
            if last > exception_ends.get(first, -1)
        ]
