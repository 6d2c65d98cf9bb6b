"""A weighted lexicon of abusive terms, with text normalization to match obfuscated spellings."""

import re
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick

# Common English insults and threats. Higher weights mark terms that are rarely benign.
INSULTS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "bitch*": 0.9,
    "cretin*": 0.9,
    "dickhead*": 1.0,
    "dumbass*": 1.0,
    "fuck*": 0.9,
    "go to hell": 0.9,
    "idiot*": 0.9,
    "imbecile*": 0.9,
    "jerk": 0.6,
    "kill yourself": 1.0,
    "loser": 0.6,
    "moron*": 0.9,
    "piece of shit": 1.0,
    "scum": 0.8,
    "scumbag*": 1.0,
    "shut up": 0.5,
    "stupid": 0.7,
}
# Allowlist of phrases in which these terms are benign.
ALLOWED_PHRASES = (
    "bastard file",
    "bastard sword",
    "clean and jerk",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "loser bracket",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can",
)

# Maps lowercase Cyrillic and Greek letters to the Latin letters they or their capitals resemble.
_HOMOGLYPHS = {
    **str.maketrans("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw"),
    **str.maketrans("αβεζικμνορτυχ", "abezikmvoptux"),
}
# Digits and symbols commonly substituted for letters.
_LEETSPEAK_MAP = str.maketrans("0134578@$", "oieastbas")
_LEETSPEAK_RUN = re.compile(r"[0-9@$]+")


@dataclass(frozen=True)
class Lexicon:
    """Term weights, allowlisted phrases that suppress matches, and the density that scores 0.5.

    Terms match whole words. A trailing * matches any suffix, and + matches a non-empty suffix.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ALLOWED_PHRASES
    midpoint: float = 0.015


class TextNormalizer(dict):
    """Normalizes text to plain lowercase words, building its translation table lazily."""

    def words(self, text: str) -> list[str]:
        """Split ``text`` into words, replacing homoglyphs and leetspeak with plain letters."""
        text = unicodedata.normalize("NFKC", text).lower().translate(self)
        return _LEETSPEAK_RUN.sub(_decode_leetspeak, text).split()

    def __missing__(self, code_point: int) -> int | None:
        category = unicodedata.category(chr(code_point))
        if category[0] in "LMN" or chr(code_point) in "@$":
            self[code_point] = _HOMOGLYPHS.get(code_point, code_point)
        else:
            self[code_point] = None if category == "Cf" else ord(" ")
        return self[code_point]


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits adjacent to a letter and symbols preceding one, but not numbers or prices."""
    text, start, stop = run.string, *run.span()
    if text[stop : stop + 1].isalpha():
        return run[0].translate(_LEETSPEAK_MAP)
    digits = run[0].replace("@", " ").replace("$", " ")
    return (
        digits.translate(_LEETSPEAK_MAP)
        if text[start - 1 : start].isalpha()
        else digits
    )


class LexiconMatcher:
    """Matches a lexicon's terms and exceptions using an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._folding = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        exceptions = ((None, (phrase, 0.0)) for phrase in lexicon.exceptions)
        for term_idx, (term, weight) in [
            *enumerate(lexicon.weights.items()),
            *exceptions,
        ]:
            if words := self._folding.words(term):
                pattern = " " + " ".join(words) + ("" if term[-1] in "*+" else " ")
                entry = (len(pattern), len(words), term[-1] == "+", weight, term_idx)
                self._automaton.add_word(
                    pattern, [*self._automaton.get(pattern, []), entry]
                )
        self._automaton.make_automaton()

    def find(self, text: str) -> tuple[int, list[int]]:
        """Return the word count and the index of the highest-weighted term at each match start."""
        words = self._folding.words(text)
        padded_text = f" {' '.join(words)} "
        hits, allowed_starts = {}, set()
        matches = self._automaton.iter(padded_text) if len(self._automaton) else ()
        for end, entries in matches:
            for length, word_count, requires_suffix, weight, term_idx in entries:
                start = end + 1 - length
                if requires_suffix and padded_text[end + 1] == " ":
                    continue
                if term_idx is None:
                    for _ in range(word_count):
                        allowed_starts.add(start)
                        start = padded_text.find(" ", start + 1)
                else:
                    hits[start] = max(
                        hits.get(start, (weight, term_idx)), (weight, term_idx)
                    )
        return len(words), [
            term_idx
            for start, (_, term_idx) in hits.items()
            if start not in allowed_starts
        ]
