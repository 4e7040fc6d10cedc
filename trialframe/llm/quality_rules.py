"""Text metrics and the heuristic quality rules based on them.

Default thresholds follow Rae et al., "Scaling Language Models" (2021), and Raffel et al.,
"Exploring the Limits of Transfer Learning" (2020), relaxed where they reject short, valid texts.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Callable
from functools import cached_property
from operator import eq
from typing import NamedTuple

from trialframe.llm.arrays import WHITESPACE

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
BULLETS = tuple(bullet.encode() for bullet in ("- ", "* ", "•", "‣", "▪"))
ELLIPSES = (b"...", "…".encode())

# Common English insults. Corpora in other languages need a rule with their own word list.
INSULTS = frozenset(
    b"""asshole bastard clown cretin disgusting dumb idiot idiots imbecile jerk loser losers moron
    morons pathetic scum scumbag stupid trash worthless""".split()
)

_UPPERCASE = string.ascii_uppercase.encode()
_PUNCTUATION = string.punctuation.encode()
_NON_LETTERS = _PUNCTUATION + string.digits.encode()


class TextMetrics:
    """Metrics for a single UTF-8 text, computed lazily as rules access them."""

    def __init__(self, text: bytes) -> None:
        self.text = text

    def count(self, characters: bytes) -> int:
        """Count the total occurrences of the given ASCII characters."""
        return len(self.text) - len(self.text.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The tokens obtained by splitting on ASCII whitespace."""
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.text.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.text.translate(None, WHITESPACE).decode(errors="replace"))

    @cached_property
    def n_symbols(self) -> int:
        """The number of characters that are in :data:`SYMBOLS`."""
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by any 8-gram that occurs more than once."""
        ngrams = list(zip(*(self.words[offset:] for offset in range(REPEAT_WINDOW))))
        if len(set(ngrams)) == len(ngrams):
            return 0
        ngram_counts = Counter(ngrams)
        total = 0
        covered_end = 0
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                total += start + REPEAT_WINDOW - max(start, covered_end)
                covered_end = start + REPEAT_WINDOW
        return total

    @property
    def n_letter_words(self) -> int:
        """The number of words containing a character other than digits and punctuation."""
        return len(self.text.translate(None, _NON_LETTERS).split())

    @property
    def n_stutters(self) -> int:
        """The number of words identical to the preceding word."""
        return sum(map(eq, self.words, self.words[1:]))

    @property
    def n_top_word(self) -> int:
        """The number of occurrences of the most frequent word."""
        return max(Counter(self.words).values(), default=0)

    @property
    def n_bullet_lines(self) -> int:
        """The number of lines that start with a bullet marker."""
        return sum(line.lstrip().startswith(BULLETS) for line in self.lines)

    @property
    def n_cut_lines(self) -> int:
        """The number of lines that end in an ellipsis, typical of truncated previews."""
        return sum(line.rstrip().endswith(ELLIPSES) for line in self.lines)

    @property
    def n_insults(self) -> int:
        """The number of words that are in :data:`INSULTS`, ignoring case and punctuation."""
        normalized = self.text.lower().translate(None, _PUNCTUATION)
        return sum(map(INSULTS.__contains__, normalized.split()))


class QualityRule(NamedTuple):
    """A named predicate for rejecting a text. It must not depend on other rules running first."""

    name: str
    rejects: Callable[[TextMetrics], bool]


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

RULES = (
    QualityRule("too_short", lambda m: m.n_words < MIN_WORDS),
    QualityRule(
        "repeated_passages",
        lambda m: 100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words,
    ),
    QualityRule("repeated_lines", lambda m: m.n_dup_lines > 0.4 * len(m.lines)),
    QualityRule("stuttering", lambda m: m.n_stutters > 0.2 * m.n_words),
    QualityRule("one_word_dominates", lambda m: m.n_top_word > 0.3 * m.n_words),
    QualityRule("symbols", lambda m: m.n_symbols > 0.1 * m.n_words),
    QualityRule(
        "word_length", lambda m: not 3 * m.n_words <= m.word_chars <= 10 * m.n_words
    ),
    QualityRule("few_letters", lambda m: m.n_letter_words < 0.7 * m.n_words),
    QualityRule("shouting", lambda m: m.count(_UPPERCASE) > 0.3 * len(m.text)),
    QualityRule("only_bullets", lambda m: m.n_bullet_lines > 0.9 * len(m.lines)),
    QualityRule("cut_lines", lambda m: m.n_cut_lines > max(1, 0.3 * len(m.lines))),
    QualityRule("placeholder_text", lambda m: b"lorem ipsum" in m.text.lower()),
    QualityRule(
        "broken_encoding", lambda m: m.text.count("�".encode()) > 0.01 * len(m.text)
    ),
    QualityRule("insults", lambda m: m.n_insults >= max(2, 0.01 * m.n_words)),
)
