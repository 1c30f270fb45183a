"""Text expressions: tokenizing, case mapping, literal replacement, regex tests.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never ship rows to Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of ASCII letters, digits and '_'; every other character,
# including accented, Greek, Cyrillic and CJK letters, separates words.
WORD_SEPARATOR = "[^A-Za-z0-9_]+"

# Characters U+0000 to U+0020 (controls and space), stripped from dictionary fields.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x21))

WordStep = Callable[[Column], Column]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text: Column | str, separator: str = WORD_SEPARATOR) -> Column:
    """Array of the non-empty pieces of ``text`` split at every separator run."""
    return F.filter(F.split(_col(text), separator), lambda piece: piece != F.lit(""))


def upper_words(word: Column) -> Column:
    """Upper-case with Spark's locale-independent full Unicode mapping."""
    return F.upper(word)


def lower_words(word: Column) -> Column:
    """Lower-case with Spark's locale-independent Unicode mapping."""
    return F.lower(word)


def replace_literal(search: str, replacement: str) -> WordStep:
    """Step replacing every literal occurrence of ``search`` (no regex meaning).

    An empty search string is rejected: it would otherwise be ignored silently.
    Commas and an empty replacement are allowed.
    """
    if search == "":
        raise ValueError("replace_literal needs a non-empty search string")

    def step(word: Column) -> Column:
        return F.replace(word, F.lit(search), F.lit(replacement))

    step.__name__ = f"replace_{search}_{replacement}"
    return step


def apply_steps(word: Column, steps: list[WordStep] | tuple[WordStep, ...]) -> Column:
    """Apply word steps in order, each seeing the previous step's result."""
    for step in steps:
        word = step(word)
    return word


def full_match(value: Column | str, pattern: str) -> Column:
    """True where ``pattern`` matches the whole value (Java regex, case-sensitive).

    ``\\A(?:...)\\z`` anchors the whole alternation and does not accept a
    trailing line break, unlike ``^...$``.
    """
    return _col(value).rlike(r"\A(?:" + pattern + r")\z")


def find(value: Column | str, pattern: str) -> Column:
    """True where ``pattern`` is found anywhere in the value; NULL stays NULL."""
    return _col(value).rlike(pattern)


def strip_control(value: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends (Spark's ``trim`` leaves tabs)."""
    return F.btrim(_col(value), F.lit(CONTROL_AND_SPACE))
