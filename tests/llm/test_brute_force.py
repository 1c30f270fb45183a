"""Corpus operators against slow and plain versions of themselves. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from lexrec.llm.decontaminate import ItemIndex
from lexrec.llm.language import subword_counts, train
from lexrec.llm.secrets import KINDS, NoveltyMeter, find_secrets


def words(draw: random.Random, letters: str, count: int) -> list[str]:
    return ["".join(draw.choices(letters, k=draw.randrange(3, 7))) for _ in range(count)]


def grams(text: str | None, size: int) -> set[tuple[str, ...]]:
    found = (text or "").lower().split()
    return {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}


def test_benchmark_items_of_any_length():
    draw = random.Random(8)
    items = {f"i{n}": " ".join(words(draw, "abcdefgh", n)) for n in (1, 2, 3, 4, 5, 6, 9, 30, 200)}
    texts: list[str | None] = [None, "", "--", *items.values()]
    for _ in range(60):
        text = words(draw, "abcdefgh", draw.randrange(1, 3000))
        for item in draw.sample(list(items.values()), 2):
            part = item.upper().split()
            if draw.random() < 0.5:
                part[draw.randrange(len(part))] = "changed"
            at = draw.randrange(len(text) + 1)
            text[at:at] = part
        texts.append(" ".join(text))
    index = ItemIndex([(i, t.encode()) for i, t in items.items()], 5, 0.8)
    found = index.leaks([t if t is None else t.encode() for t in texts])
    for text, leaks in zip(texts, found):
        expected = set()
        for name, item in items.items():
            wanted = grams(item, min(5, len(item.split())))
            if len(wanted & grams(text, len(next(iter(wanted))))) >= 0.8 * len(wanted):
                expected.add(name)
        assert {x["item_id"] for x in leaks} == expected


def plain_secrets(text: str) -> list[tuple[int, str, int]]:
    """The pattern spans, by each pattern on its own."""
    assign = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), "assign", m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
    for kind, pattern, least in (("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)):
        spans += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if len(m[0]) >= least]
    return spans


def test_secret_patterns_and_novel_spans():
    # Invented values of the right form.
    parts = ["key ", "token: ", "Secret", "password = hunter22", "AKIA" + "Q7" * 9, "deadbeef" * 4, "q8Zr2LxV0pTn7YbK4mWc9EdH", " the ", "x" * 60, "é", "api_key='", "\n"]
    draw, meter, novel = random.Random(2), NoveltyMeter(), 0
    for _ in range(3000):
        text = "".join(draw.choices(parts, k=draw.randrange(25)))
        found = [(s, KINDS[k], e) for s, k, e in find_secrets(text, meter)]
        plain = plain_secrets(text)
        assert sorted(x for x in found if x[1] != "novel") == sorted(plain)
        extra = [x for x in found if x[1] == "novel"]
        assert all(e <= start or end <= s for start, _, end in extra for s, _, e in plain)
        novel += len(extra)
    assert novel > 100


@pytest.mark.parametrize("line", ["token: abcdefgh\n", "key ", "keyABCDEFGHIJKLMNOP"])
def test_secrets_of_very_long_texts(line):
    # A search that compares all spans with each other would take minutes here.
    find_secrets(line * 100_000, NoveltyMeter())


def test_texts_in_an_unknown_language_are_rejected():
    draw = random.Random(3)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "abcijklm"}
    texts = [(lang, " ".join(words(draw, letters[lang], draw.randrange(5, 300)))) for lang in letters for _ in range(150)]
    counts = {lang: np.array([subword_counts(t) for x, t in texts if x == lang]) for lang in letters}
    model = train(np.concatenate([counts["aa"][:100], counts["bb"][:100]]), np.repeat([0, 1], 100), ["aa", "bb"])

    def rejected(lang: str) -> float:
        rows = counts[lang][100:]
        best = model.probabilities(rows / rows.sum(axis=1, keepdims=True) @ model.scores).argmax(axis=1)
        return np.mean([model.is_strange(c, k) for c, k in zip(rows, best)])

    assert rejected("aa") <= 0.04 and rejected("bb") <= 0.04 and rejected("cc") >= 0.9


@pytest.mark.parametrize("text", [None, "", "12 !", "²", "① ⅷ"])
def test_numerals_are_no_letters(text):
    assert subword_counts(text) is None
