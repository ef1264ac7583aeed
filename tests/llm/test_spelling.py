"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
import re
from collections import Counter

from spamsift.llm import spelling


def made_up_texts() -> list[str | None]:
    """Words over few letters and their misspellings, so that many are one edit apart; odd texts too."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(60)]
    weights = [600 if i % 5 == 0 else 1 for i in range(60)]
    for word, weight in zip(words[:60], weights[:60]):
        at = draw.randrange(len(word))
        words += [word[:at] + word[at + 1:], word[:at] + draw.choice("abÀ") + word[at:], word[:at] + "c" + word[at + 1:]]
        weights += [weight / 50 + 1, weight / 10, weight / 60 + 1]
    words += [words[60] + "y", words[60] + "z"]
    weights += [1, 1]
    texts = [" ".join(draw.choices(words, weights=weights, k=600)) for _ in range(100)]
    return [*texts, None, "", " 12 \n", "LONGER9longer", "x" * 30_000, "Ünder—ünder 漢字 longer", *["longer longes " * 3] * 4]


def plainly(texts: list[str | None], letters: int, times: int, ratio: int) -> set[tuple]:
    """What the operator returns, by comparing every two words."""
    small = {c: c.lower() for c in map(chr, range(65, 91))}
    found = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(str.maketrans(small))))
    words = {w: n for w, n in found.items() if len(w) >= letters and n >= times}

    def edits(word: str) -> set[str]:
        alphabet = set("".join(words))
        cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in alphabet}
                | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}

    near = {w: edits(w) & words.keys() for w in words if len(w) < 100} | {w: set() for w in words if len(w) >= 100}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-words[o], o), default=None)
        forms[word] = best if best and words[best] >= ratio * words[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {(w, forms[w], root(w), n, len(near[w]), words.get(forms[w])) for w, n in words.items()}


def test_spelling_variants_equal_a_comparison_of_all_words(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 7) for t in texts], "text string, n long")
    expected = plainly(texts, 6, 5, 5)
    assert sum(row[1] is not None for row in expected) > 20 and any(row[1] != row[2] and row[1] for row in expected)
    assert {tuple(row) for row in spelling.spelling_variants(docs).collect()} == expected
    monkeypatch.setattr(spelling, "TRIE_WORDS", 7)  # crowded cells are dealt over several tries
    monkeypatch.setattr(spelling, "COUNTED_WORDS", 10)
    assert {tuple(row) for row in spelling.spelling_variants(docs.repartition(5)).collect()} == expected


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0


def test_one_edit_apart():
    assert spelling.one_edit_apart("abcdef", "abxdef") and spelling.one_edit_apart("abcdef", "abcde")
    assert spelling.one_edit_apart("xabcdef", "abcdef")
    assert not any(spelling.one_edit_apart("abcdef", other) for other in ("abcdef", "bacdef", "abcd", "abcdexy"))
