"""Spelling variants against a comparison of every two words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from playmart.llm import spelling

SCHEMA = "doc_id long, text string, word string"


def brute_force(texts: list[str | None], least_letters: int, least_n: int, ratio: int) -> dict:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = Counter(w.translate(lower) for t in texts if t for w in spelling.LETTERS.findall(t))
    words = {w: n for w, n in runs.items() if len(w) >= least_letters and n >= least_n}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    form, n_near = {}, {}
    for w in words:
        others = [o for o in words if near(w, o)]
        n_near[w] = len(others)
        best = min(others, key=lambda o: (-words[o], o), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, words[w], n_near[w], words.get(form[w]))
    return out


def made_up_texts(rng: random.Random) -> list[str | None]:
    """Invented words over few letters, so that many are near each other, with very uneven counts."""
    words = ["".join(rng.choices("abÀé", k=rng.randint(1, 7))) for _ in range(150)]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) ** 2 for i in range(150)], k=60)) for _ in range(40)]
    return [*texts, None, "", "12 ,.", "×÷ " + "b" * 5000 + " AB ab", texts[0]]


@pytest.mark.parametrize("block_words", [4096, 5])
def test_variants_equal_brute_force(spark, monkeypatch, block_words):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    texts = made_up_texts(random.Random(block_words))
    rows = spark.createDataFrame([(None if i % 9 == 0 else i % 20, t, "x") for i, t in enumerate(texts)], SCHEMA)
    got = spelling.group_variants(rows, least_letters=2, least_n=2, ratio=2).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == brute_force(texts, 2, 2, 2)
    assert len(got) == len({r.word for r in got})


def test_empty_table(spark):
    assert spelling.group_variants(spark.createDataFrame([], SCHEMA)).count() == 0
