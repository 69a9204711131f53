"""Phrase mining against a brute-force count."""

from __future__ import annotations

import random
import re
from collections import Counter

from odd_texts import ODD_TEXTS, documents

from tradewind.llm import phrases


def brute_force(texts, top, max_words, min_count, contained_percent=80):
    counts, totals = Counter(), Counter()
    for lang, text in texts:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    inside = set()
    for (lang, *words), a in frequent.items():
        for k in range(2, len(words)):
            parts = [(lang, *words[i : i + k]) for i in range(len(words) - k + 1)]
            inside.update(p for p in parts if 100 * a >= contained_percent * frequent[p])
    found = {}
    for p, a in frequent.items():
        if p not in inside:
            cuts = [(counts[p[: k + 1]], counts[p[:1] + p[k + 1 :]]) for k in range(1, len(p) - 1)]
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            found.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    for lang, rows in found.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def check(spark, rows, **limits):
    found = phrases.collocations(documents(spark, rows), **limits).collect()
    assert sorted(map(tuple, found)) == sorted(brute_force([(r[2], r[1]) for r in rows], **limits))
    return found


def test_phrases_equal_a_brute_force_count(spark):
    draw = random.Random(5)
    words = ["red", "Tea", "cup", "ß", "日本", "don't", "x"]
    gaps = [" ", " ", " ", "\t ", ". ", "\n", " , "]
    texts = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60))) for _ in range(80)]
    # Phrases that occur only inside a longer one, and a third of all texts the same.
    texts += ["green tea house party. green tea house party"] * 40
    rows = [(i, t, draw.choice(["en", "de", None]), "a", 0) for i, t in enumerate(texts)]
    found = check(spark, rows, top=25, max_words=4, min_count=6)
    assert {r.lang for r in found} == {"en", "de", "und"}
    assert "green tea house" not in {r.phrase for r in found}


def test_odd_texts_and_none(spark):
    assert check(spark, ODD_TEXTS, top=10, max_words=3, min_count=2)
    assert not check(spark, [], top=10, max_words=4, min_count=1)
    assert not check(spark, [(1, None, None, None, None), (2, " .. ", "en", "a", 4)], top=10, max_words=4, min_count=1)


def test_rare_phrases_that_share_a_bit_are_still_counted_exactly(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BITS", 1 << 15)
    texts = [f"a{i % 40} b{i % 7} c{i % 3} d{i}" for i in range(600)]
    check(spark, [(i, t, "en", "a", 0) for i, t in enumerate(texts)], top=200, max_words=4, min_count=5)
