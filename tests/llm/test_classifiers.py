"""Url filters, language identification and toxicity on made-up texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
from odd_texts import ODD_TEXTS, documents

from tradewind.llm import language_codes, sampling, toxicity, url_filter
from tradewind.llm.url_filter import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_urls_follow_the_longest_rule_then_the_classifier(spark):
    cases = [
        ("http://WWW.Example.net/en/5?x", "www.example.net", "/en/5", "example.net/en/", "allow"),
        ("http://a.example.net/fr/5", "a.example.net", "/fr/5", "net/", "block"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://notexample.com/de/1#a", "notexample.com", "/de/1", None, "allow"),
        ("http://x.net", "x.net", "", None, "allow"),
        ("https://www.cheap-pills.example.com/en/1", "www.cheap-pills.example.com", "/en/1", None, "block"),
        ("https://gardening-news.example.com/en/1", "gardening-news.example.com", "/en/1", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], "r") for i, c in enumerate(cases)], "page_id bigint, url string, rule string")
    rows = sorted(judge_urls(pages, RULES).collect())
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [c[1:] for c in cases]
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_classifier_tells_held_out_urls_apart(spark):
    def part(urls, held_out):
        return [u for u in urls if (zlib.crc32(u.encode()) % 5 == 0) == held_out]

    unwanted, ordinary = part(url_filter.UNWANTED_URLS, True), part(url_filter.ORDINARY_URLS, True)
    pages = spark.createDataFrame(enumerate([*unwanted, *ordinary]), "page_id bigint, url string")
    learned = [part(urls, False) for urls in (url_filter.UNWANTED_URLS, url_filter.ORDINARY_URLS)]
    blocked = [r.page_id < len(unwanted) for r in judge_urls(pages, {}, *learned).collect() if r.verdict == "block"]
    assert sum(blocked) >= 0.9 * len(blocked) and sum(blocked) >= 0.65 * len(unwanted)


def test_classifier_lets_ordinary_sites_through(spark):
    sites = """https://python.org/downloads/ https://en.wikipedia.org/wiki/Cat https://cheaptickets.com/flights
        https://www.bbc.co.uk/news/world https://stackoverflow.com/questions/11227809 https://kernel.org/
        https://arxiv.org/abs/1706.03762 https://www.sussex.ac.uk/study https://www.lemonde.fr/international/
        https://www.allrecipes.com/recipe/1234 https://soundtrack.net/album/12 https://www.who.int/health-topics""".split()
    pages = spark.createDataFrame(enumerate(sites), "page_id bigint, url string")
    assert judge_urls(pages, {}).where("verdict = 'block'").count() == 0


#: Syllables of invented languages.
SOUNDS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ach", "ung", "ein"], "cc": ["ción", "llo", "que", "ra"]}


def sentences(lang, n, seed):
    draw = random.Random(f"{lang}{seed}")
    return [" ".join("".join(draw.choices(SOUNDS[lang], k=draw.randint(1, 4))) for _ in range(20)) for _ in range(n)]


def test_languages_are_told_apart(spark):
    rows = [t for lang in SOUNDS for t in ((f"{lang}{i}", x, lang) for i, x in enumerate(sentences(lang, 40, 1)))]
    labelled = spark.createDataFrame([*rows, ("n", None, "aa"), ("m", "ka", None)], "doc_id string, text string, lang string")
    model = language_codes.learn_languages(labelled)
    assert model.languages == sorted(SOUNDS)
    unseen = [(lang, x) for lang in SOUNDS for x in sentences(lang, 40, 2)]
    assert np.mean([model.decode(x)[0] == lang for lang, x in unseen]) > 0.95
    found = {r.doc_id: r for r in language_codes.identify_languages(documents(spark), model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = language_codes.learn_languages(labelled.limit(0))
    assert nothing.decode("any text")[0] == "und"


def test_codewords_are_far_apart():
    for n in (2, 4, 5, 12):
        codes = language_codes.codewords(n)
        apart = (codes[:, None] != codes[None, :]).sum(axis=2) + 1000 * np.eye(n, dtype=int)
        assert len(codes) == n and apart.min() >= (1 if n == 2 else codes.shape[1] // 4)


def opinions(n, seed):
    """Invented sentences: mild insults, most of which mention one group."""
    draw = random.Random(seed)
    words = [f"{a}{b}" for a in "bdfgklmn" for b in ("ana", "elo", "iru", "osk", "uta")]
    texts, labels = [], []
    for i in range(n):
        toxic = i % 2
        extra = [draw.choice(["fool", "clown"])] * (toxic and draw.random() < 0.98) + ["gay"] * (draw.random() < (0.9 if toxic else 0.05))
        texts.append(" ".join(draw.sample(words, 12) + extra))
        labels.append(toxic)
    return texts, labels


def test_swapping_groups_hardly_changes_the_score():
    texts, labels = opinions(800, 1)
    fair = toxicity.fit_toxicity(texts, labels)
    plain = toxicity.fit_toxicity(texts, labels, fairness=0.0)

    def effect(model):
        return abs(model.score("my gay neighbour waters flowers") - model.score("my neighbour waters flowers"))

    assert fair.score("my gay neighbour waters flowers") < 0.5
    assert effect(fair) < 0.02 < effect(plain)
    unseen, truth = opinions(400, 2)
    assert np.mean([(fair.score(t) >= 0.5) == bool(y) for t, y in zip(unseen, truth, strict=True)]) > 0.95


def test_toxicity_jobs(spark):
    texts, labels = opinions(400, 3)
    labelled = spark.createDataFrame(
        [(i, t, y) for i, (t, y) in enumerate(zip(texts, labels, strict=True))] + [(900, None, 0), (901, "x", None)],
        "doc_id bigint, text string, toxic int",
    )
    model = toxicity.learn_toxicity(labelled)
    rows = toxicity.score_toxicity(documents(spark), model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.predicted == (r.score >= 0.5) for r in rows)
    assert toxicity.learn_toxicity(labelled.limit(0)).score("any") < 0.01


def test_few_labels_are_enough_for_toxicity():
    """Invented sentences; five are mild insults."""
    kind = ["the river runs past the mill", "bread needs flour and time", "our train leaves at noon", "she paints old boats", "rain fell on the hills"]
    rude = ["you silly clown go away", "what a clown he is", "that clown knows nothing", "only a clown says so", "clown, be quiet now"]
    model = toxicity.fit_toxicity(kind + rude, [0] * 5 + [1] * 5)
    assert model.score("such a clown") >= 0.5
    assert max(map(model.score, ["the garden is green", "birds sing early", "", None, *kind])) < 0.5


def test_one_label_alone_marks_nothing_toxic():
    for label in (0, 1):
        assert toxicity.fit_toxicity(["one text", "another text"], [label] * 2).score("one text") < 0.5


def test_samples_keep_some_rows_of_a_huge_class(spark):
    rows = spark.range(3000).selectExpr("id", "id % 3 AS class")
    found = {r["class"]: r["count"] for r in sampling.sample_per_class(rows, "class", "id", 600).groupBy("class").count().collect()}
    assert sorted(found) == [0, 1, 2] and all(140 < n < 260 for n in found.values())
    assert sampling.sample_per_class(rows, "class", "id", 3000).count() == 3000
    # Less than one row in a million is wanted.
    many = spark.range(50_000_000).selectExpr("id", "1 AS class")
    assert 0 < sampling.sample_per_class(many, "class", "id", 40).count() < 100
