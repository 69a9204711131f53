"""Stages of the corpus pipeline on small tables.  The texts are made up."""

from __future__ import annotations

import os

import pytest
from odd_texts import ODD_TEXTS, documents

import corpus_pipeline
from tradewind.llm.language_codes import UNDETERMINED, any_language

#: Words of the kind that the made-up labels below mark as toxic.
RUDE = "you filthy scumbag shut up"


def texts(frame):
    return sorted((r.doc_id is not None, r.doc_id, r.text) for r in frame.collect())


def rows(*pairs):
    return [(i, t, "en", "a", len(t or "")) for i, t in pairs]


@pytest.fixture()
def labelled(spark, scratch_dir):
    words = ["tea", "cup", "river", "stone", "walk", "slow", "green", "road", "house", "light"]
    clean = [f"the {words[i % 10]} and the {words[(i // 10 + i) % 10]} near number {i}" for i in range(120)]
    pairs = [(i, t + (f" {RUDE}" if i % 3 == 0 else "")) for i, t in enumerate(clean)]
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i, _ in pairs], "doc_id bigint, quality int, toxic int").write.parquet(
        os.path.join(scratch_dir, "labels.parquet")
    )
    return pairs, scratch_dir


def test_toxic_texts_go_whatever_their_id(spark, labelled):
    pairs, folder = labelled
    added = [(500, "a plain walk by the river"), (500, f"stone {RUDE}"), (None, f"road {RUDE}"), (None, "the cup and the road near number 7"), (501, None)]
    kept = texts(corpus_pipeline.drop_toxic(spark, documents(spark, rows(*pairs, *added)), folder))
    assert not [t for _, _, t in kept if t and RUDE in t]
    assert {(500, "a plain walk by the river"), (None, "the cup and the road near number 7"), (501, None)} <= {(i, t) for _, i, t in kept}
    assert len(kept) == 80 + 3


def test_texts_stay_when_no_language_is_labelled(spark):
    texts = ["A plain sentence.", "Noch ein Satz.", "日本語", "12 + 34", " ", None]
    docs = documents(spark, [(i, t, None, "a", len(t or "")) for i, t in enumerate(texts)])
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]


def test_numerals_are_not_letters():
    for text in ("5²=25", "½ + ½", "Ⅷ", "①②"):
        assert any_language().decode(text)[0] == UNDETERMINED
    assert any_language().decode("5²=x")[0] != UNDETERMINED


def test_one_of_each_group_of_copies_stays(spark):
    long = "One long story about a river and the people who live on its banks in the north of the country. " * 20
    other = "Nothing in common with it: a recipe for soup with beans, carrots, two onions and some salt."
    docs = documents(spark, rows((1, long), (2, long), (2, long), (3, other), (3, "A third text that shares its id with the soup."), (None, long), (None, "Alone.")))
    kept = [(i, t) for _, i, t in texts(corpus_pipeline.drop_near_duplicates(spark, docs, ""))]
    assert sum(t == long for _, t in kept) == 1
    assert sorted(t for _, t in kept if t != long) == sorted([other, "A third text that shares its id with the soup.", "Alone."])


def test_secrets_are_hidden_and_nothing_else(spark):
    docs = documents(spark, rows((1, "the password: hunter2hunter2 is old"), (2, "no news"), (3, None)))
    kept = {r.doc_id: r for r in corpus_pipeline.hide_secrets(spark, docs, "").collect()}
    assert "hunter2" not in kept[1].text and kept[1].text.endswith(" is old") and kept[1].n_chars == len(kept[1].text)
    assert (kept[2].text, kept[3].text) == ("no news", None)


def test_whole_pipeline_takes_odd_rows(spark, labelled):
    pairs, folder = labelled
    documents(spark, rows(*pairs) + ODD_TEXTS).write.parquet(os.path.join(folder, "documents.parquet"))
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 1024").isEmpty()
    assert packed.where("doc_id = 1").count() == 1 and packed.where("doc_id = 0").isEmpty()
