"""Small tables for the tests of text and vector jobs."""

from __future__ import annotations

DOC_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

#: Odd rows that every job must take: NULLs in any column, empty and blank texts,
#: repeated rows, a very long text and a very long word.
ODD_TEXTS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t ", None, "a", 4),
    (None, "A text without an id.", "en", None, 21),
    (4, "The same row twice.", "en", "a", 19),
    (4, "The same row twice.", "en", "a", 19),
    (5, "One sentence after another. " * 3000, "en", "b", 84000),
    (6, "x" * 30000, "en", "b", 30000),
    (7, "Füße, ça va? 日本語 😀 it's  two\n\nlines here <|endoftext|> 42", "fr", "b", 60),
    (8, "it's", "en", "b", 4),
]


def documents(spark, texts=ODD_TEXTS):
    rows = [t if isinstance(t, tuple) else (i, t, "en", "a", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)
