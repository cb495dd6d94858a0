"""Small document tables for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", "   ", "!!! 123", "a", "one two", "\t tabs and\nlines \r\n", "naïve ßtraße İstanbul 😀 it's",
       "word " * 3000, "x" * 5000, "<|endoftext|> plain", "Café Σίσυφος don't stop-it"]


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(vocabulary):x}" for _ in range(words))


def documents(spark, seed: int = 5, n: int = 40):
    """Odd texts, exact and near copies, null and repeated ids, and a column named like results."""
    rng = random.Random(seed)
    texts = ODD + [prose(rng, rng.randrange(5, 120)) for _ in range(n)]
    texts += [texts[-1]] * 5 + [texts[-2].replace(" ", "  \n")] + [t + " end" for t in texts[-8:-4]]
    rows = [(i * 7 % 101, t, rng.choice(["en", "fr", None]), rng.choice(["web", "web", "books", None]), 1)
            for i, t in enumerate(texts)]
    rows += [rows[3], rows[-1], (None, texts[-1], None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
