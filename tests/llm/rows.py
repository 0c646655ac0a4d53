"""Small documents made up for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, TEXT_ string, score string, row string, key string"
WORDS = "river stone market window paper garden silver morning quiet letter harbour engine winter colour bridge".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", ","]) for _ in range(n))


def documents(spark, texts, source=lambda i: f"s{i % 4}"):
    """Documents numbered from 0 with columns that clash with the operators' own names."""
    rows = [(i, t, "en", source(i), None if t is None else len(t), "x", "y", "z", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def odd_texts():
    """Null, empty, blank, tiny, repeated and very long texts, and some outside ASCII."""
    rng = random.Random(3)
    return [None, "", " \n\t ", "a", "A", prose(rng, 30), prose(rng, 30), "çà et là — ñandú 漢字 🙂🙂", "a  b\tc", "a b c",
            "a b c", None, prose(rng, 20_000), "x" * 30_000, "0" * 30_000, "1 " * 5_000]


class Groups:
    """Union-find whose groups are named by their smallest member."""

    def __init__(self, members):
        self.parent = {m: m for m in members}

    def find(self, x):
        while self.parent[x] != x:
            x = self.parent[x]
        return x

    def join(self, a, b):
        a, b = sorted((self.find(a), self.find(b)))
        self.parent[b] = a
