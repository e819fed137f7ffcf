import random

import pytest


SCHEMA = "doc_id long, text string, lang string, source string, component string, size int, row_key string, _mix_odds int"


def make_rows(seed: int = 3) -> list[tuple]:
    """Made-up documents: copies, edited copies, shared passages, repeats, and empty, null and very long texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij é", k=rng.randint(1, 7))).replace(" ", "x") for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, texts = prose(40), []
    for _ in range(25):
        text = prose(rng.randint(1, 200))
        edited = text.split(" ")
        edited[len(edited) // 2] = "CHANGED"
        texts += [text, text.upper() if rng.random() < 0.3 else text, " ".join(edited), f"{prose(30)}\n{passage} {prose(20)}"]
    texts += [None, "", " ", "\n\t", "one", "one", "a b c d", "A  b\tc d", "x " * 500, prose(20_000), "a" * 350, "ünï 中文 " * 30]
    rng.shuffle(texts)
    return [(i * 3, t, "en", rng.choice(["s1", "s2", None]), "c", 1, None, 5) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def rows():
    return make_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
