import random

import pytest


@pytest.fixture(scope="session")
def words():
    """Made-up text: n random words, the same for the same seed."""
    def make(seed: int, n: int, letters: str = "abcdefghij") -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))
    return make


@pytest.fixture(scope="session")
def documents(spark):
    def make(texts: list, ids: list | None = None, **more):
        """Documents with a column that clashes with names used inside the operators."""
        rows = [(i, t, "en", "s", None if t is None else len(t), 7) for i, t in zip(ids or range(len(texts)), texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, hits int")
    return make
