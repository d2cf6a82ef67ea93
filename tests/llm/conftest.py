"""A small made-up corpus with every odd case the operators must stand."""

import random

import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "doc string, mark string, places string, size string, limits string, kept string, value string")


def made_up_texts() -> list[tuple]:
    """(doc_id, text, lang, source): copies, near copies, shared passages, empty, null and very long texts."""
    rng = random.Random(5)
    vocabulary = ["the", "of", "and", "die", "le"] + ["".join(rng.choices("abcdeéß", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(n):
        return "".join(w + rng.choice([" ", " ", " ", "  ", "\n", ". "]) for w in rng.choices(vocabulary, k=n))

    shared, base = prose(60), prose(300)
    near = base.split(" ")
    near[40] = "changed"
    texts = [base, base, " ".join(near), base.upper(), shared + prose(80), prose(90) + shared + prose(40), shared,
             None, "", " \n\t ", "one", "one two three", "Und " * 200, "a" * 3000, prose(5000), prose(70), "it's 5 o'clock 😀 北京"]
    texts += [prose(rng.randint(55, 140)) + "\nRead more about us here.\n" + prose(20) for _ in range(12)]
    rows = [(3 * i + 1, t, rng.choice(["en", "fr"]), rng.choice(["a", "b"])) for i, t in enumerate(texts)]
    return rows + [(2, base, None, None), (2, base, None, None), (None, shared, "en", None), (500, None, None, "c")]


@pytest.fixture(scope="session")
def rows():
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame([(*r, 0, *["x"] * 7) for r in rows], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
