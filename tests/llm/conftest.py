import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mark long, counts string, epoch int"


@pytest.fixture(scope="session")
def texts():
    """Made-up texts: prose of random words with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "", ",", ".\n"]) for _ in range(n))
    passage = prose(70).replace("\n", " ")
    base = [prose(rng.randint(30, 200)) for _ in range(25)]
    near = [t.replace(t.split()[9], "Changed", 1) for t in base[:8]]
    crowd = [" ".join([*base[9].split()[:-1], word]) for word in words[:30]]
    shared = [f"{prose(40)}\n{passage}\n{prose(30)}" for _ in range(4)]
    odd = [None, "", " \n\t", "one two", "ONE  two", "123 456 !!", "déjà vu ß 中文 🙂", "same line here\n" * 30, "x" * 50_000, prose(9000)]
    return base + base[:5] + [f" {base[3]}\n"] + near + crowd + shared + odd


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as documents, with null columns and extra columns whose names the operators use themselves."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "src1", "src9"][i % 3], None, i, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
