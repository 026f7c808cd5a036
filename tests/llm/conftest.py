import pytest

# Made-up rows with odd cases: nulls in every column, repeated rows, ties, blank and very long texts.
WORDS = "the river bends north past old mills where green barges wait for morning light and slow rain".split()


def sentence(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + k * (seed % 5 + 1) + k * k) % len(WORDS)] + str((seed * k) % 11) for k in range(n))


@pytest.fixture(scope="session")
def docs(spark):
    passage = sentence(3, 90)
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "short one"), (5, passage), (6, sentence(8, 40) + "\n" + passage + "\n" + sentence(9, 40)),
            (7, passage), (8, passage.replace(" ", "  ")), (9, sentence(11, 200)), (10, sentence(11, 199) + " changed"),
            (11, "same line here\nother\nsame line here"), (12, "Same Line here \nlast é日本"), (13, "x" * 70_000), (14, "a " * 30_000),
            (15, sentence(15, 60)), (15, sentence(15, 60)), (None, sentence(16, 30)), (None, None), (17, sentence(11, 200))]
    data = [(i, t, None if k % 4 == 0 else "en", k) for k, (i, t) in enumerate(rows)]
    # Extra columns whose names clash with those the operators use.
    return spark.createDataFrame(data, "doc_id long, text string, id string, version int").repartition(3)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(1, 18)] + [(None, 1, 1), (5, None, None)],
                                 "doc_id long, quality int, toxic int")
