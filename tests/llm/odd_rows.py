"""Documents made up for the tests: nulls, blanks, copies, shared passages, long texts."""

import random

from pyspark.sql import DataFrame, SparkSession

#: Extra columns have names that operators use themselves.
SCHEMA = "doc_id long, text string, source string, lang string, key long, n_words string, component_id string"
_SYLLABLES = "ka lo mi ru ten sha vor pli qué ßen".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(_SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


def texts() -> list[tuple[int | None, str | None]]:
    shared, other = prose(1, 70), prose(2, 64)
    rows = [
        (1, None), (2, ""), (3, " \t\n "), (4, "One"), (5, "two words"), (6, prose(3, 400)), (7, prose(3, 400)),
        (7, prose(3, 400)), (8, prose(4, 90) + "\n" + shared), (9, shared + "  " + other + " end"),
        (10, "start " + other.replace(" ", "\r\n", 5)), (11, shared[5:] + " " + other), (12, "la " * 300),
        (13, "la " * 260), (14, prose(3, 399) + " changed"), (15, prose(5, 9000) + " " + shared), (None, shared),
        (None, None), (16, "\x00 nul \x00" + shared), (17, prose(6, 49)), (18, prose(6, 49)), (19, prose(6, 50)),
        (20, prose(6, 50)), (-3, other),
    ]
    random.Random(9).shuffle(rows)
    return rows


def documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    rows = texts() if rows is None else rows
    full = [(i, t, None if n % 4 == 0 else f"s{n % 3}", "en" if n % 2 else None, n, "x", "y") for n, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA).repartition(3)
