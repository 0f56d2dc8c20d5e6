"""Small documents made up for the tests: repeats, near copies, blanks, NULLs and odd characters."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, source string, bucket string"


def odd_texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["river", "stone", "Blue", "42", "naïve", "été", "日本", "it's", "lamp", "the", "and", "of"]
    passage = " ".join(rng.choice(words) for _ in range(60))
    line = "Shared footer line of every page"
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 150))) for _ in range(25)]
    near = made[0].split() + passage.split()
    copies = [" ".join(w if n != k else "changed" for n, w in enumerate(near)) for k in range(10)]
    mixed = [f"{a}\n{line}\n{passage[k:]} {b}\n {line.upper()} " for k, (a, b) in enumerate(zip(made, made[5:]))]
    odd = [None, "", " \n\t ", "one", "a" * 300, "x y " * 90, "\n".join(["same line here"] * 4), made[1], made[1], "é" * 60]
    return made + copies + mixed + odd


def documents(spark: SparkSession, texts: list[str | None] | None = None) -> DataFrame:
    rows = [(n, t, None if n % 9 == 8 else f"host{n % 3}", "kept as it is") for n, t in enumerate(odd_texts() if texts is None else texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
