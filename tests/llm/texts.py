"""Rows that several tests use. All texts are made up for these tests."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("score", T.StringType()),
])


def prose(seed: int, n: int, words: str = "stone river lamp green walks under seven quiet birds over cold bridge and then sings of old towns") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(words.split()) + pick.choice(["", "", "er", "s", "ing"]) for _ in range(n))


#: Nulls, blanks, odd characters, no white space, and many repeats.
ODD = [None, "", " \t\n ", "!!! ... ---", "Ünïcode ñandú\x0bword\x1cword\xa0word", "a" * 5000, "word " * 3000, "日本語のテキスト", "x\n\nx\n x\nx", "a b c a b c d a b"]


def frame(spark, texts, lang="en"):
    """Documents numbered from 0, with a column that clashes with names which operators use."""
    return spark.createDataFrame([(i, t, lang, "src", "kept") for i, t in enumerate(texts)], SCHEMA)
