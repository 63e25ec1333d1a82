"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.frames import make_df

SYLLABLES = ["ka", "lo", "mi", "tes", "ur", "ván", "ble", "on", "shi", "dra", "ß", "pe"]
WORDS = [
    "".join(parts) for count in (2, 3) for parts in product(SYLLABLES, repeat=count)
]

# Column names that the operators also use, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = """
    row place target shard slot score lang_pred kept keep_id group_size digest content listed node size leaks ids start
    words tie part a.b""".split()


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (-5, prose(1, 60)),
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r "),
    (4, "One"),
    (5, "one\n"),
    (6, "12 + 34 = 46"),
    (7, "日本語 🙂 ÄÖÜ nul\0byte <|endoftext|>  it's  \n\n done.\nNext,  "),
    (8, prose(2, 40_000)),
    (9, "x" * 20_000),
    (10, prose(3, 80)),
    (10, prose(3, 80)),
    (11, prose(3, 80).replace(" ", " \n")),
    (12, prose(4, 50)),
    (12, prose(5, 50)),
    (None, prose(1, 60)),
    (None, None),
    (2**62, prose(2, 30)),
]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    num_partitions: int = 3,
) -> DataFrame:
    """Build a repartitioned DataFrame of (id, text) rows, with a null ``lang`` column and colliding column names."""
    docs = make_df(spark, "doc_id BIGINT, text STRING", rows).repartition(
        num_partitions
    )
    return docs.withColumns(
        {
            "lang": lit(None).cast("string"),
            **dict.fromkeys(COLLIDING_COLUMN_NAMES, lit("theirs")),
        }
    )


def collect_ids_and_texts(docs: DataFrame) -> list[tuple[int | None, str | None]]:
    return [tuple(row) for row in docs.select("doc_id", "text").collect()]
