"""Test corpus builders. All texts, names, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df
from wickmill.llm.tables import TABLE_SCHEMAS

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni nu ma mi mu".split(),
    "bb": "sch ber ung ein lich ver ge zö heit ter".split(),
    "cc": "жо ле ры ва ня що ди пё ско ль".split(),
}
LONG_TEXT_WORD_COUNT = 120_000


def generate_text(word_count: int, seed: int = 0, lang: str = "aa") -> str:
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(f"{lang}{seed}")
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)) for _ in range(word_count)
    )
    return " ".join(map("".join, word_syllables))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``documents`` DataFrame from tuples of id, text and, optionally, language."""
    return create_df(spark, TABLE_SCHEMAS["documents"], rows).coalesce(2)


def make_edge_case_rows(text: str) -> list[tuple]:
    """Build edge cases: duplicate rows, a null id, a very long prefix, and null or blank texts."""
    long_text = f"{generate_text(LONG_TEXT_WORD_COUNT, seed=-1)}\n{text}"
    blank_rows = [(903, None), (904, ""), (905, " \n")]
    return [(901, text), (901, text), (None, text), (902, long_text), *blank_rows]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or temporary columns."""
    return df.withColumns(
        dict.fromkeys((*names, "row_key", "count"), lit("the caller's"))
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each id to its value or tuple of values, asserting that rows sharing an id match."""
    values_by_id = {}
    for row_id, *values in df.select(df.columns[0], *columns).collect():
        value = values[0] if len(values) == 1 else tuple(values)
        assert values_by_id.setdefault(row_id, value) == value
    return values_by_id
