"""Small test corpora. All words, addresses and numbers are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from skyledger.llm.tables import SCHEMAS
from tests.awkward import make_arrow_table
from tests.building import make_df

# Column names that the operators use internally or that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "text_hash",
    "node",
    "start",
    "unique",
    "lane",
    "lanes",
    "range_no",
    "left",
    "owner",
    "a.b c",
)


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "ka lo mi nu pe ra si to vu ze",
    small: str = "the of and to",
) -> str:
    """Generate random words of two to four syllables, mixed with stop words from ``small``."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        (
            rng.choice(small.split())
            if rng.random() < 0.3
            else "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(*data: tuple[int | None, str | None]) -> DataFrame:
    return make_df("doc_id bigint, text string", *data).repartition(3)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, duplicate texts, rows and ids, periodic text and a very long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (None, None),
        (None, generate_text(1, 90)),
        (None, generate_text(2, 90)),
        (4, generate_text(2, 90)),
        (5, generate_text(3, 90)),
        (5, generate_text(3, 90)),
        (6, generate_text(4, 90)),
        (6, generate_text(5, 90)),
        (-7, "Ünï 漢字 x \U0001f600 \x00 end"),
        (8, "again " * 700),
        (9, "y" * 5000),
        (10, generate_text(6, 220_000)),
    ]


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert result.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [("mine",) * len(CONFLICTING_COLUMNS)]


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to ``output_dir``. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(data) -> list[tuple]:
    """Sort rows in the same order as ``tests.building.rows``."""
    return sorted(
        map(tuple, data), key=lambda row: [(value is not None, value) for value in row]
    )
