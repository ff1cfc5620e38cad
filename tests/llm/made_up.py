"""Small, fully synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowsieve.frames import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row kept text_key listed_id group_size fingerprint score ids start origin page copies token host item_id n_tokens"
).split()
SYLLABLES = {
    "ka": ["ka", "ki", "ta", "mo", "nu", "ha"],
    "schr": ["sch", "ung", "pf", "ei", "ö", "rn"],
    "ru": ["да", "ни", "ко", "ст", "ов", "же"],
}
EDGE_CASE_FRAGMENTS = [
    *("'s", "'t", "'re", "'ve", "'m", "'ll", "'d", "'", "'S", "r", "e", "l"),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        " ",
        "　",
        "\x00",
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endof", "text|>"),
    *(
        "the",
        "Tokenization",
        "İ",
        "ΟΔΟΣ",
        "é",
        "J̌",
        "日本語",
        "😀",
        "12",
        "½",
        "!?",
        ".",
        "aaaaaaaa",
    ),
]

edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=60
).map("".join)


def generate_text(seed: object, num_words: int, language: str = "ka") -> str:
    rng = random.Random(f"{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and IDs, and boundary IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (None, generate_text("nameless", 30)),
        (None, None),
        (4, generate_text("twice", 40)),
        (4, generate_text("twice", 40)),
        (4, generate_text("same id", 40)),
        (-(2**63), "".join(EDGE_CASE_FRAGMENTS)),
        (2**63 - 1, generate_text("long", 45_000) + " Released under the MIT License."),
        (5, "x" * 20_000),
        (6, "1234 ?!"),
    ]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_corpus(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, with extra columns to check that operators handle name collisions."""
    return add_conflicting_columns(create_local_dataframe(spark, rows, schema))


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
