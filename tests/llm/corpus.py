"""Synthetic text and small DataFrames for testing the corpus operators."""

import random
from collections.abc import Iterable

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from holdfast.runtime import create_small_df

_SYLLABLES = (
    "ba",
    "ke",
    "lo",
    "mi",
    "nu",
    "pa",
    "ré",
    "so",
    "tu",
    "vi",
    "zä",
    "do",
    "fe",
    "gi",
    "ho",
    "ju",
)

# Tokenization edge cases: whitespace runs, contractions, non-Latin scripts, special tokens and repeated sequences.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "a",
    "  two  spaces   before, after  wide 　 and at the end  ",
    "it's they're we've I'm you'll he'd don't 'tis ''s ' s IT'S '",
    "s begins where an apostrophe ended 'l",
    "l",
    "日本語のテキスト、한국어, Ελληνικά и русский. é ½ ٣٤ 👩‍👩‍👧 \x00\x1c\x85",
    "before<|endoftext|> after <|endoftext|><|endoftext|>'s <|endof",
    "text|>",
    "a" * 1001 + " " + "ab" * 500 + "=" * 333 + "1234567890" * 30,
)


def words(count: int, seed: int) -> list[str]:
    """Generate random synthetic words, most of them distinct."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(n_words: int, seed: int) -> str:
    return " ".join(words(n_words, seed))


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str, partitions: int = 2
) -> DataFrame:
    return create_small_df(spark, rows, schema).repartition(partitions)


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    partitions: int = 2,
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string", partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those an operator creates."""
    return df.withColumns(dict.fromkeys(names, lit("not the operator's")))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering the edge-case texts, a very long text, a duplicate row and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (100, make_text(60_000, seed=1)),
        (101, "twice"),
        (101, "twice"),
        (None, "no id"),
    ]


def sorted_tuples(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


# Generate short texts from fragments that exercise pre-tokenization and BPE merge edge cases.
_FRAGMENTS = (*" \n\t\xa0　'sdtl1½.é語😀", "re", "ve", "aa", "the", "<|endoftext|>")
tricky_texts = st.lists(
    st.text() | st.lists(st.sampled_from(_FRAGMENTS), max_size=25).map("".join),
    max_size=5,
)

# Placeholder words for toxic terms.
INSULTS = ("grub", "snark", "blight", "ölk", "wretch", "dolt")


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    all_words = words(rng.randint(20, 200), seed) + rng.choices(INSULTS, k=4)
    return " ".join(rng.sample(all_words, len(all_words)))
