"""Synthetic test documents and plain Python reference implementations of the concepts the operators use."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import records

SCHEMA = "doc_id bigint, text string, source string"

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two\u00a0words, NUL\x00inside and \u2003wide space",
    "İstanbul ǅ ẞ 日本語のテキスト。 😀😀",
    "x" * 5000,
    "\n\n\nlines\r\n\r\nand gaps\n",
)


def generate_text(seed: Hashable, num_words: int, sentence_words: int = 10) -> str:
    """Generate one line of random words, ending each sentence with a period. Different seeds share no phrases."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("abcdefghilmnoprstuéñ", k=rng.randint(2, 12)))
        for _ in range(num_words)
    ]
    return " ".join(
        word + "." * (n % sentence_words == 0 or n == num_words)
        for n, word in enumerate(words, 1)
    )


def apply_random_edits(text: str, seed: Hashable, num_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words) or 1)
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(5)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return table(spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)])


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = SCHEMA
) -> DataFrame:
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def with_clashing_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns or require quoting."""
    clashing_columns = (
        "document",
        "document_key",
        "size",
        "rank",
        "a.b `c",
        *extra_columns,
    )
    return docs.selectExpr(
        "*",
        *(
            f"'mine' AS `{name.replace('`', '``')}`"
            for name in dict.fromkeys(clashing_columns)
        ),
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = records(df)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}
