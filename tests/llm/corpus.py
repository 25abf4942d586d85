"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_digest

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = "_key _VALUE _record _place _salt _source _law _count _first _matches _found _parts key a.b".split()


def generate_text(seed: int, num_words: int = 60, letters: str = "bdfgklmnprst") -> str:
    """Generate sentence-like text from random pseudo-words and an occasional "the"."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(
            rng.choice(letters) + rng.choice("aeiou") for _ in range(rng.randint(2, 4))
        )

    return " ".join(
        "the" if rng.random() < 0.2 else generate_word() for _ in range(num_words)
    )


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.getrandbits(32), 3).replace(" ", "")
    return " ".join(words)


LONG_TEXT = generate_text(0, 60_000)
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t"),
    (904, LONG_TEXT),
    (905, "twice"),
    (905, "twice"),
    (None, "no id"),
]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from tuples; omitted trailing columns are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Build a documents DataFrame, adding ``INTERNAL_COLUMN_NAMES`` and ``extra_cols`` to test for name collisions."""
    return with_extra_columns(
        spark.createDataFrame(make_documents_table(rows)), *extra_cols
    )


def with_extra_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*INTERNAL_COLUMN_NAMES, *extra_cols)),
    )


def has_extra_columns(rows: list[dict]) -> bool:
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def get_ring_pairs(rows: list[tuple]) -> list[tuple[tuple, tuple]]:
    """Pair each (id, text) with the next by descending document key, wrapping around. Spark hashes null to the seed."""

    def sort_key(row: tuple) -> tuple:
        doc_id, text = row
        text_hash = (
            42
            if text is None
            else int.from_bytes(xxh64_digest(text.encode(), 42), signed=True)
        )
        return doc_id is None, doc_id, text_hash

    sorted_rows = sorted(rows, key=sort_key, reverse=True)
    return list(zip(sorted_rows, sorted_rows[1:] + sorted_rows[:1]))


def find_connected_components(nodes: list, has_edge) -> list[int]:
    """Return the lowest node index in each node's connected component, by comparing all pairs."""
    labels = list(range(len(nodes)))
    for right in range(len(nodes)):
        merged_labels = {
            labels[left] for left in range(right) if has_edge(nodes[left], nodes[right])
        } | {right}
        labels = [
            min(merged_labels) if label in merged_labels else label for label in labels
        ]
    return labels
