import pytest
from pyspark.sql.functions import spark_partition_id

from scanlens.llm.frames import document_key
from scanlens.llm.neighbours import with_next_row
from scanlens.session import settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    has_extra_columns,
    get_ring_pairs,
)
from tests.support import MANY_PARTITIONS_CONF, assert_rows_equal, records

# Skewed keys: a third of the rows share one ID, and another third have a null ID.
LARGE_CORPUS = [
    ((None, 5, n**3 - 999)[n % 3], f"text {n}") for n in range(3000)
] + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    "rows",
    [LARGE_CORPUS, LARGE_CORPUS[:1] * 3, LARGE_CORPUS[:1], []],
    ids=["many", "repeated", "one", "none"],
)
def test_pairs_each_row_with_next_row(spark, rows):
    docs = documents(spark, rows, "_order", "_HOME", "_guest")
    with settings(spark, MANY_PARTITIONS_CONF):
        result = with_next_row(
            docs, document_key(), {"next_id": "doc_id", "next_text": "text"}
        ).toArrow()
    assert result.column_names == [
        *docs.columns,
        "next_id",
        "next_text",
    ] and has_extra_columns(records(result))
    assert_rows_equal(
        result.select(["doc_id", "text", "next_id", "next_text"]),
        [a + b for a, b in get_ring_pairs(rows)],
    )


def test_skewed_key_is_spread_across_partitions(spark):
    with settings(spark, MANY_PARTITIONS_CONF):
        paired = with_next_row(
            documents(spark, LARGE_CORPUS), document_key(), {"next_id": "doc_id"}
        )
        rows = (
            paired.withColumn("task", spark_partition_id())
            .select("doc_id", "next_id", "task")
            .collect()
        )
    assert len({row.task for row in rows if row.doc_id == 5}) >= 4
