"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from scanlens.storage import write_scratch_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    has_extra_columns,
    generate_text,
    make_documents_table,
)
from tests.support import records


def write_pipeline_inputs(
    input_dir,
    rows: list[tuple],
    toxicity_by_id: dict[int, int],
    benchmark_items: list[str],
) -> str:
    labels = {
        "doc_id": pa.array(toxicity_by_id, pa.int64()),
        "toxic": pa.array(toxicity_by_id.values(), pa.int32()),
    }
    pq.write_table(make_documents_table(rows), input_dir / "documents.parquet")
    pq.write_table(pa.table(labels), input_dir / "labels.parquet")
    pq.write_table(
        make_documents_table(enumerate(benchmark_items)).rename_columns(
            {"doc_id": "item_id"}
        ),
        input_dir / "benchmark.parquet",
    )
    return str(input_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    item = "\n".join(generate_text(800 + n, n) for n in (5, 20, 4))
    footer = "\nSubscribe to our newsletter"
    texts = {
        n: generate_text(n) + " zwurp" * (n % 5 == 0) + footer * (n % 5 == 1)
        for n in range(1, 101)
    }
    texts |= {101: texts[2], 102: texts[3].upper()} | {
        n: f"{generate_text(n)} {item} {generate_text(n + 9)}" for n in (103, 104, 105)
    }
    rows = [
        (n, text, "en", f"source {n % 2}") for n, text in texts.items()
    ] + EDGE_CASE_ROWS
    input_dir = write_pipeline_inputs(
        tmp_path, rows, {n: int(n % 5 == 0) for n in range(1, 71)}, [item]
    )

    docs, outputs = documents(spark, rows), []
    for _, stage in corpus_pipeline.STAGES:
        docs = write_scratch_table(stage(spark, docs, input_dir))
        outputs.append(records(docs))
    ids = [{row["doc_id"] for row in output} for output in outputs]
    assert {row[0] for row in rows} - ids[0] == set(range(5, 101, 5))
    assert ids[1] == ids[0] and [
        row["doc_id"] for row in outputs[1] if footer in (row["text"] or "")
    ] == [1]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in outputs[1]
        if row["text"] is not None
    )
    assert ids[1] - ids[2] == {101, 102, 902, 903} and len(outputs[2]) == len(ids[2])
    assert ids[2] - ids[3] == {103, 104, 105}
    assert ids[4] < ids[3] and len(outputs[4]) > len(ids[4])
    assert all(
        list(output[0]) == list(outputs[0][0]) for output in outputs[:4]
    ) and has_extra_columns(outputs[4])


def test_line_removal_does_not_mask_duplicates_or_contamination(spark, tmp_path):
    """After line removal, documents 2, 4 and 5 contain only unique lines, so their cleaned text would not be flagged."""
    body = "\n".join(generate_text(n, 400) for n in range(100, 110))
    item = f"{generate_text(1, 3)}\n{generate_text(2, 40)}"
    texts = {
        1: f"{body}\nfirst",
        2: f"{body}\nsecond",
        3: generate_text(3),
        6: f"{generate_text(6, 2000)}\n{generate_text(100, 400)}",
    }
    texts |= {n: f"{generate_text(n)} {item}" for n in (4, 5)}
    input_dir = write_pipeline_inputs(tmp_path, list(texts.items()), {}, [item])
    stages = dict(corpus_pipeline.STAGES)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:-1])
        assert {
            row.doc_id for row in corpus_pipeline.run(spark, input_dir).collect()
        } == {1, 3, 6}
    unrelated_docs = documents(spark, [(n, generate_text(50 + n)) for n in texts])
    assert stages["benchmark_decontamination"](
        spark, unrelated_docs, input_dir
    ).count() == len(texts)


def test_empty_tables(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_pipeline_inputs(tmp_path, [], {}, []))
    assert mixed.collect() == [] and mixed.columns == [
        *make_documents_table([]).column_names,
        "copy_no",
        "shuffle_key",
    ]
