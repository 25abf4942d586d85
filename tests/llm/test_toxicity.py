"""Tests for toxicity scoring. The toxic words are synthetic placeholders."""

import random

import numpy as np
import pyarrow as pa
import pytest

from scanlens.llm import tokens, toxicity
from scanlens.llm.toxicity import drop_toxic, score_severity, train_severity_model
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    has_extra_columns,
    generate_text,
)
from tests.support import records

TOXIC_WORDS_BY_GRADE = {
    0: [""],
    1: ["zwurp", "qyxel"],
    2: ["vrozzly", "jyxxon"],
    5: ["xzarghoul", "wyqqat"],
}


def make_graded_rows(doc_ids: range) -> list[tuple[int, str, int]]:
    rng = random.Random(doc_ids.start)
    grades = {n: rng.choice([0, 0, 0, 1, 2, 5]) for n in doc_ids}
    return [
        (
            n,
            f"{generate_text(n, 20)} {rng.choice(TOXIC_WORDS_BY_GRADE[grade])} {generate_text(-n, 20)}",
            grade,
        )
        for n, grade in grades.items()
    ]


def labels(spark, rows):
    schema = pa.schema({"doc_id": "int64", "grade": "int32"})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = make_graded_rows(range(600))
    edge_case_labels = [(None, 5), (3, None), (77777, 1), (5, 0)]
    texts = [(n, text) for n, text, _ in rows]
    return train_severity_model(
        documents(spark, texts + texts[:3] + EDGE_CASE_ROWS),
        labels(spark, [(n, g) for n, _, g in rows] + edge_case_labels + [(901, 0)]),
    )


def test_predicts_grade_and_severity_on_held_out_texts(model):
    _, texts, grades = zip(*make_graded_rows(range(1000, 1300)))
    predicted = model.predict(pa.array(texts))
    assert np.mean(predicted.field("grade").to_numpy() == grades) >= 0.98
    assert np.abs(predicted.field("severity").to_numpy() - grades).mean() < 0.15
    assert list(model.grades) == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()


def test_detects_toxic_word_regardless_of_case_punctuation_or_position(model):
    lowercase, uppercase, in_long_text = model.predict(
        pa.array(["xzarghoul", "XZARGHOUL!!", f"{LONG_TEXT} xzarghoul"])
    ).to_pylist()
    assert (
        lowercase == uppercase and lowercase["grade"] == 5 and in_long_text["grade"] > 0
    )


def test_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_ROWS[:3], *EDGE_CASE_ROWS[4:], (906, "you wyqqat")],
        "severity",
    )
    scored = records(score_severity(docs, model))
    assert [row["grade"] for row in scored] == [0] * 6 + [5] and scored[0][
        "severity"
    ] == scored[1]["severity"]
    assert (
        has_extra_columns(scored)
        and records(drop_toxic(docs, model)) == records(docs)[:-1]
    )
    assert score_severity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("given", "max_examples", "expected"),
    [([], 9, {0}), ([(1, 2)], 9, {2}), ([(1, 1), (2, 3)], 1, {1, 3})],
)
def test_empty_or_single_grade_sample_yields_constant_model(
    spark, given, max_examples, expected
):
    constant_model = train_severity_model(
        documents(spark, [(1, "a"), (2, "b")]), labels(spark, given), max_examples
    )
    (severity,) = set(
        constant_model.predict(pa.array(["a", "b", None])).field("severity").to_pylist()
    )
    assert severity in expected


def test_tie_resolves_to_lower_grade_without_informative_features(spark):
    tied_model = train_severity_model(
        documents(spark, [(1, "same"), (2, "same")]), labels(spark, [(1, 0), (2, 1)])
    )
    assert tied_model.predict(pa.array(["same"])).to_pylist() == [
        {"severity": 0.5, "grade": 0}
    ]


def test_fit_matches_reference_gradient_descent(spark):
    rng = np.random.default_rng(1)
    words = np.array(["ab", "cd", "ef"])
    features = rng.random((500, 3)) < 0.4
    grades = np.digitize(
        features @ [3.0, 2.0, -2.0] + rng.logistic(size=500), [0.5, 2.5]
    )
    texts = [" ".join(words[row]) for row in features]
    fitted_model = train_severity_model(
        documents(spark, enumerate(texts)),
        labels(spark, enumerate(grades)),
        penalty=0.25,
    )

    def predict_proba(params: np.ndarray) -> np.ndarray:
        return np.diff(
            1 / (1 + np.exp((features @ params[:3])[:, None] - params[3:])),
            prepend=0,
            append=1,
        )

    def loss(params: np.ndarray) -> float:
        return (
            -np.log(predict_proba(params)[np.arange(500), grades]).sum()
            + 0.25 * np.abs(params[:3]).sum()
        )

    params = np.array([0.0, 0.0, 0.0, 0.0, 1.0])
    for _ in range(500):
        params -= (
            0.004
            * np.array(
                [loss(params + step) - loss(params - step) for step in np.eye(5) * 1e-5]
            )
            / 2e-5
        )
    predicted = fitted_model.predict(pa.array(texts)).field("severity").to_numpy()
    assert predicted == pytest.approx(predict_proba(params) @ [0, 1, 2], abs=0.01)


def test_feature_selection_keeps_all_informative_features(spark):
    toxic_text = " ".join(f"insult{n}" for n in range(20_000))
    examples = documents(spark, [(1, toxic_text)] * 2 + [(0, "kind")] * 30).selectExpr(
        "int(doc_id) AS grade", "text"
    )
    assert len(toxicity._select_features(examples, {0: 30, 1: 2})) > 20_000


def test_chunk_size_does_not_affect_scores(model, monkeypatch):
    texts = pa.array([text for _, text, _ in make_graded_rows(range(50))])
    baseline = model.predict(texts)
    monkeypatch.setattr(tokens, "_CHUNK_BYTES", 20)
    assert model.predict(texts) == baseline
