import random
from itertools import groupby
from operator import eq

import pytest

from scanlens.llm import line_templates
from scanlens.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    recurring_templates,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    has_extra_columns,
    generate_text,
)
from tests.support import assert_rows_equal, records


def word(seed: int) -> str:
    return generate_text(seed, 4).replace(" ", "")


def dropped_lines(spark, texts: list[str], **options) -> list[list[int]]:
    result = drop_recurring_lines(
        documents(spark, enumerate(texts)), report="dropped", **options
    )
    return [
        dropped for _, dropped in sorted(result.select("doc_id", "dropped").collect())
    ]


def test_drops_only_lines_matching_recurring_templates(spark):
    """Each case pairs a text with the indices of the lines expected to be dropped."""
    cases = []
    for n in range(200):
        lines = [
            generate_text(n + 1, 12),
            f"Posted by {word(n % 50)} in the forum {word(n % 7)} at 12:{n}",
            "",
            f"Posted by {generate_text(1000 + n, 7)}",
            "  All rights   reserved." if n % 2 else "All rights reserved.\r",
            f"{n} {n * n} {n / 7}",
        ]
        cases.append(("\n".join(lines), [1, 4]))
    cases += [
        (f"{generate_text(500, 30)} {word(n)} {generate_text(501, 30)}\n{word(n)}", [0])
        for n in range(3)
    ]
    cases += [
        (f"only two have this\nonly two have this\n{word(10 + n)}", [])
        for n in range(2)
    ]
    cases += [("exact copies\nkeep their lines", [])] * 5
    cases += [
        ("All rights reserved.", [0]),
        (f"{LONG_TEXT}\nAll rights reserved.\n", [0, 1]),
    ]
    rows = [(n, *case) for n, case in enumerate(cases)]
    rows += [(*row, [0] if row[1] == LONG_TEXT else []) for row in EDGE_CASE_ROWS]
    rows += [rows[0], (None, "All rights reserved.\nnameless", [0])]

    def remove_lines(text: str | None, dropped: list[int]) -> str | None:
        return text and "\n".join(
            line for index, line in enumerate(text.split("\n")) if index not in dropped
        )

    result = drop_recurring_lines(
        documents(spark, [row[:2] for row in rows], "dropped"), report="dropped"
    ).toArrow()
    assert_rows_equal(
        result.select(["doc_id", "text", "dropped"]),
        [(n, remove_lines(text, dropped), dropped) for n, text, dropped in rows],
    )
    assert has_extra_columns(records(result))


def test_long_passage_shared_by_two_documents_is_recurring(spark):
    passage = generate_text(1, 51)
    verses = "\n\n".join(generate_text(10 + n, 4) for n in range(13))
    texts = [f"one\n{passage}"] * 3 + [f"{passage}\ntwo"]
    texts += [f"{verses}\n{word(n)}\nshort by chance" for n in range(2)]
    assert (
        dropped_lines(spark, texts) == [[1]] * 3 + [[0]] + [list(range(0, 25, 2))] * 2
    )
    expected = [(passage, 2, 4)] + [(verse, 2, 2) for verse in verses.split("\n\n")]
    assert_rows_equal(recurring_templates(documents(spark, enumerate(texts))), expected)


@pytest.mark.parametrize("keep_first", [False, True])
def test_long_lines_with_random_edits_match_brute_force(spark, keep_first):
    rng, lines = random.Random(1), []
    for length in (10, 14, 15, 60, 200):
        max_edits = 3 * length // 10
        # Synthetic line groups: just within the similarity threshold, just outside it, and a mix of both.
        for group, edit_counts in {
            "in": [0, max_edits],
            "out": [0, max_edits + 1],
            "crowd": range(max_edits + 3),
        }.items():
            for count in edit_counts:
                changed = rng.sample(range(2, length), count)
                lines.append(
                    [group, "line"]
                    + [
                        word(n) + rng.choice("xy") * (n in changed)
                        for n in range(2, length)
                    ]
                )
    rng.shuffle(lines)

    def is_similar(left: list[str], right: list[str]) -> bool:
        same_leaf = (len(left), left[:2]) == (len(right), right[:2])
        return (
            same_leaf
            and left != right
            and 10 * sum(map(eq, left, right)) >= 7 * len(left)
        )

    expected = [
        (
            [0]
            if any(
                is_similar(line, other)
                for other in (lines[:n] if keep_first else lines)
            )
            else []
        )
        for n, line in enumerate(lines)
    ]
    assert (
        dropped_lines(spark, [" ".join(line) for line in lines], keep_first=keep_first)
        == expected
    )


def reference_dropped_lines(
    texts: list[str], tree: TemplateTree, keep_first: bool
) -> list[list[int]]:
    def tokenize(line: str) -> list[str]:
        masked = [
            "<*>" if set(token) & set("0123456789@/") else token
            for token in line.split()
        ]
        return masked if 3 * masked.count("<*>") <= 2 * len(masked) else line.split()

    def is_similar(left: list[str], right: list[str]) -> bool:
        return (len(left), left[:2]) == (len(right), right[:2]) and 10 * sum(
            map(eq, left, right)
        ) >= 7 * len(left)

    parsed = {
        text: {n: tokenize(line) for n, line in enumerate(text.split("\n")) if line}
        for text in texts
    }
    dropped = {text: [] for text in texts}
    for text, lines in parsed.items():
        matching_docs = {
            n: [
                doc
                for doc in parsed
                if any(is_similar(lines[n], other) for other in parsed[doc].values())
            ]
            for n in lines
        }
        for is_shared, span in groupby(
            lines, lambda n: len(matching_docs[n]) >= tree.min_documents
        ):
            span = list(span) if is_shared else []
            for n in span:
                evidence = sum(len(lines[i]) for i in span) + tree.document_weight * (
                    len(matching_docs[n]) - 1
                )
                if evidence >= tree.min_evidence and not (
                    keep_first and matching_docs[n][0] == text
                ):
                    dropped[text].append(n)
    return [dropped[text] for text in texts]


@pytest.mark.parametrize(
    ("tree", "keep_first"),
    [(TemplateTree(), False), (TemplateTree(min_documents=4, document_weight=2), True)],
)
def test_variable_length_lines_match_reference(spark, tree, keep_first):
    rng = random.Random(5)

    def random_line() -> str:
        return " ".join(
            rng.choices(
                ["a", "b", "c", "7", "42"], [8, 3, 2, 2, 1], k=rng.randrange(15)
            )
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 5))) for _ in range(250)
    ]
    expected = reference_dropped_lines(texts + texts[:20], tree, keep_first)
    assert 50 < sum(map(len, expected)) < 600
    assert (
        dropped_lines(spark, texts + texts[:20], tree=tree, keep_first=keep_first)
        == expected
    )


def test_comparisons_are_bounded_for_shared_prefixes_and_many_variants(
    spark, monkeypatch
):
    counts, original = [], line_templates._compared
    monkeypatch.setattr(
        line_templates,
        "_compared",
        lambda *args: counts.append(args[0].count()) or original(*args),
    )
    unrelated = [f"It is one of the {generate_text(n, 15)}" for n in range(2000)]
    variants = [
        f"Posted by {word(n % 50)} in the forum {word(n // 50)} at noon"
        for n in range(2000)
    ]
    assert dropped_lines(spark, unrelated + variants) == [[]] * 2000 + [[0]] * 2000
    assert sum(counts) < 10 * len(variants)


def test_keep_first_preserves_line_in_first_document_and_its_duplicates(spark):
    texts = [
        "one\nshared line",
        "two\nshared line",
        "three\nshared line",
        "one\nshared line",
    ]
    docs = documents(spark, enumerate(texts))
    result = drop_recurring_lines(docs, keep_first=True)
    assert result.columns == docs.columns
    assert_rows_equal(
        result.select("doc_id", "text"), enumerate([texts[0], "two", "three", texts[0]])
    )


def test_templates_are_reported_with_their_wildcards(spark):
    texts = [
        "user 7 logged in as ann\nBye",
        "Bye\nuser 12 logged in as bob",
        "user 3 signed on as cy",
        "user 4 logged in",
    ]
    templates = recurring_templates(
        documents(spark, enumerate(texts + texts[:1])), TemplateTree(min_evidence=0)
    )
    assert_rows_equal(templates, [("user <*> logged in as <*>", 2, 3), ("Bye", 2, 3)])


def test_empty_table(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []
