import random
import re
from itertools import pairwise
from zlib import crc32

import pytest
from pyspark.sql.functions import col, expr, floor

from scanlens.llm import spot_signatures as matching
from scanlens.llm.spot_signatures import (
    ANCHORS,
    FUNCTION_WORDS,
    fingerprint,
    fingerprint_documents,
    length_partition,
    thresholded_jaccard,
    matching_groups,
    spot_signatures,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    apply_random_edits,
    has_extra_columns,
    get_ring_pairs,
    generate_text,
)
from tests.support import assert_rows_equal, records


def plain_signatures(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    stopwords = {*ANCHORS, *FUNCTION_WORDS}
    anchored = {
        (
            word,
            *[token for token in words[pos + 1 : pos + 60] if token not in stopwords][
                :4
            ],
        )
        for pos, word in enumerate(words)
        if word in ANCHORS
    }
    anchored = {signature for signature in anchored if len(signature) > 1}
    for prev_anchor, next_anchor in pairwise(
        [-1, *(pos for pos, word in enumerate(words) if word in ANCHORS), len(words)]
    ):
        gap = (
            range(prev_anchor + 1, next_anchor)
            if next_anchor - prev_anchor > 64
            else []
        )
        anchored |= {
            tuple(words[pos : pos + 5])
            for pos in gap
            if crc32(words[pos].encode()) % 4 == 0
        }
    unanchored = {
        tuple(words[pos : pos + 5]) for pos, _ in enumerate(words[:-4] or words[:1])
    }
    return anchored or unanchored or {text or ""}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / (len(left) + len(right) - len(left & right))


def test_signature_similarity_matches_reference_jaccard(spark):
    article = generate_text(1, 200)
    footer = " This is the footer of our site"
    unanchored_texts = [generate_text(seed, 600).replace("the ", "") for seed in (2, 3)]
    pairs = [
        (article, f"Home | Shop | Login\n{article.upper()}"),
        (article, apply_random_edits(article, 20, 1)),
        (article, article[:300]),
        ("The cat of a king sat, purring", "the cat king sat purring; a king sat"),
        ("no anchors here at all whatsoever", "no anchors here at all today"),
        (LONG_TEXT.replace("the ", "") * 4, article.replace("the ", "")),
        (None, ""),
        ("?!", "!?"),
        ("one thing, plan a.", "quite another, vitamin a."),
        (unanchored_texts[0] + footer, unanchored_texts[1] + footer),
        (unanchored_texts[0] + footer, unanchored_texts[0]),
    ]
    signatures = (
        documents(spark, [(0, *pair) for pair in pairs])
        .select(spot_signatures("text"), spot_signatures("lang"))
        .toDF("a", "b")
    )
    actual = signatures.select(
        thresholded_jaccard("a", "b"),
        thresholded_jaccard("a", "b", 0.5),
        fingerprint("a") == fingerprint("b"),
    ).collect()
    expected = [jaccard(*map(plain_signatures, pair)) for pair in pairs]
    assert (
        actual == [(score, score * (score >= 0.5), score == 1) for score in expected]
        and expected[0] == 1
    )
    assert expected[-3] == 0 and expected[-2] < 0.05 and expected[-1] > 0.9


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_sizes_within_threshold_map_to_same_or_adjacent_partitions(spark, threshold):
    partitions = [
        length_partition(size, threshold)
        for size in (col("id"), floor(col("id") / threshold))
    ]
    assert spark.range(1, 50_000).filter(partitions[1] - partitions[0] > 1).isEmpty()


def test_groups_match_brute_force(spark):
    shared_prefix = generate_text(99, 90)
    texts = [
        apply_random_edits(
            f"{shared_prefix} {generate_text(n % 5, 20 + n % 7)}", n % 4, n
        )
        for n in range(90)
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    group_indices = find_connected_components(
        [plain_signatures(text) for _, text in rows],
        lambda *pair: jaccard(*pair) >= 0.8,
    )
    assert 15 < len(set(group_indices)) < 80
    groups = matching_groups(documents(spark, rows, "node", "signatures"))
    assert_rows_equal(
        groups,
        [(doc_id, rows[group][0]) for (doc_id, _), group in zip(rows, group_indices)],
    )


def test_large_buckets_are_grouped_exactly_with_bounded_comparisons(spark, monkeypatch):
    """Each integer in a set maps to one signature."""
    rng = random.Random(3)
    # One profile per case: sets that match each other, sets that match only a smaller set, and sets with no matches.
    sets = [{*range(20), 1000 + n} for n in range(300)]
    sets += [{*range(100, 108), 2000 + n, 3000 + n} for n in range(50)] + [
        set(range(100, 108))
    ]
    sets += [{*range(200, 208), 4000 + n, 5000 + n} for n in range(50)]
    # Two large clusters of distinct profiles that share their rarest signature, plus random sets near the threshold.
    for start in (300, 400):
        sets += [
            {*rng.sample(range(start, start + 30), 28), 999 if n % 3 == 0 else start}
            for n in range(300)
        ]
    sets += [set(rng.sample(range(500, 516), rng.randint(8, 10))) for _ in range(150)]
    group_indices = find_connected_components(sets, lambda *pair: jaccard(*pair) >= 0.8)

    counts, original = [], matching._verified
    monkeypatch.setattr(
        matching,
        "_verified",
        lambda *args: counts.append(args[0].count()) or original(*args),
    )
    texts = [
        " ".join(f"the w{number} xa xb xc" for number in numbers) for numbers in sets
    ]
    assert_rows_equal(
        matching_groups(documents(spark, enumerate(texts))), enumerate(group_indices)
    )
    assert group_indices[300:402] == [300] * 51 + list(range(351, 402)) and sum(
        counts
    ) < 10 * len(sets)


def test_cluster_just_below_threshold_yields_no_candidates(spark):
    """Each set has 17 of 30 shared signatures and 3 unique ones, so no pair reaches a Jaccard similarity of 0.8."""
    rng = random.Random(4)
    rows = [
        (str(n).encode(), 20, sorted(rng.sample(range(30), 17))) for n in range(500)
    ]
    index = matching._build_prefix_index(
        spark.createDataFrame(rows, "node binary, size int, shared array<bigint>"), 0.8
    )
    assert (
        index.count() == 4 * len(rows)
        and matching._with_bucket_representative(index, 0.8)[0].isEmpty()
    )


def test_computes_revision_similarity_next_row_similarity_and_groups(spark, capsys):
    rows = [
        (n * n - 99, apply_random_edits(generate_text(n // 4, 150), n % 4 * 2, n))
        for n in range(40)
    ]
    rows += [
        (7, generate_text(50)),
        (7, generate_text(51)),
        (7, None),
        *EDGE_CASE_ROWS,
        (None, generate_text(0, 150)),
    ]
    pairs = get_ring_pairs(rows)[::-1]
    signature_sets = [plain_signatures(text) for (_, text), _ in pairs]
    group_indices = find_connected_components(
        signature_sets, lambda *pair: jaccard(*pair) >= 0.8
    )
    assert 15 < len(set(group_indices)) < 45
    expected = [
        (
            doc_id,
            next_id,
            pairs[group][0][0],
            *(
                jaccard(signatures, plain_signatures(other))
                for other in (next_text, (text or "")[9:])
            ),
        )
        for ((doc_id, text), (next_id, next_text)), signatures, group in zip(
            pairs, signature_sets, group_indices
        )
    ]
    docs = documents(
        spark,
        rows,
        "Signatures",
        "group_id",
        "set_id",
        "_set_id",
        "_group",
        "_following",
        "near_next",
    )
    result = fingerprint_documents(
        docs.withColumn("draft", expr("substring(text, 10)")), revision="draft"
    )
    actual = result.toArrow()
    assert_rows_equal(
        actual.select(["doc_id", "next_id", "group_id", "near_next", "near_revised"]),
        expected,
    )
    assert has_extra_columns(records(actual)) and not {"text", "draft"} & set(
        actual.column_names
    )
    result.explain()
    assert "Python" not in capsys.readouterr().out


def test_empty_table(spark):
    assert matching_groups(documents(spark, [])).collect() == []
    assert fingerprint_documents(documents(spark, [])).collect() == []
