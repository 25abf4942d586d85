import random
import re

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from scanlens.functions.literals import constant_table
from scanlens.llm import url_filter
from tests.llm.corpus import has_extra_columns, with_extra_columns
from tests.support import assert_rows_equal, records


def run_url_filter(spark, urls: list, rules: list[tuple], **options):
    pages = with_extra_columns(
        constant_table(spark, [{"url": url} for url in urls], "url string"),
        "host",
        "verdict",
    )
    rule_rows = [dict(zip(("host", "path", "verdict"), rule)) for rule in rules]
    return url_filter.apply_url_rules(
        pages,
        constant_table(spark, rule_rows, "host string, path string, verdict string"),
        **options,
    )


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), parts[1]), parts[2])
        if parts
        else ("", "")
    )
    valid_rules = [
        (suffix.lower(), prefix or "", verdict)
        for suffix, prefix, verdict in rules
        if suffix and verdict
    ]
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for suffix, prefix, verdict in valid_rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("max_index_bytes", [10**6, 0], ids=["mapped", "joined"])
def test_verdicts_match_brute_force(spark, monkeypatch, max_index_bytes):
    monkeypatch.setattr(url_filter, "_SHARD_BYTES", 1000)
    rng = random.Random(4)

    def random_host() -> str:
        return ".".join(rng.choices(["a", "B", "ab", "é"], k=rng.randint(1, 3)))

    def random_path() -> str:
        return rng.choice(["", "/" + "".join(rng.choices("x/é", k=rng.randrange(4)))])

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(70)
    ]
    rules += [
        ("t", "/", "allow"),
        ("t", "/", "block"),
        ("u", "/xy", "block"),
        ("a.u", "/", "allow"),
        ("v", None, "block"),
    ]
    rules += [(None, "/", "block"), ("", "", "block"), ("w", "/", None), rules[0]]
    urls = [
        f"https://{random_host()}{random_path()}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(300)
    ]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "x://t/",
        "x://a.u/xy",
        "x://w/",
        "x://É",
        "x://nov",
        "x://v:80/",
        "x://v?y://t/",
    ]
    urls += [urls[0], "x://" + "a." * 2000 + "v/" + "x" * 100_000]
    result = run_url_filter(
        spark, urls, rules, max_index_bytes=max_index_bytes
    ).toArrow()
    assert_rows_equal(
        result.select(["url", "host", "path", "rule", "verdict"]),
        [reference_verdict(url, rules) for url in urls],
    )
    assert has_extra_columns(records(result))


def test_hash_collision_does_not_produce_false_match():
    digest = np.array([xxh64_intdigest(b"wanted", 42)] * 3, np.uint64).view(np.int64)
    shard = pa.record_batch({"digest": digest, "key": ["other", "wanted", "third"]})
    assert list(url_filter.lookup_entries([shard], ["wanted", "absent"])) == ["wanted"]
    assert url_filter.lookup_entries([shard.slice(0, 1)], ["wanted"]) == {}


def test_empty_tables(spark):
    assert_rows_equal(
        run_url_filter(spark, ["x://a/"], [], default="block").select(
            "rule", "verdict"
        ),
        [(None, "block")],
    )
    assert run_url_filter(spark, [], [("a", "/", "block")]).collect() == []
