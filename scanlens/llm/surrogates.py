"""Replace PII with realistic surrogates, using only DataFrame functions.

A surrogate preserves the kind, layout, letter case and script of the original; names also preserve gender, and
card and account numbers get valid check digits. It is derived from a keyed hash, so it cannot be linked to the
original without the key. Across the corpus, all spellings of a value map to the same surrogate, and distinct
values map to distinct surrogates. Intermediate tables store keyed hashes and layouts, never the raw values.
"""

import hmac
import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    element_at,
    explode,
    expr,
    floor,
    format_string,
    inline,
    isnull,
    least,
    left,
    length,
    lit,
    lower,
    nvl,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    rtrim,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from scanlens.functions.arrays import let
from scanlens.functions.literals import constant
from scanlens.llm.frames import join_by_document_key, document_key
from scanlens.llm.personal_data import (
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    IS_NAME,
    PII_KINDS,
    TITLES,
    GivenNames,
    PiiKind,
    mention_pattern,
)
from scanlens.operators.joins import find_hot_keys, salted_join, union_all
from scanlens.operators.numbering import with_position
from scanlens.operators.partitioning import repartition_without_coalescing
from scanlens.storage import write_scratch_table

# A template has one of these markers per generated character. Words alternate between consonants and vowels.
_ALPHABETS = {
    "9": [string.digits],
    "n": ["123456789"],
    "1": ["1"],
    "h": ["abcdef"],
    "a": [string.ascii_lowercase],
    "l": ["bcdfghjklmnprstvwz", "aeiou"],
    "c": ["бвгдзклмнпрстфхч", "аеиоу"],
    "g": ["βγδζθκλμνπρτφχ", "αειου"],
    "r": ["بتجحدرزسشصعفقكلمنه", "اوي"],
    "b": ["אבגדהוזחטיכלמנסעפצקרשת"],
    "d": ["कखगचजटडतदनपबमयरलवशसह"],
    "t": ["กขคงจชดตทนบปพมยรลวสห"],
    "k": ["あいうえおかきくけこさしすせそたちつてとなにぬねのまみむめも"],
    "q": ["アイウエオカキクケコサシスセソタチツテトナニヌネノマミムメモ"],
    "o": ["김이박최정강조윤장임민서지수현준영우진하은"],
    "z": [
        "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗伟芳娜敏静丽强磊军洋勇艳杰娟涛明超秀霞平"
    ],
}
_SCRIPTS = {
    "c": r"\p{IsCyrillic}",
    "g": r"\p{IsGreek}",
    "r": r"\p{IsArabic}",
    "b": r"\p{IsHebrew}",
    "d": r"\p{IsDevanagari}",
    "t": r"\p{IsThai}",
    "k": r"\p{IsHiragana}",
    "q": r"\p{IsKatakana}",
    "o": r"\p{IsHangul}",
    "z": r"\p{IsHan}",
}
_FAMILY_NAME = PiiKind(
    "family_name", "", r"[\p{L}'’]{2,}?", f"(?iu:{'|'.join(GENDERED_ENDINGS)})?[ -]?"
)
# For these kinds, separators are only formatting and are ignored when comparing values.
_NUMBER_KINDS = ("phone", "card", "iban", "national_id")

_FORMAT_COLUMNS = ["kind", "issuer", "ending", "template"]
# Each entity uses two values: its own and a surrogate. At this capacity ratio, 75% of candidates are collision-free.
_MIN_CAPACITY_RATIO = 8
_VALUES_PER_ROW = 4096


def _keyed_hash(key: str, *parts: Column | str) -> Column:
    """Compute an HMAC-style nested SHA-256 with two keys derived from ``key``, truncated to 128 bits."""
    inner, outer = (
        lit(hmac.digest(key.encode(), label, "sha256").hex())
        for label in (b"inner", b"outer")
    )
    return unhex(
        substring(
            sha2(concat(outer, sha2(concat_ws("\n", inner, *parts), 256)), 256), 1, 32
        )
    )


def _lowercase_alphanumerics(text: Column | str) -> Column:
    return lower(regexp_replace(text, r"[^\p{L}\p{N}]", ""))


def _given_name_swaps(key: str, given_names: GivenNames) -> Column:
    """Build a one-to-one map from each given name to the next of the same script and gender in keyed-hash order."""
    swaps = {}
    for names in given_names.values():
        ordered = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        swaps.update(zip(ordered, [*ordered[1:], ordered[0]]))
    uppercase_swaps = {
        name.upper(): replacement.upper() for name, replacement in swaps.items()
    }
    return constant(uppercase_swaps | swaps, "map<string, string>")


def _parse_mention(value: Column, swaps: Column) -> Column:
    """Parse a value into ``kind``, ``lead``, ``body`` and ``tail``.

    Titles and given names need no generated characters, so their body is empty.
    """

    def build_fixed_mention(kind: str, text: Column) -> Column:
        suffix = regexp_extract(value, r"[. -]*$", 0)
        return struct(
            lit(kind).alias("kind"),
            text.alias("lead"),
            lit("").alias("body"),
            suffix.alias("tail"),
        )

    word = regexp_replace(value, r"[. -]{1,2}$", "")
    swapped = swaps[word]
    parsed = when(word.isin(TITLES), build_fixed_mention("title", word)).when(
        swapped.isNotNull(), build_fixed_mention("given_name", swapped)
    )
    for kind in (*PII_KINDS, _FAMILY_NAME):
        pattern = f"^({kind.lead})({kind.body})({kind.tail})$"
        groups = (
            regexp_extract(value, pattern, n).alias(name)
            for n, name in enumerate(PiiKind._fields)
            if n
        )
        parsed = parsed.when(
            value.rlike(pattern), struct(lit(kind.name).alias("kind"), *groups)
        )
    return parsed


def _template(kind: Column, body: Column) -> Column:
    octets = regexp_replace(
        replace(regexp_replace(body, r"\d", "9"), lit("999"), lit("199")), r"\b99", "n9"
    )
    characters = _lowercase_alphanumerics(body)
    letter_marker = (
        when(kind.isin("email", "family_name"), "l")
        .when(characters.rlike("[^0-9a-f]"), "a")
        .otherwise("h")
    )
    template = regexp_replace(
        characters,
        lit(rf"[^\p{{N}}{''.join(_SCRIPTS.values())}]\p{{M}}?"),
        letter_marker,
    )
    for marker, pattern in {"9": r"\p{N}", **_SCRIPTS}.items():
        template = regexp_replace(template, pattern, marker)
    return when(kind == "ipv4", replace(octets, lit("."))).otherwise(template)


def _with_search_pattern(
    search: Callable[[Column], Column],
    given_names: GivenNames,
    reuse_matches: bool = False,
) -> Column:
    """Call ``search`` with a regex matching all PII in ``text``, plus any recurrence of a word from a detected name."""
    head, tail = mention_pattern(given_names)

    def search_with_names(mentions: Column) -> Column:
        names = array_join(
            F.filter(mentions, lambda mention: mention.rlike(IS_NAME)), " "
        )
        words = array_except(
            regexp_extract_all(names, lit(r"\p{Lu}[\p{L}'’]+"), 0), lit(TITLES)
        )
        doc_pattern = concat(lit(f"{head}|"), array_join(words, "|"), lit(tail))
        return when(size(words) > 0, search(doc_pattern)).otherwise(
            mentions if reuse_matches else search(base_pattern)
        )

    base_pattern = lit(head + tail)
    return let(regexp_extract_all("text", base_pattern, 0), search_with_names)


def _extract_mentions(docs: DataFrame, key: str, given_names: GivenNames) -> DataFrame:
    """Return one row per PII value or name word, with a hashed ``identity`` and ``layout`` instead of the raw value."""
    kind, mention = col("kind"), col("mention")
    words = when(
        mention.rlike(IS_NAME), split(mention, r"(?<=[ -])(?=\p{Lu})")
    ).otherwise(array(mention))
    normalized_body = (
        when(kind.isin(*_NUMBER_KINDS), _lowercase_alphanumerics("body"))
        .when(kind == "secret", col("body"))
        .otherwise(lower("body"))
    )
    all_mentions = _with_search_pattern(
        lambda pattern: regexp_extract_all("text", pattern, 0), given_names, True
    )
    exploded_mentions = posexplode(all_mentions).alias("number", "mention")
    swaps = _given_name_swaps(key, given_names)
    return (
        docs.select(document_key().alias("document"), exploded_mentions)
        .select("document", "number", posexplode(words).alias("part", "value"))
        .select(
            "document",
            "number",
            "part",
            inline(array(_parse_mention(col("value"), swaps))),
        )
        .withColumn(
            "issuer", when(kind.isin("card", "iban"), lower("lead")).otherwise("")
        )
        .withColumn("ending", _lowercase_alphanumerics("tail"))
        .withColumns(
            {
                "identity": _keyed_hash(
                    key, "kind", "issuer", normalized_body, "ending"
                ),
                "real": _keyed_hash(
                    key, "kind", concat(_lowercase_alphanumerics("body"), "ending")
                ),
                "template": _template(kind, col("body")),
                "layout": regexp_replace(
                    regexp_replace("body", r"[\p{L}\p{N}&&\P{Lu}]", "x"), r"\p{Lu}", "X"
                ),
            }
        )
        .drop("body")
    )


def _with_check_digits(drawn: Column) -> Column:
    """Set the check digits in ``drawn``: a trailing Luhn digit for cards, leading ISO 7064 digits for IBANs."""
    kind = col("kind")

    def to_base36_digits(text: Column) -> Column:
        return transform(
            split(text, ""), lambda character: conv(character, 36, 10).cast("int")
        )

    payload = left(drawn, length(drawn) - 1)
    doubled = transform(
        to_base36_digits(reverse(concat("issuer", payload))),
        lambda digit, i: digit * (2 - i % 2),
    )
    luhn_sum = aggregate(
        doubled,
        lit(0),
        lambda acc, value: acc + when(value > 9, value - 9).otherwise(value),
    )
    account = substr(drawn, lit(3))
    remainder = aggregate(
        to_base36_digits(concat(account, "issuer", lit("00"))),
        lit(0),
        lambda acc, value: (acc * when(value > 9, 100).otherwise(10) + value) % 97,
    )
    return (
        when(kind == "card", format_string("%s%d", payload, pmod(-luhn_sum, 10)))
        .when(kind == "iban", format_string("%02d%s", 98 - remainder, account))
        .otherwise(drawn)
    )


def _alphabets() -> Column:
    """Return the allowed characters for each position in ``template``."""
    choices = constant(_ALPHABETS, "map<string, array<string>>")
    return transform(
        split("template", ""),
        lambda marker, i: choices[marker][i % size(choices[marker])],
    )


def _count_possible_values(alphabets: Column) -> Column:
    return aggregate(
        alphabets, lit(1.0), lambda product, alphabet: product * length(alphabet)
    )


def _build_surrogate(choose_index: Callable[[Column, Column], Column]) -> Column:
    """Generate letters and digits for ``template``. ``choose_index`` maps all alphabets and a position to an index."""

    def fill_template(alphabets: Column) -> Column:
        def pick_character(alphabet: Column, position: Column) -> Column:
            return substr(
                alphabet,
                pmod(choose_index(alphabets, position), length(alphabet)) + 1,
                lit(1),
            )

        return array_join(transform(alphabets, pick_character), "")

    return let(let(_alphabets(), fill_template), _with_check_digits)


def _enumerate_surrogates(formats: DataFrame) -> DataFrame:
    """Enumerate every possible ``filling`` for the given formats, spreading the work across tasks."""
    last_index = _count_possible_values(_alphabets()).cast("bigint") - 1
    range_starts = formats.withColumn(
        "first", explode(sequence(lit(0), last_index, lit(_VALUES_PER_ROW)))
    )
    index = explode(
        sequence("first", least(col("first") + _VALUES_PER_ROW - 1, last_index))
    )
    filling = _build_surrogate(
        lambda alphabets, i: floor(
            col("number") / _count_possible_values(F.slice(alphabets, 1, i))
        )
    )
    return (
        repartition_without_coalescing(range_starts, "format", "first")
        .withColumn("number", index)
        .withColumn("filling", filling)
    )


def _assign_surrogates(
    entities: DataFrame, key: str, given_names: GivenNames
) -> DataFrame:
    """Assign each ``identity`` a unique ``filling`` that does not match any real value in the corpus.

    Each round generates a candidate per pending identity. On a collision the smallest identity wins and the rest retry.
    After repeated failures, formats that may be near capacity have their unused values assigned in keyed-hash order.
    The remaining surrogates grow by one character only once their format is exhausted.
    """
    reserved = [
        name.lower() for names in (TITLES, *given_names.values()) for name in names
    ]
    pending, used_hashes, assigned = entities, entities.selectExpr("real AS claim"), []

    def filter_unused(fillings: DataFrame) -> DataFrame:
        full_value = concat("filling", "ending")
        claims = fillings.withColumn(
            "claim", explode(array(when(~full_value.isin(reserved), full_value)))
        )
        hashed = claims.filter("claim IS NOT NULL").withColumn(
            "claim", _keyed_hash(key, "kind", "claim")
        )
        return hashed.join(used_hashes, "claim", "left_anti")

    for attempt in count():
        generated = pending.withColumn(
            "filling",
            _build_surrogate(lambda _, i: xxhash64("identity", lit(attempt), i)),
        )
        candidates = filter_unused(generated)
        if attempt >= 2:
            pending = pending.withColumn("format", concat_ws("\n", *_FORMAT_COLUMNS))
            is_low_capacity = (
                _count_possible_values(_alphabets())
                <= _MIN_CAPACITY_RATIO * entities.count()
            )
            if not (low_capacity := pending.filter(is_low_capacity)).isEmpty():
                unused = write_scratch_table(
                    filter_unused(
                        _enumerate_surrogates(
                            low_capacity.select("format", *_FORMAT_COLUMNS).distinct()
                        )
                    )
                )
                ranked_unused = with_position(
                    unused.select("format", "filling", "claim"), ["claim"], per="format"
                )
                allocated = with_position(
                    low_capacity, ["identity"], per="format"
                ).join(ranked_unused, ["format", "position"])
                candidates = union_all([candidates.filter(~is_low_capacity), allocated])
                available_formats = unused.selectExpr(
                    "format", "true AS has_room"
                ).distinct()
                extended_template = when(
                    is_low_capacity & isnull("has_room"),
                    expr("template || right(template, 1)"),
                )
                pending = pending.join(available_formats, "format", "left").withColumn(
                    "template", nvl(extended_template, "template")
                )
        deduplicated = candidates.groupBy("claim").agg(
            F.min(struct("identity", "filling")).alias("winner")
        )
        winners = write_scratch_table(deduplicated.select("claim", "winner.*"))
        assigned.append(winners.drop("claim"))
        pending = write_scratch_table(
            pending.join(winners, "identity", "left_anti").select(
                "identity", *_FORMAT_COLUMNS
            )
        )
        if pending.isEmpty():
            return union_all(assigned)
        used_hashes = used_hashes.union(winners.select("claim"))


def _render(layout: Column, filling: Column) -> Column:
    """Apply the separators and letter case of ``layout`` to ``filling``. Extra characters go into the last slot."""

    def render_slot(slot: Column, drawn: Column) -> Column:
        return replace(
            lower(slot),
            lit("x"),
            when(slot.contains("X"), upper(drawn)).otherwise(drawn),
        )

    def fill_slots(slots: Column) -> Column:
        return concat_ws(
            "", zip_with(slots, split(filling, lit("(?<=.)"), size(slots)), render_slot)
        )

    return let(regexp_extract_all(layout, lit("[^xX]*[xX][^xX]*"), 0), fill_slots)


def replace_personal_data(
    docs: DataFrame, key: str, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """Replace PII throughout each ``text`` and add ``surrogates``, the kind and text of each replacement in order.

    A name is detected if it starts with a title or one of ``given_names`` (at least two are required per script and
    gender), or follows a cue such as "signed by". Every capitalized occurrence of its words is then replaced. Email
    addresses, phone, card, account and national ID numbers, network addresses and secrets are also replaced. Titles,
    country codes, key prefixes and top-level domains are preserved. Surrogates grow longer only when their format is
    exhausted. The same ``key`` produces the same surrogates across runs, unless a collision forces a different one.

    Null, empty and PII-free texts are returned unchanged, with no surrogates.
    IDs may be null or duplicated, duplicate rows get identical output, and empty input returns an empty result.
    """
    if not given_names or any(len(set(names)) < 2 for names in given_names.values()):
        raise ValueError(
            "Each script and gender needs at least two given names to swap."
        )
    mentions = write_scratch_table(_extract_mentions(docs, key, given_names))
    entities = write_scratch_table(
        mentions.filter("template <> ''")
        .groupBy("identity", "kind", "issuer", "ending", "real", "template")
        .count()
    )
    hot_keys = find_hot_keys(entities.select("identity", "count"))
    assigned_mentions = salted_join(
        mentions,
        _assign_surrogates(entities, key, given_names),
        "identity",
        hot_keys,
        "left",
    )
    surrogate = concat("lead", _render(col("layout"), col("filling")), "tail").alias(
        "surrogate"
    )
    sorted_parts = sort_array(collect_set(struct("number", "part", "kind", surrogate)))
    docs, parts = join_by_document_key(
        docs,
        write_scratch_table(
            assigned_mentions.groupBy("document").agg(sorted_parts.alias("parts"))
        ),
    )

    def rebuild_text(segments: Column) -> Column:
        pieces = transform(
            parts,
            lambda p: concat_ws("", when(p.part == 0, segments[p.number]), p.surrogate),
        )
        return concat(array_join(pieces, ""), element_at(segments, -1))

    surrogates = transform(
        F.filter(parts, lambda p: p.kind != "title"),
        lambda p: struct(
            p.kind.alias("kind"), rtrim(p.surrogate, lit(" -")).alias("surrogate")
        ),
    )
    non_pii_segments = _with_search_pattern(
        lambda pattern: split("text", pattern), given_names
    )
    text = when(isnull(parts), col("text")).otherwise(
        let(non_pii_segments, rebuild_text)
    )
    return docs.withColumns(
        {"text": text, "surrogates": coalesce(surrogates, array())}
    ).drop(parts)
