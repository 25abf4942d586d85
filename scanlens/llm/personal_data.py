"""Regular expressions for detecting personal data (PII) and secrets in text."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Aisha Alice Amanda Amelia Amy Angela Anna Ashley Barbara Camille Carmen Charlotte Chloe
        Claire Deborah Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen
        Katharina Kimberly Laura Leila Linda Lisa Lucia Margaret Maria Mary Melissa Michelle Monika Nancy Nicole
        Olivia Patricia Priya Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Stephanie Susan Ursula Zainab""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Alejandro Andrew Anthony Antoine Antonio Benjamin Bob Brian Carlos Charles Christopher
        Daniel David Diego Edward Eric François George Hans Hassan Henry Ibrahim Jacques James Jason Javier John
        Jonathan Joseph Joshua José Juan Jürgen Kenneth Kevin Klaus Luis Matthew Michael Miguel Mohammed Muhammad
        Omar Patrick Paul Peter Pierre Rahul Richard Robert Ryan Samuel Stefan Stephen Steven Thomas William
        Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Άννα Βασιλική Δήμητρα Ελένη Ιωάννα Μαρία Χριστίνα".split(),
    (
        "greek",
        "male",
    ): "Αθανάσιος Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Sr Sra Srta Señor Señora Г-н Г-жа Κος Κα".split()
# Surname suffixes that indicate gender.
GENDERED_ENDINGS = "ska ski ová a ова ева ина ская ский ов ев ин а я ος ης ας ου ός ής άς ού η α".split()


class PiiKind(NamedTuple):
    """A PII type defined by three Java regular expressions. Only the ``body`` is sensitive and gets replaced."""

    name: str
    lead: str
    body: str
    tail: str = ""


# Thai, Chinese, Japanese and Korean do not delimit values with spaces, so a change of script marks a boundary.
_UNSPACED_SCRIPTS = r"\u0E00-\u0E7F\u3040-\u9FFF\uAC00-\uD7AF"
_LETTER = rf"[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]"
_WORD_CHAR = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]"
_MAILBOX = (
    rf"(?:{_WORD_CHAR}[{_WORD_CHAR}._%+-]{{0,127}}+|[{_UNSPACED_SCRIPTS}]{{1,4}}+)"
)
_DOMAIN_LABEL = rf"(?:[{_WORD_CHAR}-]{{1,63}}+|[{_UNSPACED_SCRIPTS}]{{1,20}}+)"

_KEY_PREFIX = (
    r"(?:AKIA|ASIA|AIza|gh[opsur]_|github_pat_|xox[abps]-|[rs]k_(?:live|test)_)"
)
_SECRET_LABEL = (
    r"(?i:password|passwd|pwd|secret(?:[_-]?key)?|token|a(?:pi|ccess)[_-]?key)"
)
_ASSIGNMENT = r"[^\p{L}\p{N}\n=:]{0,4}+[=:][^\p{L}\p{N}\n]{0,6}+"
_SECRET_CHAR = rf"""[^\s"',;&<>，。{_UNSPACED_SCRIPTS}]"""
# After a colon, an unquoted word without digits is more likely prose than a secret.
_NOT_PROSE = rf"""(?:(?<=["'=]|= )|(?={_SECRET_CHAR}{{0,64}}\d))"""
_SECRET_CONTEXT = rf"(?:{_SECRET_LABEL}{_ASSIGNMENT}|Bearer ){_NOT_PROSE}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = r"\p{XDigit}"

# In order of precedence.
PII_KINDS = (
    PiiKind(
        "secret",
        rf"{_SECRET_CONTEXT}{_KEY_PREFIX}?",
        rf"{_SECRET_CHAR}{{5,}}[\p{{L}}\p{{N}}]",
    ),
    PiiKind("secret", _KEY_PREFIX, r"[\w-]{15,}[A-Za-z0-9]"),
    PiiKind(
        "email",
        "",
        rf"{_MAILBOX}@(?:{_DOMAIN_LABEL}\.){{1,8}}",
        rf"(?:{_LETTER}{{2,24}}|[{_UNSPACED_SCRIPTS}]{{2}})",
    ),
    PiiKind("iban", "[A-Z]{2}", r"\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?\d{1,3})?"),
    PiiKind("hardware_address", "", rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}(?!:{_HEX})"),
    PiiKind(
        "ipv6",
        "",
        rf"(?:{_HEX}{{1,4}}+:){{2,7}}+(?:(?::{_HEX}{{1,4}}){{1,5}}|(?<=[{_HEX}:]{{20}}){_HEX}{{1,4}})",
    ),
    PiiKind("ipv4", r"(?<!\d\.)", rf"{_OCTET}(?:\.{_OCTET}){{3}}"),
    PiiKind(
        "card",
        r"(?<!\d\.)\d",
        r"(?:\d{13,18}|\d{3}(?:[ -]\d{4}){3}|\d{3}[ -]\d{6}[ -]\d{5})",
    ),
    PiiKind("national_id", "", r"\d{3}-\d{2}-\d{4}(?!-\d)"),
    PiiKind(
        "phone",
        r"(?:\+?1[ .-]?)?",
        r"(?:\(\d{3}\)[ .-]?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4}(?!-\d)",
    ),
    PiiKind("phone", r"(?<!\d )", r"[2-9]\d\d [2-9]\d\d \d{4}(?![ -]\d)"),
    PiiKind(
        "phone",
        r"\+(?:[17]|\d\d)",
        r"\d?[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}(?!-\d)",
    ),
)

_NAME_WORD = r"(?:[OD]['’]|Ma?c)?\p{Lu}\p{Ll}{1,40}+"
_CAPITALS = r"\p{Lu}{2,40}+"
# Context phrases indicating that the next two capitalised words are a name.
_NAME_CUES = (
    r"(?i:name is |name: |(?:signed|written|posted) by |(?:regards|sincerely),\s{1,3})"
)
# Distinguishes person names from other PII mentions.
IS_NAME = rf"^(?!{_KEY_PREFIX})\p{{Lu}}[\p{{L}}'’. -]*$"

# No PII type starts mid-word or with a plain lowercase word, so most positions are rejected early.
_START = rf"(?<!{_WORD_CHAR})(?=[\p{{L}}\p{{N}}+(])(?!\p{{Ll}}++[,.]?+\s\p{{L}})"
_END = rf"(?!{_WORD_CHAR}|\.\d)"


def mention_pattern(given_names: GivenNames) -> tuple[str, str]:
    """Build the combined PII regex as a prefix and suffix, between which extra name alternatives can be inserted."""
    all_names = [name for names in given_names.values() for name in names]
    original_case, upper_case = (
        "|".join(map(re.escape, names))
        for names in (all_names, map(str.upper, all_names))
    )
    titled_name = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,2}}{_NAME_WORD}"
    contextual_name = f"(?={_NAME_WORD} {_NAME_WORD})(?<={_NAME_CUES}){_NAME_WORD}"
    all_caps_name = f"(?:{upper_case})(?: {_CAPITALS}(?:-{_CAPITALS})?)?"
    person_pattern = rf"(?:{titled_name}|{original_case}|{contextual_name})(?:[ -]{_NAME_WORD}){{0,3}}|(?=.\p{{Lu}}){all_caps_name}"
    value_pattern = "|".join(kind.lead + kind.body + kind.tail for kind in PII_KINDS)
    return (
        rf"{_START}(?:{value_pattern}|(?=\p{{Lu}})(?:{person_pattern}|(?iu:(?!)",
        f"))){_END}",
    )
