"""PII candidate span extraction and labeling functions, implemented as Spark SQL expressions."""

from __future__ import annotations

import operator
import string
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    flatten,
    left,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from matinee.functions import evaluate_once
from matinee.llm.arrays import prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "secret", "name")
LABELERS = ("validity", "layout", "gazetteer", "cue", "boundary")
FEATURES = ("spaced", "long", "assigned", "line_start")
CONTEXT_CHARS = 40

# Gazetteers: common top-level domains, card issuer prefixes, calling codes, key prefixes and given names.
TOP_LEVEL_DOMAINS = (
    "com|org|net|edu|gov|info|io|au|br|ca|ch|cn|de|es|eu|fr|in|it|jp|nl|pl|ru|se|uk|us"
)
ISSUER_PREFIXES = "2[2-7]|3[4-8]|4|5[1-5]|6011|62|65"
CALLING_CODES = "1|7|20|27|31|33|34|39|41|44|46|48|49|52|55|61|81|82|86|90|91"
KEY_PREFIXES = "AIza|AKIA|gh[opsu]_|glpat-|sk-|[rs]k_live_|xox[abp]-"
GIVEN_NAMES = (
    "Ahmed|Aisha|Ali|Alice|Ana|Andrew|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Daniel|David|Elena|Elizabeth|Emily|"
    "Emma|Fatima|Francisco|George|Hans|Hiroshi|Ivan|James|Jane|Jean|Jennifer|Jessica|John|José|Joseph|Juan|Julia|"
    "Karen|Laura|Linda|Luis|Maria|Marie|Mary|María|Michael|Mohammed|Olga|Patricia|Paul|Peter|Pierre|Priya|Richard|"
    "Robert|Sarah|Sophie|Susan|Thomas|Wei|William|Yuki"
)
# Words that mark a capitalised phrase as a place, organisation or title, and role-based (non-personal) mailboxes.
NON_PERSON_WORDS = "Airport|Avenue|Bank|College|Company|Foundation|Hospital|Inc|License|Ltd|Museum|Street|University"
ROLE_MAILBOXES = "admin|contact|info|no-?reply|sales|support|webmaster"
# Context words: name prefixes, cues for non-PII numbers, and linking words allowed after any cue.
HONORIFICS = (
    "Dear|Dr|Frau|Hello|Herr|Hi|Madame|Miss|Monsieur|Mr|Mrs|Ms|Mx|Prof|Señor|Señora"
)
NEGATIVE_CUES = "build|checksum|commit|ean|hash|invoice|isbn|md5|order|release|serial|sha-?[0-9]*|sku|tracking|version"
LINKING_WORDS = "address|at|id|is|me|no|number|on|to|us"

# Per PII kind: context cues, expected formats, and positive and negative gazetteer patterns.
POSITIVE_CUES = {
    "email": "contact|correo|courriel|e-?mail|mail|reach|write",
    "ip": "address|client|host|ip",
    "card": "amex|card|carte|credit|karte|mastercard|tarjeta|visa",
    "phone": "call|cell|fax|mobile|phone|tel|telefon|telephone|teléfono|téléphone",
    "ssn": "social security|ssn",
    "secret": "api_?key|bearer|key|password|secret|token",
    "name": f"{HONORIFICS}|author|name|regards|signed|sincerely",
}
OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
LAYOUT_PATTERNS = {
    "email": r"[.\]) ][A-Za-z]{2,24}$",
    "ip": rf"^{OCTET_PATTERN}(\.{OCTET_PATTERN}){{3}}$",
    "card": r"^([0-9]{4}([ -]?)[0-9]{4}\2[0-9]{4}\2[0-9]{4}|3[0-9]{3}([ -]?)[0-9]{6}\3[0-9]{4,5})$",
    "phone": r"^[+(]?([0-9][ ().-]{0,2}){7,15}$",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$",
}
POSITIVE_GAZETTEER = {
    "email": rf"(?i)[.\]) ]({TOP_LEVEL_DOMAINS})$",
    "card": rf"^({ISSUER_PREFIXES})(?=.{{11,22}}$)",
    "phone": rf"^\+({CALLING_CODES})[ (.-]",
    "secret": f"^({KEY_PREFIXES})",
    "name": rf"(^| )({GIVEN_NAMES}) ",
}
NEGATIVE_GAZETTEER = {
    "email": rf"(?i)^({ROLE_MAILBOXES})\b",
    "ip": r"^(0|127)\.",
    "name": rf"\b({NON_PERSON_WORDS})\b",
}


@dataclass(frozen=True)
class PatternRecognizer:
    """A regex whose leftmost non-overlapping matches are candidates. Matches passing `valid` are marked `certain`."""

    kind: str
    pattern: str
    min_length: int = 0
    valid: Callable[[Column], Column] | None = None


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return value.rlike(rf"^(?>0*{OCTET_PATTERN}(\.|$)){{4}}")


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_card_number(value: Column) -> Column:
    def to_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    luhn_terms = transform(split(reverse(_extract_digits(value)), ""), to_luhn_term)
    passes_luhn = (
        aggregate(luhn_terms, lit(0), lambda acc, digit: acc + digit) % 10 == 0
    )
    return when(length(_extract_digits(value)).between(14, 19), passes_luhn).otherwise(
        False
    )


# Possessive quantifiers and lookbehinds keep matching linear-time and avoid stack overflows on very long runs.
EMAIL_LOCAL_PART_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]++"
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}++(?![\p{L}0-9])"
# Matching a character before the lookbehind makes the regex scan faster.
FIRST_DIGIT_PATTERN = "[0-9](?<![0-9].)"
FIRST_NAME_PATTERN = (
    rf"\p{{Lu}}(?<![\p{{L}}0-9].)\p{{Ll}}++(?= \p{{Lu}})(?<!\b(?:{HONORIFICS}))"
)
AREA_CODE_PATTERN = r"(?=[0-9(])(?<![0-9][ .-]?)(?:\([0-9]{2,4}\) ?|0?[0-9]{3}[ .-])"
# Recognizers keyed by prefilter substrings. Every match contains one, and checking is far cheaper than a regex scan.
RECOGNIZERS = {
    ("@",): [
        PatternRecognizer(
            "email",
            rf"{EMAIL_LOCAL_PART_PATTERN}@{DOMAIN_LABEL_PATTERN}(?:\.{DOMAIN_LABEL_PATTERN})++",
            valid=lambda value: lit(True),
        )
    ],
    ("[at]", "(at)"): [
        PatternRecognizer(
            "email",
            rf"{EMAIL_LOCAL_PART_PATTERN} ?(?:\[at]|\(at\)) ?{DOMAIN_LABEL_PATTERN}(?:(?:\.| ?[\[(]dot[\])] ?){DOMAIN_LABEL_PATTERN})++",
        )
    ],
    ("+",): [
        PatternRecognizer("phone", r"\+[0-9][ ().0-9-]+[0-9]", 8, _is_phone_number),
        PatternRecognizer(
            "phone", r"\+[0-9]{1,3} \([0-9]{2,4}\) [0-9]{3,4}-[0-9]{4}(?= [0-9])"
        ),
    ],
    tuple(string.digits): [
        PatternRecognizer(
            "ip",
            rf"{FIRST_DIGIT_PATTERN}[0-9]*+(?:\.[0-9]++){{3}}",
            valid=_is_ip_address,
        ),
        PatternRecognizer("card", "[0-9](?:[ -]?[0-9])++", 13, _is_card_number),
        PatternRecognizer("card", f"{FIRST_DIGIT_PATTERN}[0-9]{{14,15}}(?![0-9])"),
        PatternRecognizer(
            "phone", f"{AREA_CODE_PATTERN}[0-9]{{3,4}}[ .-][0-9]{{4}}(?![ .-]?[0-9])"
        ),
        PatternRecognizer(
            "ssn", "[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"
        ),
        PatternRecognizer(
            "secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+"
        ),
    ],
    (" ",): [
        PatternRecognizer(
            "name", f"{FIRST_NAME_PATTERN}(?: {CAPITALISED_WORD_PATTERN}){{1,3}}"
        )
    ],
}


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate PII spans in `text`, which must not be null.

    Each span has a `kind`, `start` and `end` in code points, `byte_start` and `byte_end`, a `certain` flag,
    `votes` from the `LABELERS` (1 positive, -1 negative, 0 abstain) and `features`.
    """
    recognizers = [recognizer for group in RECOGNIZERS.values() for recognizer in group]

    def search(recognizer: PatternRecognizer) -> Column:
        return evaluate_once(
            regexp_extract_all(text, lit(recognizer.pattern), 0),
            lambda values: struct(
                lit(recognizers.index(recognizer)).alias("finder"),
                lit(recognizer.kind).alias("kind"),
                lit(recognizer.min_length).alias("min_length"),
                values.alias("values"),
                when(size(values) > 0, split(text, recognizer.pattern)).alias("gaps"),
            ),
        )

    def build_candidate(match: Column) -> Column:
        checks = (
            when(match["finder"] == i, r.valid(match["value"]))
            for i, r in enumerate(recognizers)
            if r.valid
        )
        return evaluate_once(
            coalesce(*checks, lit(False)),
            lambda is_valid: struct(
                *(
                    match[field].alias(field)
                    for field in ("kind", "start", "end", "byte_start", "byte_end")
                ),
                is_valid.alias("certain"),
                array(is_valid.cast("int"), *_labeler_votes(match)).alias("votes"),
                array(
                    *(feature.cast("int") for feature in _extract_features(match))
                ).alias("features"),
            ),
        )

    prefilters = (
        reduce(operator.or_, map(text.contains, substrings))
        for substrings in RECOGNIZERS
    )
    results = (
        when(cond, array(*map(search, group)))
        for cond, group in zip(prefilters, RECOGNIZERS.values())
    )
    found = F.filter(
        flatten(array_compact(array(*results))),
        lambda result: size(result["values"]) > 0,
    )
    return transform(flatten(transform(found, _locate_matches)), build_candidate)


def _locate_matches(found: Column) -> Column:
    """Return one recognizer's matches with offsets and context, both derived from the text between matches."""
    values, gaps = found["values"], found["gaps"]

    def end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return prefix_scan(
            transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value))
        )

    def to_match(end: Column, i: Column) -> Column:
        return struct(
            found["finder"].alias("finder"),
            found["kind"].alias("kind"),
            values[i].alias("value"),
            (end["0"] - length(values[i])).alias("start"),
            end["0"].alias("end"),
            (end["1"] - octet_length(values[i])).alias("byte_start"),
            end["1"].alias("byte_end"),
            right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[i + 1], lit(2)).alias("after"),
        )

    matches = transform(
        arrays_zip(
            end_offsets(length).alias("0"), end_offsets(octet_length).alias("1")
        ),
        to_match,
    )
    return F.filter(
        matches, lambda match: match["end"] - match["start"] >= found["min_length"]
    )


def _labeler_votes(match: Column) -> list[Column]:
    kind = match["kind"]
    value = match["value"]
    before = match["before"]

    def matches(text: Column, patterns: Mapping[str, str]) -> Column:
        return coalesce(
            *(
                when(kind == name, text.rlike(pattern))
                for name, pattern in patterns.items()
            )
        )

    def vote(positive: Column, negative: Column) -> Column:
        return when(negative, -1).when(positive, 1).otherwise(0)

    def build_cue_pattern(cues: str) -> str:
        return rf"(?i)\b({cues})(\W+({LINKING_WORDS}))*\W+\z"

    cue_patterns = {
        name: build_cue_pattern(cues) for name, cues in POSITIVE_CUES.items()
    }
    inside_token = before.rlike(r"([\p{L}0-9_]|[0-9][.,])\z") | match["after"].rlike(
        r"^([\p{L}0-9_]|[.,][0-9])"
    )
    return [
        evaluate_once(
            matches(value, LAYOUT_PATTERNS),
            lambda valid: vote(valid, ~valid | (valid & inside_token)),
        ),
        vote(matches(value, POSITIVE_GAZETTEER), matches(value, NEGATIVE_GAZETTEER)),
        vote(
            matches(before, cue_patterns),
            before.rlike(build_cue_pattern(NEGATIVE_CUES)),
        ),
        vote(lit(False), inside_token),
    ]


def _extract_features(match: Column) -> list[Column]:
    value, before = match["value"], match["before"]
    return [
        value.contains(" "),
        length(value) >= 24,
        before.rlike(r"""[:=] ?["']?\z"""),
        before.endswith("\n"),
    ]
