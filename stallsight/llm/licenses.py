"""Detect licence statements with prioritized regex rules, using only column expressions.

Each text is tokenized into words. A rule is evaluated only if its keyword is among them, so most
documents skip rule matching entirely. No shuffle is required.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    from_json,
    greatest,
    lit,
    map_keys,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
    zip_with,
)

from stallsight.llm.corpus import with_struct_fields
from stallsight.llm.expressions import indices, let
from stallsight.llm.license_rules import RULES, LicenseRule

# A word is a run of digits, lowercase letters and non-ASCII characters, matched after lowercasing A-Z.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ALPHABET = "abcdefghijklmnopqrstuvwxyz"
_RULES_BY_KEYWORD_SCHEMA = "map<string, array<struct<priority: int, label: string, confidence: double, pattern: string>>>"


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Add ``n_words``, all ``detections``, the sorted unsuppressed ``licenses`` and their maximum ``confidence``.

    A detection has ``start`` and ``stop`` (word indices, ``stop`` exclusive), a ``priority`` (its rule's
    index in ``rules``), a ``label``, a ``confidence`` and a ``suppressed`` flag. It is suppressed by a longer
    detection that contains it or, if neither strictly contains the other, by an overlapping one from an earlier
    rule. Each row's result depends only on its text. Null or empty text has no detections and confidence 0.
    Duplicate rows are preserved, empty input returns no rows, and existing output columns are overwritten.
    """
    lowercase_text = translate(coalesce("text", lit("")), _ALPHABET.upper(), _ALPHABET)

    def scan_words(words: Column) -> Column:
        detections = let(_match_rules(words, rules), _flag_suppressed)
        return let(
            detections,
            lambda flagged: _summarize_detections(array_size(words), flagged),
        )

    return with_struct_fields(
        documents,
        let(regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0), scan_words),
    )


def _match_rules(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matches of all rules whose keyword occurs in ``words``, sorted by start position."""
    rules_by_keyword = defaultdict(list)
    for priority, rule in enumerate(rules):
        rules_by_keyword[rule.keyword].append(
            rule._asdict()
            | {"priority": priority, "pattern": f" ({rule.pattern})(?= )"}
        )
    rule_map = from_json(lit(json.dumps(rules_by_keyword)), _RULES_BY_KEYWORD_SCHEMA)

    def match_candidate_rules(keywords: Column) -> Column:
        candidate_rules = flatten(
            transform(keywords, lambda keyword: rule_map[keyword])
        )
        normalized_text = when(
            array_size(keywords) > 0, concat(lit(" "), array_join(words, " "), lit(" "))
        )
        return let(
            normalized_text,
            lambda text: flatten(
                transform(candidate_rules, lambda rule: _matches(text, rule))
            ),
        )

    return sort_array(
        let(array_intersect(words, map_keys(rule_map)), match_candidate_rules)
    )


def _matches(normalized_text: Column, rule: Column) -> Column:
    """Return one rule's matches, located by wrapping each in angle brackets, which never occur in a word."""

    def build_detection(start: Column, last: Column) -> Column:
        fields = (
            rule[name].alias(name) for name in ("priority", "label", "confidence")
        )
        return struct(start.alias("start"), (last + 1).alias("stop"), *fields)

    def locate_matches(words: Column) -> Column:
        positions = indices(array_size(words))
        starts = F.filter(positions, lambda i: words[i].startswith("<"))
        return zip_with(
            starts,
            F.filter(positions, lambda i: words[i].endswith(">")),
            build_detection,
        )

    marked_text = regexp_replace(normalized_text, rule["pattern"], lit(" <$1>"))
    return let(
        let(marked_text, lambda text: when(text.contains("<"), split(trim(text), " "))),
        locate_matches,
    )


def _flag_suppressed(detections: Column) -> Column:
    """Add a ``suppressed`` flag by comparing each detection with its neighbours in start order.

    A rule starts at most one match per word, so all overlapping detections lie within a window whose radius is
    the longest match length times the number of matching rules. This keeps the cost linear in the match count.
    """
    max_length = array_max(
        transform(detections, lambda detection: detection["stop"] - detection["start"])
    )

    def flag_within_window(radius: Column) -> Column:
        def flag_detection(detection: Column, index: Column) -> Column:
            neighbours = F.slice(
                detections, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            return detection.withField(
                "suppressed",
                exists(neighbours, lambda other: _suppresses(other, detection)),
            )

        return transform(detections, flag_detection)

    return let(
        max_length * array_size(array_distinct(detections["priority"])),
        flag_within_window,
    )


def _suppresses(detection: Column, other: Column) -> Column:
    overlaps = (detection["start"] < other["stop"]) & (
        other["start"] < detection["stop"]
    )
    return _strictly_contains(detection, other) | (
        overlaps
        & ~_strictly_contains(other, detection)
        & (detection["priority"] < other["priority"])
    )


def _strictly_contains(outer: Column, inner: Column) -> Column:
    is_longer = outer["stop"] - outer["start"] > inner["stop"] - inner["start"]
    return (
        is_longer
        & (outer["start"] <= inner["start"])
        & (inner["stop"] <= outer["stop"])
    )


def _summarize_detections(n_words: Column, detections: Column) -> Column:
    unsuppressed = F.filter(detections, lambda detection: ~detection["suppressed"])
    return struct(
        n_words.cast("bigint").alias("n_words"),
        detections.alias("detections"),
        sort_array(array_distinct(unsuppressed["label"])).alias("licenses"),
        coalesce(array_max(unsuppressed["confidence"]), lit(0.0)).alias("confidence"),
    )
