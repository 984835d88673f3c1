"""Rule-based license detection as a single Spark expression, with no shuffle or Python UDFs.

Each text is tokenized once. A rule is only evaluated on a small context window around its keyword,
so the cost scales with text length and keyword occurrences rather than the total number of rules.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.columns import WORD_PATTERN, sanitized_text, with_fields
from starflow.llm.license_rules import CONTEXT_WORDS, RULES, Rule

BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan ``text`` for licenses and add ``n_words``, ``mentions`` and ``detections``.

    ``mentions`` lists the label and start of every occurrence of ``phrases``; mentions are never
    suppressed. ``detections`` lists the label, start, end and priority (1 to 100) of unsuppressed
    rule matches. The best match at each keyword is chosen by highest priority, then longest match,
    then rule order. It is suppressed by an overlapping match of higher priority, or by a match of
    equal priority that contains it. Positions are zero-based word offsets with exclusive ends.

    Each row is scanned independently and in full, so duplicate rows get identical results. Null or
    empty text yields zero words and two empty arrays. Only the ``text`` column is read.
    """

    def scan(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("bigint").alias("n_words"),
            _find_mentions(words, phrases).alias("mentions"),
            _let(_find_best_matches(words, rules), _filter_matches).alias("detections"),
        )

    words = F.regexp_extract_all(F.lower(sanitized_text()), F.lit(WORD_PATTERN), 0)
    return with_fields(documents, _let(words, scan))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if nested lambdas reuse it."""
    return F.transform(F.array(value), body)[0]


def _find_keyword_positions(words: Column, keywords: set[str]) -> Column:
    """Return keyword indices. Most texts have none, so an overlap check short-circuits the scan."""
    sorted_keywords = sorted(keywords)
    positions = F.transform(
        words, lambda word, index: F.when(word.isin(sorted_keywords), index)
    )
    has_keyword = F.arrays_overlap(
        words, _typed_literal(sorted_keywords, "array<string>")
    )
    return F.when(has_keyword, F.filter(positions, F.isnotnull)).otherwise(F.array())


def _typed_literal(value: list | dict, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    tokenized_phrases = _typed_literal(
        [
            {"words": phrase.split(), "label": label}
            for phrase, label in phrases.items()
        ],
        "array<struct<words: array<string>, label: string>>",
    )

    def find_mentions_ending_at(last_index: Column) -> Column:
        def get_start(phrase: Column) -> Column:
            return last_index + 1 - F.size(phrase.words)

        def matches_phrase(phrase: Column) -> Column:
            candidate_words = F.slice(
                words, get_start(phrase) + 1, F.size(phrase.words)
            )
            return F.when(get_start(phrase) >= 0, candidate_words == phrase.words)

        return F.transform(
            F.filter(tokenized_phrases, matches_phrase),
            lambda phrase: F.struct(
                phrase.label.alias("label"), get_start(phrase).alias("start")
            ),
        )

    last_words = {phrase.split()[-1] for phrase in phrases}
    return F.flatten(
        F.transform(_find_keyword_positions(words, last_words), find_mentions_ending_at)
    )


def _find_best_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the best rule match for each keyword occurrence, in text order."""
    grouped_rules = defaultdict(list)
    for order, rule in enumerate(rules):
        grouped_rules[rule.keyword].append({**rule._asdict(), "order": order})
    rules_by_keyword = _typed_literal(
        grouped_rules,
        "map<string, array<struct<label: string, pattern: string, priority: int, order: int>>>",
    )

    def join_words(start: Column, length: Column) -> Column:
        return F.array_join(F.slice(words, start + 1, length), " ")

    def find_best_match_at(position: Column) -> Column:
        left_length = F.least(position, F.lit(CONTEXT_WORDS))
        context = F.format_string(
            " %s @%s ",
            join_words(position - left_length, left_length),
            join_words(position, F.lit(CONTEXT_WORDS + 1)),
        )
        candidate_rules = rules_by_keyword[words[position]]
        matches = _let(
            context,
            lambda text: F.transform(
                candidate_rules, lambda r: _match_rule(r, text, position)
            ),
        )
        return F.array_max(matches)

    return F.filter(
        F.transform(
            _find_keyword_positions(words, set(grouped_rules)), find_best_match_at
        ),
        F.isnotnull,
    )


def _match_rule(rule: Column, context: Column, position: Column) -> Column:
    """Return a struct that sorts higher for better matches, or null if the rule does not match."""

    def count_spaces(text: Column) -> Column:
        return F.regexp_count(text, F.lit(" "))

    def build_match(matched_text: Column) -> Column:
        start = position + 1 - count_spaces(F.substring_index(matched_text, "@", 1))
        length = count_spaces(matched_text) - 1
        match = F.struct(
            rule.priority.alias("priority"),
            length.alias("size"),
            (-rule.order).alias("earliness"),
            rule.label.alias("label"),
            start.alias("start"),
            (start + length).alias("end"),
        )
        return F.when(matched_text != "", match)

    pattern = F.concat(F.lit(" (?:"), rule.pattern, F.lit(") "))
    return _let(
        F.call_function("regexp_extract", context, pattern, F.lit(0)), build_match
    )


def _filter_matches(matches: Column) -> Column:
    def should_keep(match: Column, index: Column) -> Column:
        def suppresses(other: Column) -> Column:
            overlaps = (other.start < match.end) & (match.start < other.end)
            contains = (other.start <= match.start) & (match.end <= other.end)
            return overlaps & (other.priority > match.priority) | contains & (
                other > match
            )

        # Overlapping matches have keywords at most 2 * CONTEXT_WORDS apart, and each position has
        # at most one match, so only nearby matches need checking.
        nearby = F.slice(
            matches,
            F.greatest(index - 2 * CONTEXT_WORDS, F.lit(0)) + 1,
            4 * CONTEXT_WORDS + 1,
        )
        return match.label.isNotNull() & ~F.exists(nearby, suppresses)

    fields = ("label", "start", "end", "priority")
    return F.transform(
        F.filter(matches, should_keep),
        lambda match: F.struct(*(match[f].alias(f) for f in fields)),
    )
