"""Counts and ratios for text quality filtering, built as Spark column expressions.

A word is a run of characters other than ASCII whitespace.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearline.llm.corpus import evaluate_once

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters that are typical of markup, tables and spam.
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_WINDOW_WORDS = 8
_SEGMENT_WORDS = 100

# Maps each ratio to its (numerator, denominator) fields in the counts struct.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
STATISTICS = (*RATIOS, "n_words")


def text_counts(text: Column) -> Column:
    """Return a struct of counts for a non-null text. All counts are 0 for an empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts non-blank lines, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in any
    eight-word window that occurs more than once. ``n_distinct_words`` is summed over 100-word
    segments, because the distinct word ratio would otherwise decrease with text length.
    """
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return evaluate_once(
        F.struct(text.alias("text"), words.alias("words"), lines.alias("lines")),
        _build_counts_struct,
    )


def statistic(counts: Column, name: str) -> Column:
    """Compute one of ``STATISTICS`` from :func:`text_counts`. A zero denominator gives 0."""
    if name not in RATIOS:
        return counts[name].cast("double")
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def _build_counts_struct(parsed: Column) -> Column:
    text = parsed["text"]
    words = parsed["words"]
    lines = parsed["lines"]

    def count_chars(pattern: str) -> Column:
        return F.length(F.array_join(F.regexp_extract_all(text, F.lit(pattern), 0), ""))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars(_SYMBOL_PATTERN),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words),
        "n_lines": F.size(lines),
        "n_distinct_words": _count_distinct_per_segment(words),
        "n_capitals": count_chars(r"\p{Lu}+"),
        "n_digits": count_chars("[0-9]+"),
        "n_punctuation": count_chars("[.,;:!?]+"),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_distinct_per_segment(words: Column) -> Column:
    return F.aggregate(
        F.sequence(F.lit(1), F.size(words) + 1, F.lit(_SEGMENT_WORDS)),
        F.lit(0),
        lambda acc, start: acc
        + F.size(F.array_distinct(F.slice(words, start, _SEGMENT_WORDS))),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - (_WINDOW_WORDS - 1)),
        lambda start: F.array_join(F.slice(words, start, _WINDOW_WORDS), " "),
    )

    def count_repeated_words(windows: Column) -> Column:
        has_repeat = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_repeat,
            evaluate_once(_repeated_positions(windows), _count_covered_words),
        ).otherwise(0)

    return F.when(
        F.size(words) > _WINDOW_WORDS, evaluate_once(windows, count_repeated_words)
    ).otherwise(0)


def _repeated_positions(values: Column) -> Column:
    """Return the sorted positions of the values that occur more than once."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (entry["value"] == F.get(sorted_entries, i - 1)["value"])
            | (entry["value"] == F.get(sorted_entries, i + 1)["value"]),
        )

    indexed = F.transform(
        values, lambda value, i: F.struct(value.alias("value"), i.alias("at"))
    )
    return F.sort_array(evaluate_once(F.sort_array(indexed), keep_duplicates)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the sorted ``starts``, counting overlaps once."""
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
