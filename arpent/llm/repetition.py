"""Word, symbol and repetition counts, and a basic quality rule based on them. Uses only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    get,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from arpent.functions.columns import ColumnOrName
from arpent.llm.rows import WORD_PATTERN, let, total

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def text_counts(text: ColumnOrName, words: Column) -> Column:
    """Return a struct of counts for a full text, all 0 for null. Bind `words` with `let` to avoid recomputing it.

    `n_words` and `word_chars` count the words and their code points, and `n_symbols` counts characters in `SYMBOLS`.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts the words covered by
    repeated 8-grams, including the first occurrence.
    """
    text = coalesce(text, lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": length(regexp_replace(text, f"[^{SYMBOLS}]+", "")),
        "n_dup_lines": let(
            lines,
            lambda bound_lines: size(bound_lines) - size(array_distinct(bound_lines)),
        ),
        "n_repeat_words": when(
            size(words) > WINDOW_WORDS, _count_repeated_words(words)
        ).otherwise(0),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def fails_basic_rule(n_words: Column, n_repeat_words: Column) -> Column:
    """Return whether a text is too short or too repetitive."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Only windows that match on a hash of three words are compared in full."""

    def hash_window(start: Column) -> Column:
        probe_words = (
            words[start],
            words[start + WINDOW_WORDS // 2],
            words[start + (WINDOW_WORDS - 1)],
        )
        return shiftleft(xxhash64(*probe_words), 32).bitwiseOR(start)

    def extract_window(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            array_join(F.slice(words, start + 1, WINDOW_WORDS), " ").alias("text"),
            start.alias("start"),
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    candidates = _filter_duplicates_by_key(
        transform(starts, hash_window),
        lambda hash_and_start: shiftright(hash_and_start, 32),
    )
    repeated = _filter_duplicates_by_key(
        transform(candidates, extract_window), lambda window: window["text"]
    )
    return let(sort_array(repeated["start"]), _count_covered_words)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must be the items' primary sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def has_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(sorted_items, index - 1))) | (
                key(item) == key(get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_duplicate)

    return let(sort_array(items), keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the ascending offsets `starts`, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: least(start - get(starts, index - 1), lit(WINDOW_WORDS)),
    )
    return total(increments)
