"""Quality rules that reject documents whose character or word distribution is an outlier for their language.

Each document has two histograms: character counts by class, and counts of the language's most common words. Each is
compared with the language's reference using the Jensen-Shannon distance, which ranges from 0 to 1. The references are
learnt from all documents in a corpus. Only built-in Spark functions are used.
"""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    find_in_set,
    greatest,
    isnull,
    lit,
    ln,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from arpent.llm.repetition import fails_basic_rule, text_counts
from arpent.llm.rows import let, unique_column_name, total, with_struct_fields, words
from arpent.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small
from arpent.scratch import checkpoint, materialize_to_parquet

# A character belongs to the first class it matches, or to a final catch-all class of symbols and control characters.
CHARACTER_CLASSES = {
    "lower case or caseless": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "white space": r"[\s\p{Z}]+",
    "upper case": r"\p{L}+",
    "digits": r"\p{N}+",
    "punctuation": r"[\p{P}&&[^#%&*@\\_{}]]+",
}
COMMON_WORD_PATTERN = r"^[\p{L}\p{M}]{1,30}\z"
N_COMMON_WORDS = 20
# Few function words are longer than "which" or "della". Longer words are first counted by hash bucket, with several
# times as many buckets as an article has distinct words. Neither setting affects the result.
SHORT_WORD_LENGTH = 5
N_WORD_BUCKETS = 4096
# Proportions are summed as integer millionths so that the total does not depend on row order.
SHARE_SCALE = 1_000_000


class DistanceThreshold(NamedTuple):
    """The maximum allowed distance between a histogram and its reference.

    Histograms with fewer than `min_length` items are not evaluated. For n items, the threshold is
    sqrt(max_distance² + allowance / n), because the squared distance due to sampling noise scales with 1 / n.
    """

    max_distance: float
    allowance: float
    min_length: int

    def distance(self, counts: Column, reference: Column) -> Column:
        """Return the Jensen-Shannon distance, or null if the histogram is too small or has no reference."""
        return when(
            (total(counts) >= self.min_length) & (total(reference) > 0),
            jensen_shannon_distance(counts, reference),
        )

    def admits(self, counts: Column, distance: Column) -> Column:
        """Return whether a histogram is within the threshold. A null distance passes."""
        length = greatest(total(counts), lit(1))
        return coalesce(
            distance <= sqrt(self.max_distance**2 + self.allowance / length), lit(True)
        )


class DistanceThresholds(NamedTuple):
    """Thresholds for the character and word histograms."""

    character: DistanceThreshold = DistanceThreshold(
        max_distance=0.15, allowance=15, min_length=100
    )
    word: DistanceThreshold = DistanceThreshold(
        max_distance=0.18, allowance=6, min_length=30
    )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between two histograms with the same bins and positive totals."""

    def normalize(histogram: Column) -> Column:
        return let(
            total(histogram),
            lambda n_total: transform(histogram, lambda count: count / n_total),
        )

    def entropy(p: Column) -> Column:
        return when(p > 0, -p * ln(p)).otherwise(0.0)

    def divergence_term(p: Column, q: Column) -> Column:
        return entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2

    terms = zip_with(normalize(counts), normalize(other_counts), divergence_term)
    return sqrt(greatest(total(terms, "double") / math.log(2), lit(0.0)))


def apply_quality_rules(
    docs: DataFrame,
    thresholds: DistanceThresholds = DistanceThresholds(),
    without: Sequence[str] = (),
) -> DataFrame:
    """Evaluate each full `text` against the basic rule and the references built from all rows with its `lang`.

    Adds the columns of `add_text_metrics` and `evaluate_quality`. The intermediate rows are materialized, so list
    unneeded columns in `without` to drop them first. To use references from another corpus, call the four steps
    directly with that corpus.

    Null or empty text fails the basic rule. Rows with a null language form their own group, which has no common words.
    Thresholds are inclusive, duplicate rows are preserved, and empty input gives empty output.
    """
    metrics = materialize_to_parquet(
        add_text_metrics(docs, find_common_words(docs)).drop(*without)
    )
    return evaluate_quality(
        metrics, build_language_references(metrics, thresholds), thresholds
    )


def find_common_words(docs: DataFrame, n_words: int = N_COMMON_WORDS) -> DataFrame:
    """Return the alphabetic `words` with the highest document frequency per `lang`, breaking ties by code point.

    Common words tend to be short, while most of a vocabulary is long and rare. So short words are counted individually,
    and long ones by hash bucket. A bucket with a lower count than each of the top `n_words` short words cannot contain
    a common word. Words in the remaining buckets are counted in a second pass, which makes the result exact.
    """
    docs = docs.filter("lang IS NOT NULL").select("lang", "text")
    short_word = when(isnull("bucket"), col("word")).alias("word")
    counts = checkpoint(
        _explode_distinct_words(docs)
        .groupBy("lang", "bucket", short_word)
        .agg(F.count("*").alias("n"))
    )
    top_short_words = checkpoint(
        _get_top_words(counts.filter("bucket IS NULL"), n_words)
    )

    cutoffs = top_short_words.filter(col("place") == n_words).select(
        "lang", col("n").alias("to_beat")
    )
    buckets = (
        counts.filter("bucket IS NOT NULL")
        .join(cutoffs, "lang", "left")
        .filter("to_beat IS NULL OR n >= to_beat")
    )
    long_words = _explode_words_in_buckets(
        docs, buckets.select("lang", "bucket")
    ).select("lang", "word", lit(1).alias("n"))
    top_words = _get_top_words(
        long_words.unionByName(top_short_words.drop("place")), n_words
    )
    return top_words.groupBy("lang").agg(
        sort_array(collect_list("word")).alias("words")
    )


def add_text_metrics(docs: DataFrame, common_words: DataFrame) -> DataFrame:
    """Add the counts from `text_counts`, plus the `character_counts` and `word_counts` histograms.

    The last bin of each histogram is a catch-all. `word_counts` is null if the language has no common words.
    """
    temp_col = unique_column_name(docs, "_common")
    max_word_bytes = array_max(transform("words", octet_length))
    lookup = common_words.select(
        "lang",
        "words",
        array_join("words", ",").alias("listed"),
        max_word_bytes.alias("longest"),
    )

    def build_metrics(tokens: Column) -> Column:
        def add_histograms(counts: Column) -> Column:
            counts = counts.withField(
                "character_counts", _character_class_histogram(counts["word_chars"])
            )
            return counts.withField(
                "word_counts", _common_word_histogram(tokens, col(temp_col))
            )

        return let(text_counts("text", tokens), add_histograms)

    return with_struct_fields(
        _join_by_language(docs, lookup, temp_col, "words"),
        let(words("text"), build_metrics),
    ).drop(temp_col)


def build_language_references(
    metrics: DataFrame,
    thresholds: DistanceThresholds = DistanceThresholds(),
    min_documents: int = 10,
) -> DataFrame:
    """Build reference `character` and `word` histograms per `lang` from materialized `add_text_metrics` output.

    A reference is the mean document histogram, computed in two passes: over all documents, then over those within the
    thresholds of that first mean, so that outliers do not bias it. All rows that meet the minimum length have equal
    weight. A histogram based on fewer than `min_documents` is empty.
    """
    metrics = metrics.select(
        "lang", "n_words", "n_repeat_words", "character_counts", "word_counts"
    )
    initial_refs = _mean_histograms(metrics, thresholds, min_documents)
    return _mean_histograms(
        evaluate_quality(metrics, initial_refs, thresholds).filter("kept"),
        thresholds,
        min_documents,
    )


def evaluate_quality(
    metrics: DataFrame,
    references: DataFrame,
    thresholds: DistanceThresholds = DistanceThresholds(),
) -> DataFrame:
    """Add `base_failed`, `kept`, `character_distance` and `word_distance` to the output of `add_text_metrics`.

    A distance is null, and does not cause rejection, if the text is below the minimum length or has no reference.
    """
    temp_col = unique_column_name(metrics, "_reference")
    checks = thresholds._asdict().items()
    base_failed = fails_basic_rule(col("n_words"), col("n_repeat_words"))
    distance_cols = [
        check.distance(col(f"{kind}_counts"), col(temp_col)[kind]).alias(kind)
        for kind, check in checks
    ]

    def build_result(distances: Column) -> Column:
        chars_pass, words_pass = (
            check.admits(col(f"{kind}_counts"), distances[kind])
            for kind, check in checks
        )
        flags = base_failed.alias("base_failed"), (
            ~base_failed & chars_pass & words_pass
        ).alias("kept")
        return struct(
            *flags, *(distances[kind].alias(f"{kind}_distance") for kind, _ in checks)
        )

    return with_struct_fields(
        _join_by_language(metrics, references, temp_col, "word"),
        let(struct(*distance_cols), build_result),
    ).drop(temp_col)


def _explode_distinct_words(docs: DataFrame) -> DataFrame:
    """Return one row per distinct `word` in each document, with its `lang` and, for long words, a hash `bucket`."""
    occurrences = docs.select(
        "lang", explode(array_distinct(words("text"))).alias("word")
    )
    bucket = when(
        F.length("word") > SHORT_WORD_LENGTH, pmod(F.hash("word"), N_WORD_BUCKETS)
    )
    return occurrences.withColumn("bucket", bucket)


def _explode_words_in_buckets(docs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return occurrences of the long words in `buckets`, or of all long words if `buckets` is too large to broadcast.

    Documents in a language with no candidate buckets are not tokenized again.
    """
    buckets = checkpoint(buckets)
    if buckets.count() > MAX_BROADCAST_ROWS:
        return _explode_distinct_words(docs).filter("bucket IS NOT NULL")
    lookup = broadcast(buckets)
    return _explode_distinct_words(docs.join(lookup, "lang", "left_semi")).join(
        lookup, ["lang", "bucket"], "left_semi"
    )


def _get_top_words(occurrences: DataFrame, n_words: int) -> DataFrame:
    """Return the top alphabetic words per language by the sum of `n`, with their rank in `place`.

    Spark applies the limit within each task before ranking, so no task sorts a language's full vocabulary.
    """
    # Match the pattern inside the aggregation so that it runs once per word, not once per occurrence.
    counts = occurrences.groupBy("lang", "word").agg(
        when(col("word").rlike(COMMON_WORD_PATTERN), F.sum("n")).alias("n")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "word"))
    return (
        counts.filter("n > 0").withColumn("place", rank).filter(col("place") <= n_words)
    )


def _join_by_language(
    df: DataFrame, lookup: DataFrame, name: str, largest_array: str
) -> DataFrame:
    """Left-join `lookup` on `lang` as the struct column `name`. `largest_array` counts towards the broadcast size."""
    lookup_structs = broadcast_if_small(
        lookup.select(struct("*").alias(name)), size(col(name)[largest_array]) + 1
    )
    return df.join(lookup_structs, col("lang").eqNullSafe(col(name)["lang"]), "left")


def _character_class_histogram(word_chars: Column) -> Column:
    """Count characters by class. Most are ASCII whitespace or a-z, which a fast regex strips before the slow ones."""

    def count_classes(remaining: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(F.length(remaining))
        return let(
            regexp_replace(remaining, patterns[0], ""),
            lambda unmatched: concat(
                array(F.length(remaining) - F.length(unmatched)),
                count_classes(unmatched, patterns[1:]),
            ),
        )

    def build_histogram(remaining: Column) -> Column:
        ascii_counts = array(
            word_chars - F.length(remaining), F.length(text) - word_chars
        )
        other_counts = count_classes(remaining, list(CHARACTER_CLASSES.values()))
        return zip_with(
            other_counts, ascii_counts, lambda a, b: a + coalesce(b, lit(0))
        )

    text = coalesce("text", lit(""))
    return let(
        regexp_replace(text, f"[{string.ascii_lowercase}{string.whitespace}]+", ""),
        build_histogram,
    )


def _common_word_histogram(tokens: Column, lookup: Column) -> Column:
    def find_position(word: Column) -> Column:
        return when(
            octet_length(word) <= lookup["longest"], find_in_set(word, lookup["listed"])
        ).otherwise(0)

    def build_histogram(hits: Column) -> Column:
        counts = transform(
            lookup["words"],
            lambda _, index: size(hits) - size(array_remove(hits, index + 1)),
        )
        return concat(counts, array(size(tokens) - size(hits)))

    return let(array_remove(transform(tokens, find_position), 0), build_histogram)


def _mean_histograms(
    metrics: DataFrame, thresholds: DistanceThresholds, min_documents: int
) -> DataFrame:
    """Sum the normalized histograms per language, over the documents that meet the minimum length."""

    def normalize(kind: str, threshold: DistanceThreshold) -> Column:
        counts = col(f"{kind}_counts")
        scaled = let(
            total(counts),
            lambda n_total: transform(
                counts, lambda n: (n / n_total * SHARE_SCALE).cast("long")
            ),
        )
        return (
            when(total(counts) >= max(threshold.min_length, 1), scaled)
            .otherwise(array())
            .alias(kind)
        )

    def sum_shares(kind: str) -> Column:
        return when(
            F.count(f"share.{kind}") >= min_documents, F.sum(f"share.{kind}")
        ).alias(kind)

    normalized = metrics.select("lang", *map(normalize, thresholds._fields, thresholds))
    bins = normalized.select(
        "lang", posexplode(arrays_zip(*thresholds._fields)).alias("bin", "share")
    )
    bins = bins.groupBy("lang", "bin").agg(*map(sum_shares, thresholds._fields))
    sorted_bins = sort_array(collect_list(struct("bin", *thresholds._fields)))
    return bins.groupBy("lang").agg(
        *(array_compact(sorted_bins[kind]).alias(kind) for kind in thresholds._fields)
    )
