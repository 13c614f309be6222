"""Toxicity scoring using gradient-boosted trees on dense document-level features, with isotonic calibration.

Features include lexicon term densities, the proximity of those terms to second-person pronouns, and rates of
capitalization, punctuation and obfuscation. The fixed word lists are supplemented by a lexicon induced from the labels:
words and stems that occur far more often in toxic documents than in non-toxic ones.

Training is cross-fitted to avoid target leakage. Features use out-of-fold lexicons and calibration uses out-of-fold
predictions, so both reflect performance on unseen text.
"""

import re
import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    ln,
    pmod,
    when,
    xxhash64,
)

from arpent.kernels.arrays import to_list_array
from arpent.llm import batches, lexicons
from arpent.llm.batches import (
    Words,
    map_texts,
    iter_slices,
    compute_word_shapes,
    split_words,
    to_struct_array,
    count_pairs,
    sanitize_text,
)
from arpent.llm.boosting import (
    BoostedTrees,
    IsotonicCalibrator,
    fit_isotonic,
    fit_boosted_trees,
)
from arpent.llm.rows import sample_training_rows, with_struct_fields
from arpent.scratch import materialize_to_parquet

N_FOLDS = 4
STEM_LENGTH = 5
# A term's weight is the increase in the log-odds of toxicity, smoothed by adding this many pseudo-documents of average
# toxicity to those containing the term. The lexicon keeps terms with a weight of at least WEAK.
PRIOR_DOCUMENTS = 4
WEAK, STRONG = 1.8, 3.0
NEAR_WORDS, PASSAGE_WORDS = 5, 50

_TRIM_CHARACTERS = string.punctuation + "«»“”„‘’¡¿…"
_SEED_LEXICONS = (lexicons.INSULTS, lexicons.PROFANITY, lexicons.THREATS)


class Lexicon(NamedTuple):
    """Weighted words and stems. Stems are marked with a trailing hyphen."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        """Look up each term's weight, defaulting to 0 for unknown terms."""
        return np.append(self.weights, 0)[
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
        ]


class ToxicityModel(NamedTuple):
    """The induced lexicon, per-fold tree ensembles, and a calibrator mapping their mean log-odds to a probability."""

    lexicon: Lexicon
    ensembles: list[BoostedTrees]
    calibration: IsotonicCalibrator


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    n_trees: int = 50,
    depth: int = 3,
    max_rows: int = 16_000,
    max_terms: int = 30_000,
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1.

    Training samples at most `max_rows` labels, and the lexicon is capped at `max_terms`. Text stays on the executors;
    only features are collected. Null IDs and invalid labels are ignored. Rows are deduplicated by ID and by text, and
    labeled toxic if any duplicate is. With no labels, the model scores every document 0.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("toxic").isin(0, 1)
    ).select("doc_id", "toxic")
    texts = docs.select("doc_id", sanitize_text("text").alias("text"))
    texts = texts.join(
        broadcast(sample_training_rows(valid_labels, max_rows)), "doc_id"
    )
    texts = texts.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.max("toxic").alias("toxic")
    )
    by_digest = texts.groupBy(xxhash64("text").alias("digest"))
    sample = by_digest.agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
    sample = materialize_to_parquet(
        sample.withColumn("fold", pmod("digest", lit(N_FOLDS)))
    )

    *by_fold, lexicon = _induce_lexicons(sample, max_terms)
    schema = "digest long, toxic int, fold long, features array<double>"
    train_data = sample.withColumn("toxic", col("toxic").cast("int"))
    train_data = (
        train_data.mapInArrow(partial(_featurize_batches, by_fold), schema)
        .toArrow()
        .sort_by("digest")
    )
    if not len(train_data):
        return ToxicityModel(lexicon, [], fit_isotonic(np.zeros(0), np.zeros(0)))

    feature_matrix = (
        pc.list_flatten(train_data["features"]).to_numpy().reshape(len(train_data), -1)
    )
    toxic = train_data["toxic"].to_numpy()
    fold = train_data["fold"].to_numpy()
    ensembles = [
        fit_boosted_trees(feature_matrix[fold != k], toxic[fold != k], n_trees, depth)
        for k in range(N_FOLDS)
    ]
    out_of_fold_log_odds = np.choose(
        fold, [trees.log_odds(feature_matrix) for trees in ensembles]
    )
    return ToxicityModel(lexicon, ensembles, fit_isotonic(out_of_fold_log_odds, toxic))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and `predicted` (1 if score >= threshold, else 0).

    Null text is scored as empty text, whose features are all 0. Duplicate rows are preserved and get the same score.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        lexicon, ensembles, calibration = model
        feature_matrix = features(texts, lexicon)
        log_odds = sum(
            (trees.log_odds(feature_matrix) / len(ensembles) for trees in ensembles),
            np.zeros(len(texts)),
        )
        probability = calibration(log_odds)
        return to_struct_array(
            score=probability, predicted=(probability >= threshold).astype(np.int32)
        )

    return with_struct_fields(
        docs, map_texts(score_batch, "text", "score double, predicted int")
    )


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Stack the output of `extract_dense_features` into a matrix with one row per text."""
    return np.column_stack(
        list(extract_dense_features(texts, lexicon).values())
    ).astype(float)


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute dense features for a batch of texts, keyed by feature name."""
    words = split_words(texts)
    shapes = compute_word_shapes(words.vocabulary)
    normalized = _normalize_words(words.vocabulary)
    is_mixed = (shapes.kinds & batches.LETTER > 0) & (
        shapes.kinds & (batches.DIGIT | batches.SYMBOL) > 0
    )
    is_stretched = shapes.kinds & batches.STRETCHED > 0
    has_inner_exclamation = (shapes.kinds & batches.EXCLAMATION > 0) & (
        shapes.last != batches.EXCLAMATION
    )
    deobfuscated = _deobfuscate_words(
        words.vocabulary, normalized, is_mixed | is_stretched | has_inner_exclamation
    )

    def is_in(word_list: list[str]) -> np.ndarray:
        return pc.is_in(deobfuscated, pa.array(word_list)).to_numpy(
            zero_copy_only=False
        )[words.code]

    insults, profanity, threats = map(is_in, _SEED_LEXICONS)
    word_weight, stem_weight = (
        lexicon.weigh(terms)[words.code]
        for terms in (deobfuscated, _stem_words(deobfuscated))
    )
    weight = np.maximum(word_weight, stem_weight)
    is_abuse = insults | profanity | (weight >= STRONG)
    distance = _distance_to_nearest(
        words, is_abuse | threats, is_in(lexicons.SECOND_PERSON)
    )
    style_masks = {
        "capitals": (shapes.kinds & batches.LETTER == batches.UPPER)
        & (shapes.length > 1),
        "capitalised": shapes.first == batches.UPPER,
        "exclamations": shapes.kinds & batches.EXCLAMATION > 0,
        "punctuation": shapes.kinds & (batches.STOP | batches.PUNCTUATION) > 0,
        "mixed spellings": is_mixed,
        "stretched spellings": is_stretched,
        "masked abuse": pc.not_equal(deobfuscated, normalized).to_numpy(
            zero_copy_only=False
        ),
    }
    return {
        "abuse": words.share(is_abuse),
        "abuse count": words.count(is_abuse),
        "abuse in worst passage": _max_count_per_passage(words, is_abuse),
        "insults": words.share(insults),
        "profanity": words.share(profanity),
        "threats": words.share(threats),
        "strong words": words.share(word_weight >= STRONG),
        "strong stems": words.share(stem_weight >= STRONG),
        "weak words": words.share(word_weight >= WEAK),
        "weak stems": words.share(stem_weight >= WEAK),
        "heaviest term": _max_per_text(words, weight > 0, weight[weight > 0]),
        "second person": words.share(is_in(lexicons.SECOND_PERSON)),
        "abuse near second person": words.share(distance <= NEAR_WORDS),
        "nearness of second person": _max_per_text(
            words, distance < np.inf, 1 / (1 + distance[distance < np.inf])
        ),
        **{name: words.share(mask[words.code]) for name, mask in style_masks.items()},
    }


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(vocabulary), _TRIM_CHARACTERS).cast(pa.string())


def _stem_words(normalized: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH), "-", ""
    )


def _deobfuscate_words(
    vocabulary: pa.Array, normalized: pa.Array, is_candidate: np.ndarray
) -> pa.Array:
    """Restore seed words obfuscated with leetspeak, repeated letters or asterisks: `1d10t`, `stuuupid`, `f*ck`."""
    collapse_repeats = partial(re.compile(r"(.)(?=\1)").sub, "")
    seed_words = [word for word_list in _SEED_LEXICONS for word in word_list]
    word_by_variant = {collapse_repeats(word): word for word in seed_words}
    for word in seed_words:
        for start in range(1, len(word) - 1):
            for end in range(start + 1, len(word)):
                word_by_variant.setdefault(
                    collapse_repeats(f"{word[:start]}*{word[end:]}"), word
                )

    leet_table = str.maketrans(lexicons.LEETSPEAK_MAP)
    trim_chars = _TRIM_CHARACTERS.replace("$", "").replace("@", "")
    candidates = zip(
        vocabulary.filter(is_candidate).to_pylist(),
        normalized.filter(is_candidate).to_pylist(),
    )
    deobfuscated = [
        word_by_variant.get(
            collapse_repeats(raw.lower().strip(trim_chars).translate(leet_table)),
            fallback,
        )
        for raw, fallback in candidates
    ]
    return pc.replace_with_mask(
        normalized, is_candidate, pa.array(deobfuscated, normalized.type)
    )


def _max_per_text(words: Words, mask: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the maximum value among each text's flagged words, or 0 if there are none."""
    maxima = np.zeros(len(words.per_text))
    np.maximum.at(maxima, words.text[mask], values)
    return maxima


def _flagged_positions(words: Words, mask: np.ndarray) -> np.ndarray:
    """Return the positions of flagged words, offset so that different texts are more than one passage apart."""
    return np.flatnonzero(mask) + words.text[mask] * PASSAGE_WORDS


def _max_count_per_passage(words: Words, mask: np.ndarray) -> np.ndarray:
    positions = _flagged_positions(words, mask)
    return _max_per_text(
        words,
        mask,
        np.searchsorted(positions, positions + PASSAGE_WORDS)
        - np.arange(len(positions)),
    )


def _distance_to_nearest(
    words: Words, mask: np.ndarray, target_mask: np.ndarray
) -> np.ndarray:
    """Return each flagged word's distance to the nearest target within a passage, and infinity for all other words."""
    positions = _flagged_positions(words, mask)
    targets = np.concatenate(
        [[-np.inf], _flagged_positions(words, target_mask), [np.inf]]
    )
    next_idx = np.searchsorted(targets, positions)
    nearest = np.minimum(
        targets[next_idx] - positions, positions - targets[next_idx - 1]
    )
    distance = np.full(len(mask), np.inf)
    distance[mask] = np.where(nearest <= PASSAGE_WORDS, nearest, np.inf)
    return distance


def _extract_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct words and stems in each text."""
    words = split_words(texts)
    normalized = _normalize_words(words.vocabulary)
    terms = pa.concat_arrays([normalized, _stem_words(normalized)]).dictionary_encode()
    codes = terms.indices.to_numpy()[
        np.append(words.code, words.code + len(normalized))
    ]
    text_idx, term_idx, _ = count_pairs(np.tile(words.text, 2), codes)
    return to_list_array(
        terms.dictionary.take(term_idx), np.bincount(text_idx, minlength=len(texts))
    )


def _induce_lexicons(
    sample: DataFrame, max_terms: int, max_term_length: int = 40
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""
    n_toxic, n_rows = sample.agg(count_if(col("toxic") == 1), count("*")).first()
    base_rate = (n_toxic + 1) / (n_rows + 2)

    def compute_weight(held_out_fold: int) -> Column:
        n_positive, n_negative = (
            count_if((col("toxic") == label) & (col("fold") != held_out_fold))
            for label in (1, 0)
        )
        weight = ln(
            (n_positive / base_rate + PRIOR_DOCUMENTS)
            / (n_negative / (1 - base_rate) + PRIOR_DOCUMENTS)
        )
        return when(weight >= WEAK, weight).otherwise(0.0)

    doc_terms = sample.select(
        "toxic",
        "fold",
        explode(map_texts(_extract_terms, "text", "array<string>")).alias("term"),
    )
    terms = doc_terms.filter(length("term").between(2, max_term_length)).groupBy("term")
    terms = terms.agg(array(*map(compute_weight, range(N_FOLDS + 1))).alias("weights"))
    terms = (
        terms.filter(array_max("weights") > 0)
        .orderBy(desc(array_max("weights")), "term")
        .limit(max_terms)
    )
    top_terms = terms.toArrow()
    weights = (
        pc.list_flatten(top_terms["weights"]).to_numpy().reshape(-1, N_FOLDS + 1).T
    )
    return [
        Lexicon(top_terms["term"].filter(w > 0).combine_chunks(), w[w > 0])
        for w in weights
    ]


def _featurize_batches(
    by_fold: list[Lexicon], sample: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in sample:
        for fold, lexicon in enumerate(by_fold):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            for rows in (
                fold_batch[row_slice] for row_slice in iter_slices(fold_batch["text"])
            ):
                values = features(rows["text"], lexicon)
                feature_vectors = to_list_array(
                    values.ravel(), np.full(len(values), values.shape[1])
                )
                yield rows.drop_columns("text").append_column(
                    "features", feature_vectors
                )
