"""A weakly supervised quality classifier that needs no manual labels.

Heuristic labelling functions vote good or bad on each document, or abstain. Expectation-maximisation estimates their
accuracies from their agreement across the corpus (Dawid and Skene 1979; Ratner et al. 2016). The posterior labels then
train a linear scorer on hashed features, which also generalises to texts on which every labeller abstains.
"""

import zlib
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from arpent.kernels.arrays import to_list_array, offsets, parent_indices, concat_ranges
from arpent.llm import batches
from arpent.llm.batches import (
    WordShapes,
    Words,
    map_texts,
    compute_word_shapes,
    split_words,
    to_struct_array,
    count_pairs,
)
from arpent.llm.rows import sample_training_rows, with_struct_fields


class QualitySignals(NamedTuple):
    """Inputs to the labelling functions, with one value per text. All but `n_words` are fractions of the word count.

    `echoes` measures consecutive repeats of a word. A prose word has a lowercase letter, has no symbols and does not
    repeat the previous word. Only prose words count towards `short` and `sentence_ends`.
    """

    n_words: np.ndarray
    prose: np.ndarray
    capitals: np.ndarray
    symbols: np.ndarray
    exclaimed: np.ndarray
    sentence_ends: np.ndarray
    short: np.ndarray
    echoes: np.ndarray
    commonest: np.ndarray


LabellingFunction = Callable[[QualitySignals], np.ndarray]


def vote(good: np.ndarray | bool = False, bad: np.ndarray | bool = False) -> np.ndarray:
    """Encode votes as -1 where `bad`, else 1 where `good`, else 0 (abstain)."""
    return np.where(bad, -1, np.where(good, 1, 0))


LABELLING_FUNCTIONS: Mapping[str, LabellingFunction] = {
    "fragment": lambda signals: vote(bad=signals.n_words < 5),
    "shouting": lambda signals: vote(bad=signals.capitals > 0.3),
    "exclaiming": lambda signals: vote(bad=signals.exclaimed > 0.3),
    "symbols": lambda signals: vote(bad=signals.symbols > 0.15),
    "stutter": lambda signals: vote(bad=signals.echoes > 0.2),
    "one word dominates": lambda signals: vote(
        bad=(signals.commonest > 0.25) & (signals.n_words >= 20)
    ),
    "plain words": lambda signals: vote(
        good=signals.prose > 0.75, bad=signals.prose < 0.6
    ),
    "function words": lambda signals: vote(
        good=signals.short > 0.15, bad=(signals.short < 0.05) & (signals.n_words >= 20)
    ),
    "sentences": lambda signals: vote(
        signals.sentence_ends > 0.02,
        (signals.sentence_ends < 0.01) & (signals.n_words >= 50),
    ),
}

N_EPOCHS = 5
BATCH_ROWS = 32
MIN_STEPS = 500
LEARNING_RATE = 0.5
DAMPING = 0.05


class LabelModel(NamedTuple):
    """The joint distribution of true class (bad, good) and vote (bad, abstain, good) for each labeller."""

    confusion: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labeller, excluding abstentions."""
        return (self.confusion[:, 0, 0] + self.confusion[:, 1, 2]) / self.confusion[
            :, :, ::2
        ].sum(axis=(1, 2))

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes. Abstentions also count as evidence."""
        log_bad, log_good = np.log(self.confusion).swapaxes(0, 1)
        prior_logit = np.diff(np.log(self.confusion[0].sum(axis=1)))
        return _sigmoid(
            prior_logit
            + (log_good - log_bad - prior_logit)[
                np.arange(len(log_good)), votes + 1
            ].sum(axis=1)
        )


class QualityModel(NamedTuple):
    """The labelling functions, the fitted label model and the scorer's weight for each hash bucket."""

    labellers: Mapping[str, LabellingFunction]
    labels: LabelModel
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labellers: Mapping[str, LabellingFunction] = LABELLING_FUNCTIONS,
    n_buckets: int = 1 << 18,
    max_rows: int = 6000,
    max_bytes: int = 24 << 20,
) -> QualityModel:
    """Fit a quality model on the `text` of unlabelled documents.

    Labeller accuracies are estimated from all rows, aggregated into counts of at most 3 ** len(labellers) vote
    patterns. The scorer is fitted on a sample of distinct full texts, limited to `max_rows` rows and `max_bytes` in
    total. Null text is treated as empty. Empty input gives a model that scores everything 0.5.
    """
    vote_lists = map_texts(
        partial(_compute_vote_lists, labellers), "text", "array<tinyint>"
    )
    patterns = docs.groupBy(vote_lists.alias("votes")).count().toArrow()
    votes = pc.list_flatten(patterns["votes"]).to_numpy().reshape(-1, len(labellers))
    order = np.lexsort(votes.T)
    label_model = fit_label_model(votes[order], patterns["count"].to_numpy()[order])

    model = QualityModel(labellers, label_model, np.zeros(n_buckets, np.float32))
    example = map_texts(
        partial(_build_training_examples, model),
        "text",
        "label double, buckets array<int>, values array<float>",
    )
    examples = (
        with_struct_fields(_sample_texts(docs, max_rows, max_bytes), example)
        .drop("text")
        .toArrow()
    )
    return model._replace(weights=_fit_scorer(examples, n_buckets))


def score_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Add the label model's posterior `weak_label` and the scorer's `score`, both in [0, 1], and a `kept` flag.

    Scores depend only on the full `text`. Duplicates are preserved and get the same score. A text that is null or has
    no words scores 0. The `min_score` threshold is inclusive.
    """
    schema = "weak_label double, score double, kept boolean"
    return with_struct_fields(
        docs, map_texts(partial(_score_texts, model, min_score), "text", schema)
    )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-8
) -> LabelModel:
    """Fit the label model by expectation-maximisation on distinct vote patterns, weighted by `counts`.

    Initialising from the majority vote also determines which class is the good one. Add-one smoothing keeps every cell
    of the confusion matrix nonzero.
    """
    one_hot_votes = votes[:, :, None] == np.array([-1, 0, 1])
    p_good = (np.sign(votes.sum(axis=1)) + 1) / 2
    while True:
        confusion_counts = (
            np.einsum(
                "p,cp,plv->lcv", counts, np.array([1 - p_good, p_good]), one_hot_votes
            )
            + 1
        )
        model = LabelModel(confusion_counts / confusion_counts[0].sum())
        prev_p_good = p_good
        p_good = model.posterior(votes)
        if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
            return model


def _sample_texts(docs: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample texts with their `digest`. Sampling runs on digests and sizes, so only the selected texts are shuffled."""
    texts = docs.select(xxhash64("text").alias("digest"), "text")
    sizes = texts.select("digest", octet_length("text").alias("size")).filter(
        col("size") <= max_bytes
    )
    sample = sample_training_rows(sizes, max_rows).toArrow()
    sampled_digests = sample.filter(
        np.cumsum(sample["size"].to_numpy()) <= max_bytes
    ).select(["digest"])
    sampled_digests = broadcast(
        docs.sparkSession.createDataFrame(sampled_digests, "digest long")
    )
    return texts.join(sampled_digests, "digest").dropDuplicates(["digest"])


def _compute_votes(
    labellers: Mapping[str, LabellingFunction], words: Words, word_shapes: WordShapes
) -> np.ndarray:
    letter_flags = word_shapes.kinds & batches.LETTER
    has_no_symbols = word_shapes.kinds & batches.SYMBOL == 0
    is_repeat = words.follows() & (words.code == np.roll(words.code, 1))
    is_prose = (has_no_symbols & (letter_flags & batches.LOWER > 0))[
        words.code
    ] & ~is_repeat
    text_indices, _, counts = count_pairs(words.text, words.code)
    top_word_counts = np.zeros_like(words.per_text)
    np.maximum.at(top_word_counts, text_indices, counts)
    signals = QualitySignals(
        n_words=words.per_text,
        prose=words.share(is_prose),
        capitals=words.share(
            ((letter_flags == batches.UPPER) & (word_shapes.length > 1))[words.code]
        ),
        symbols=words.share(~has_no_symbols[words.code]),
        exclaimed=words.share((word_shapes.last == batches.EXCLAMATION)[words.code]),
        sentence_ends=words.share(
            is_prose & (word_shapes.last == batches.STOP)[words.code]
        ),
        short=words.share(is_prose & (word_shapes.length <= 3)[words.code]),
        echoes=words.share(is_repeat),
        commonest=top_word_counts / np.maximum(words.per_text, 1),
    )
    return np.column_stack(
        [labeller(signals) for labeller in labellers.values()]
    ).astype(np.int8)


def _extract_features(
    words: Words, word_shapes: WordShapes, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed features (text index, bucket, value) for words, shapes, shape bigrams and text length.

    A shape encodes a word's character classes. Values are square roots of relative frequencies, so they do not grow
    with text length.
    """
    lowered = (
        pc.utf8_lower(words.vocabulary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    word_hash = np.fromiter(map(zlib.crc32, lowered), np.int64, len(lowered))[
        words.code
    ]
    shape = (word_shapes.kinds.astype(np.int64) << 8 | word_shapes.last)[words.code]
    sized_shape = (
        shape << 16
        | (
            word_shapes.first.astype(np.int64) << 8
            | np.minimum(word_shapes.length // 4, 4)
        )[words.code]
    )
    is_repeat = words.code == np.roll(words.code, 1)
    shape_bigram = (
        np.where(words.follows(), np.roll(shape, 1) << 1 | is_repeat, 0) << 16 | shape
    )
    length_bin = np.minimum(np.log2(np.maximum(words.per_text, 1)).astype(np.int64), 6)[
        words.text
    ]

    keys = np.concatenate(
        [
            key << 2 | family
            for family, key in enumerate(
                (word_hash, sized_shape, shape_bigram, length_bin)
            )
        ]
    )
    hashed = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 32) * np.uint64(
        n_buckets
    ) >> 32
    text_indices, buckets, counts = count_pairs(
        np.tile(words.text, 4), hashed.view(np.int64)
    )
    return text_indices, buckets, np.sqrt(counts / words.per_text[text_indices])


def _compute_vote_lists(
    labellers: Mapping[str, LabellingFunction], texts: pa.Array
) -> pa.Array:
    words = split_words(texts)
    return to_list_array(
        _compute_votes(labellers, words, compute_word_shapes(words.vocabulary)).ravel(),
        np.full(len(texts), len(labellers)),
    )


def _build_training_examples(model: QualityModel, texts: pa.Array) -> pa.Array:
    words = split_words(texts)
    word_shapes = compute_word_shapes(words.vocabulary)
    text_indices, buckets, values = _extract_features(
        words, word_shapes, len(model.weights)
    )
    sizes = np.bincount(text_indices, minlength=len(texts))
    return to_struct_array(
        label=model.labels.posterior(
            _compute_votes(model.labellers, words, word_shapes)
        ),
        buckets=to_list_array(buckets.astype(np.int32), sizes),
        values=to_list_array(values.astype(np.float32), sizes),
    )


def _score_texts(model: QualityModel, min_score: float, texts: pa.Array) -> pa.Array:
    labels, buckets, values = _build_training_examples(model, texts).flatten()
    terms = model.weights[buckets.values.to_numpy()] * values.values.to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    scores = np.where(
        sizes > 0, _sigmoid(np.bincount(parent_indices(sizes), terms, len(texts))), 0.0
    )
    return to_struct_array(weak_label=labels, score=scores, kept=scores >= min_score)


def _fit_scorer(examples: pa.Table, n_buckets: int) -> np.ndarray:
    """Fit logistic regression on soft labels with AdaGrad. Damping limits overfitting on rare words."""
    weights = np.zeros(n_buckets)
    sum_sq_grads = np.full(n_buckets, DAMPING**2)
    labels = examples["label"].to_numpy()
    sizes = pc.list_value_length(examples["buckets"]).to_numpy()
    buckets, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("buckets", "values")
    )
    starts = offsets(sizes)
    digest_order = np.argsort(examples["digest"].to_numpy())
    rng = np.random.default_rng(0)

    for _ in range(
        max(MIN_STEPS, N_EPOCHS * len(labels) // BATCH_ROWS) if len(labels) else 0
    ):
        batch = rng.choice(digest_order, BATCH_ROWS)
        entries = concat_ranges(starts[batch], sizes[batch])
        row_indices = parent_indices(sizes[batch])
        errors = (
            _sigmoid(
                np.bincount(
                    row_indices, weights[buckets[entries]] * values[entries], BATCH_ROWS
                )
            )
            - labels[batch]
        )
        active_buckets, bucket_indices = np.unique(
            buckets[entries], return_inverse=True
        )
        grad = (
            np.bincount(bucket_indices, errors[row_indices] * values[entries])
            / BATCH_ROWS
        )
        sum_sq_grads[active_buckets] += grad**2
        weights[active_buckets] -= (
            LEARNING_RATE * grad / np.sqrt(sum_sq_grads[active_buckets])
        )
    return weights.astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)
