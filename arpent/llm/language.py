"""Language identification with a byte-level convolutional neural network (based on Kim 2014).

Each text is lowercased and split into fixed-size windows. Convolution filters of several widths are applied to each
window, followed by max pooling and a softmax over the languages. A text's distribution is the mean over all its
windows, weighted by letter count.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from arpent.kernels.arrays import parent_indices
from arpent.llm.batches import map_texts, to_struct_array, sanitize_text
from arpent.llm.rows import sample_training_rows, with_struct_fields

UNDETERMINED = "und"
WINDOW_SIZE_BYTES = 128
# Pads the last window of a text. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF
EXCERPT_CHARACTERS = 250
# Small enough for a batch's activations to stay in the CPU cache.
WINDOWS_PER_BATCH = 32
LEARNING_RATE = 0.02


class LanguageModel(NamedTuple):
    """CNN parameters: filters shaped [offset, byte, filter] per width, activation thresholds and the softmax layer."""

    languages: list[str]
    filters: list[np.ndarray]
    thresholds: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return feature maps shaped [position, window, filter]. On one-hot bytes, convolution is a sum of lookups."""
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.filters:
            n_positions = WINDOW_SIZE_BYTES - len(kernel) + 1
            feature_maps.append(kernel[0].take(bytes_by_position[:n_positions], axis=0))
            for offset in range(1, len(kernel)):
                feature_maps[-1] += kernel[offset].take(
                    bytes_by_position[offset : offset + n_positions], axis=0
                )
        return feature_maps

    def classify(self, feature_maps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's max-pooled ReLU activations and language probabilities."""
        pooled = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps])
            - self.thresholds,
            0,
        )
        logits = np.einsum("wf,fl->wl", pooled, self.weights) + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_docs: DataFrame,
    widths: tuple[int, ...] = (2, 3, 4),
    n_filters: int = 16,
    n_steps: int = 1200,
    max_rows: int = 12_000,
) -> LanguageModel:
    """Train a model with `n_filters` filters per width to predict `lang` from `text`.

    Training uses at most `max_rows` rows, balanced across languages, with one excerpt from anywhere in each text.
    Rows with a null language or no letters are ignored, and duplicates count once. Empty input gives a model with no
    languages.
    """
    text = sanitize_text("text")
    start = 1 + pmod(
        xxhash64("text"), greatest(length(text) - EXCERPT_CHARACTERS, lit(0)) + 1
    )
    excerpts = labelled_docs.select(
        "lang", substring(text, start, EXCERPT_CHARACTERS).alias("text")
    )
    sample = sample_training_rows(excerpts, max_rows, by="lang").toArrow()
    sample = sample.filter(_has_letter(sample["text"]))
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)

    rng = np.random.default_rng(0)
    n_pooled = len(widths) * n_filters
    model = LanguageModel(
        languages=languages.tolist(),
        filters=[
            0.1 * rng.standard_normal((width, 256, n_filters), np.float32)
            for width in widths
        ],
        thresholds=np.zeros(n_pooled, np.float32),
        weights=0.1 * rng.standard_normal((n_pooled, len(languages)), np.float32),
        biases=np.zeros(len(languages), np.float32),
    )
    if len(languages) > 1:
        windows, text_indices, _ = _extract_windows(sample["text"].combine_chunks())
        _train(model, windows, labels[text_indices], n_steps, rng)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full `text` as `lang_pred`, and its probability as `score`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages. Ties go
    to the first language in code point order. Duplicate rows are preserved.
    """
    return with_struct_fields(
        docs,
        map_texts(partial(_predict, model), "text", "lang_pred string, score double"),
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")


def _extract_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows that contain letters, with each one's text index and count of possible letter bytes."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    sizes = [len(text) // WINDOW_SIZE_BYTES + 1 for text in lowered]
    # The leading space marks a word boundary for the filters.
    padded = (
        (b" " + text).ljust(size * WINDOW_SIZE_BYTES, bytes([PADDING_BYTE]))
        for text, size in zip(lowered, sizes)
    )
    windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, WINDOW_SIZE_BYTES)
    is_letter = (windows >= ord("a")) & (windows <= ord("z")) | (windows >= 0x80) & (
        windows != PADDING_BYTE
    )
    n_letters = np.count_nonzero(is_letter, axis=1)
    return (
        windows[n_letters > 0],
        parent_indices(sizes)[n_letters > 0],
        n_letters[n_letters > 0],
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    languages = np.array([UNDETERMINED, *model.languages], object)
    weighted_probs = np.zeros((len(texts), len(languages)))
    if model.languages:
        windows, text_indices, n_letters = _extract_windows(texts)
        for start in range(0, len(windows), WINDOWS_PER_BATCH):
            batch = slice(start, start + WINDOWS_PER_BATCH)
            _, probs = model.classify(model.responses(windows[batch]))
            np.add.at(
                weighted_probs[:, 1:],
                text_indices[batch],
                probs * n_letters[batch, None],
            )
    weighted_probs *= _has_letter(texts).to_numpy(zero_copy_only=False)[:, None]
    scores = weighted_probs.max(axis=1) / np.maximum(
        weighted_probs.sum(axis=1), np.finfo(float).tiny
    )
    return to_struct_array(
        lang_pred=pa.array(languages[weighted_probs.argmax(axis=1)], pa.string()),
        score=scores,
    )


def _train(
    model: LanguageModel,
    windows: np.ndarray,
    labels: np.ndarray,
    n_steps: int,
    rng: np.random.Generator,
):
    """Minimise cross-entropy with Adam, in place. About half the windows are truncated to also train on short texts."""
    params = [*model.filters, model.thresholds, model.weights, model.biases]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        rows = rng.integers(len(windows), size=WINDOWS_PER_BATCH)
        lengths = rng.integers(4, 2 * WINDOW_SIZE_BYTES, size=(WINDOWS_PER_BATCH, 1))
        batch = np.where(
            np.arange(WINDOW_SIZE_BYTES) < lengths, windows[rows], PADDING_BYTE
        )
        step_size = (
            LEARNING_RATE
            * (1 - (step - 1) / n_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            params,
            first_moments,
            second_moments,
            compute_gradients(model, batch, labels[rows]),
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-6)


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Return mean cross-entropy gradients for the filters of each width, the thresholds, the weights and the biases."""
    feature_maps = model.responses(windows)
    pooled, grad_logits = model.classify(feature_maps)
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits /= len(labels)
    grad_pooled = grad_logits @ model.weights.T * (pooled > 0)

    grad_filters = [np.zeros_like(kernel) for kernel in model.filters]
    for grad_kernel, feature_map, grad_max in zip(
        grad_filters, feature_maps, np.hsplit(grad_pooled, len(feature_maps))
    ):
        max_positions = feature_map.argmax(axis=0)
        for offset, grad_table in enumerate(grad_kernel):
            byte_values = np.take_along_axis(windows, max_positions + offset, axis=1)
            np.add.at(
                grad_table, (byte_values, np.arange(max_positions.shape[1])), grad_max
            )
    return [
        *grad_filters,
        -grad_pooled.sum(axis=0),
        pooled.T @ grad_logits,
        grad_logits.sum(axis=0),
    ]
