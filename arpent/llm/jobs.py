"""Jobs that run the corpus operators on a directory of tables with their production parameters."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from arpent.llm.conflict_packing import pack_with_conflicts
from arpent.llm.divergence import apply_quality_rules
from arpent.llm.language import fit_language_model, identify_language
from arpent.llm.mixing import round_robin_weights, plan_mix
from arpent.llm.quality_model import fit_quality_model, score_quality
from arpent.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, group_near_duplicates
from arpent.llm.tables import load
from arpent.llm.token_shards import write_token_shards
from arpent.llm.toxicity import fit_toxicity_model, score_toxicity
from arpent.llm.url_filters import evaluate_urls
from arpent.llm.vocabularies import read_vocabulary
from arpent.llm.winnowing import GRAM, WINDOW, fingerprint_documents
from arpent.scratch import output_path
from arpent.sources.tables import from_records

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_COPIES = 2
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """Score each document's quality with a model weakly supervised by heuristics, without manual labels."""
    docs = load(spark, data_dir, "documents", spread=True).select("doc_id", "text")
    return score_quality(docs, fit_quality_model(docs), min_score).drop("text")


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    vocabulary: str | None = None,
    length: int = 2048,
) -> DataFrame:
    """Write the documents to `tokens` as packed token id matrices, and return the location of each document piece.

    `vocabulary` is the path to a tokenizer file, by default a multilingual byte-level one in `TOKENIZER_DIR`.
    """
    vocabulary = read_vocabulary(
        vocabulary or os.path.join(os.environ.get("TOKENIZER_DIR", ""), VOCABULARY_FILE)
    )
    docs = load(spark, data_dir, "documents", spread=True)
    return write_token_shards(
        docs, vocabulary, output_path(spark, out_dir, "tokens"), length
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Compute how many times to sample each document so that per-source word counts match the target weights."""
    docs = load(spark, data_dir, "documents", spread=True)
    return plan_mix(docs, round_robin_weights(weights), share, max_copies).drop(
        "key", "n_rows"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training for evaluation."""
    docs = load(spark, data_dir, "documents", spread=True).withColumn(
        "held_out", _is_in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that are too short, too repetitive, or character or common-word outliers for their language."""
    docs = load(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text", "lang"
    )
    return apply_quality_rules(docs, without=["text"]).drop(
        "lang", "character_counts", "word_counts"
    )


def document_fingerprints(
    spark: SparkSession, data_dir: str, gram: int = GRAM, window: int = WINDOW
) -> DataFrame:
    """Compute each document's winnowing fingerprints (hashes and positions) for detecting copied passages."""
    docs = load(spark, data_dir, "documents", spread=True).select("doc_id", "text")
    return fingerprint_documents(docs, gram, window).drop("text")


def packed_sequences(
    spark: SparkSession, data_dir: str, capacity: int = 2048, max_per_source: int = 2
) -> DataFrame:
    """Pack documents into sequences of `capacity` words, each with no duplicates and a per-source limit."""
    return pack_with_conflicts(
        load(spark, data_dir, "documents", spread=True), capacity, max_per_source
    )


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents whose SimHash fingerprints are within `max_distance` bits, directly or transitively."""
    return group_near_duplicates(
        load(spark, data_dir, "documents", spread=True), shingle_words, max_distance
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict each document's probability of being toxic. A third of the labels are held out of training."""
    held_out = _is_in_fold(1, of=3)
    model = fit_toxicity_model(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").filter(~held_out),
    )
    docs = load(spark, data_dir, "documents", spread=True).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    return score_toxicity(docs, model, threshold).drop("text")


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules_path: str | None = None,
    redirects: DataFrame | None = None,
) -> DataFrame:
    """Allow or block each page by matching the rules against its URL and that URL's aliases.

    To override the default rules, set `rules_path` to a Parquet table with action, host and path columns.
    """
    schema = StructType.fromDDL("action string, host string, path string")
    default_rules = (dict(zip(schema.names, rule)) for rule in URL_RULES)
    rules = (
        spark.read.parquet(rules_path)
        if rules_path
        else from_records(spark, default_rules, schema)
    )
    return evaluate_urls(load(spark, data_dir, "pages"), rules, redirects)


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
