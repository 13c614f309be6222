"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output and writes its own as Parquet, so losing an executor recomputes at most
part of one stage. All stages but the last return the `documents` columns and drop any others. Every stage returns
empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from arpent.llm.conflict_packing import pack_with_conflicts
from arpent.llm.divergence import apply_quality_rules
from arpent.llm.jobs import MAX_COPIES, MIX_SHARE, SOURCE_WEIGHTS
from arpent.llm.language import fit_language_model, identify_language
from arpent.llm.mixing import apply_mix, round_robin_weights, plan_mix
from arpent.llm.simhash import drop_near_duplicates
from arpent.llm.tables import DOCUMENT_COLUMNS, load
from arpent.scratch import output_path
from arpent.sources.tables import write_table

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently identified as one of the languages labelled in `docs`.

    If `docs` has no labels, the model is fitted on the `documents` table in `sf_dir`. Null texts and texts without
    letters are dropped. The score threshold is inclusive and duplicate rows are preserved. A null `lang` is filled in
    with the prediction.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = fit_language_model(docs)
    model = (
        model
        if model.languages
        else fit_language_model(load(spark, sf_dir, "documents"))
    )
    identified_df = identify_language(docs, model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return identified_df.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def keep_usual_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or outliers for their language.

    Duplicate rows are either all kept or all dropped.
    """
    return (
        apply_quality_rules(docs.select(*DOCUMENT_COLUMNS))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest ID (nulls last) in each near-duplicate cluster.

    Exact duplicates also form a cluster, as do all texts without words.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample rows to match the target source weights, treating null as a source of its own.

    Duplicate rows are counted separately, and rows without words have zero weight.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix(
        docs, plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences, assigning copies of the same document to different sequences.

    Long texts are split into chunks. Rows without words are returned without a sequence.
    """
    return pack_with_conflicts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_usual_prose),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, write each output under its stage name, and return the last one."""
    docs = load(spark, sf_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = write_table(
            stage(spark, docs, sf_dir), output_path(spark, out_dir, name)
        )
    return docs
