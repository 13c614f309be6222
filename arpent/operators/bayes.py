"""A naive Bayes classifier for high-cardinality categorical features, such as the commune.

Training is a single aggregation of integer counts and scoring is one join per feature, so the model can be as large as
a table, and training is deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    lit,
    log,
    map_entries,
    map_from_arrays,
    map_from_entries,
    struct,
    transform,
    zip_with,
)

from arpent.functions.columns import prevent_inlining
from arpent.operators.joins import join_groups
from arpent.scratch import checkpoint


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: the prior probability of each label, and the log lift of each label for each feature value."""

    features: Mapping[str, Column]
    prior: Mapping[str, float]
    evidence: DataFrame

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        label: str,
        features: Mapping[str, Column],
        smoothing: float,
    ) -> NaiveBayes:
        """Fit on labelled rows. Each value gets `smoothing` pseudo-counts, shrinking rare values towards the prior."""
        feature_cols = [
            _to_join_key(value).alias(name) for name, value in features.items()
        ]
        encoded_df = train_df.select(
            col(label).cast("string").alias("label"), *feature_cols
        )
        unpivoted_df = encoded_df.unpivot("label", list(features), "feature", "value")
        counts = checkpoint(unpivoted_df.groupBy("feature", "value", "label").count())

        label_counts = dict(sorted(counts.groupBy("label").sum("count").collect()))
        n_observations = sum(label_counts.values())
        prior = {name: count / n_observations for name, count in label_counts.items()}

        counts_map = map_from_entries(collect_list(struct("label", "count"))).alias(
            "seen"
        )
        evidence = counts.groupBy("feature", "value").agg(
            F.sum("count").alias("n"), counts_map
        )

        def log_lift(name: Column, prob: Column) -> Column:
            return log(
                (coalesce(col("seen")[name], lit(0)) / prob + smoothing)
                / (col("n") + smoothing)
            )

        log_lifts = zip_with(*_prior_to_arrays(prior), log_lift)
        return cls(
            features,
            prior,
            checkpoint(evidence.withColumn("lifts", log_lifts).drop("seen")),
        )

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """Return the `keep` columns and `chances`, a map from each label, as a string, to its probability.

        Feature values not seen in training are ignored.
        """
        rows = df.select(
            *keep,
            *(
                _to_join_key(value).alias(f"_{name}")
                for name, value in self.features.items()
            ),
        )
        for name in self.features:
            lookup_df = self.evidence.filter(col("feature") == name).drop("feature")
            lookup_df = lookup_df.toDF(f"_{name}", "_n", f"_lifts_{name}")
            rows = join_groups(
                rows, lookup_df, [f"_{name}"], "_n", "left", n_items=len(self.prior)
            ).drop("_n")

        def score_label(prob: Column, i: Column) -> Column:
            return prob * exp(
                sum(
                    coalesce(col(f"_lifts_{name}")[i], lit(0.0))
                    for name in self.features
                )
            )

        labels, prior_probs = _prior_to_arrays(self.prior)
        rows = rows.withColumn(
            "_odds", prevent_inlining(transform(prior_probs, score_label))
        )
        rows = rows.withColumn(
            "_total",
            prevent_inlining(aggregate("_odds", lit(0.0), lambda acc, x: acc + x)),
        )
        probabilities = transform("_odds", lambda score: score / col("_total"))
        return rows.select(
            *keep, map_from_arrays(labels, probabilities).alias("chances")
        )


def most_likely_label(probabilities_column: str = "chances") -> Column:
    """Return the `probability` and `label` of the most likely entry in a label-to-probability map."""
    entries = map_entries(probabilities_column)
    return array_max(
        transform(
            entries,
            lambda e: struct(e.value.alias("probability"), e.key.alias("label")),
        )
    )


def _to_join_key(value: Column) -> Column:
    """Encode a feature value as a non-null string, so that missing values also match in a join."""
    return coalesce(concat(lit("="), value.cast("string")), lit("missing"))


def _prior_to_arrays(prior: Mapping[str, float]) -> tuple[Column, Column]:
    return lit(list(prior)).cast("array<string>"), lit(list(prior.values())).cast(
        "array<double>"
    )
