"""Compare approximations against exact values and evaluate models on held-out rows."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from arpent.operators import bayes, clustering
from arpent.plans.models import predictions
from arpent.plans.zones.profiles import approx_zone_diversity, sample_map_preview
from arpent.sources.schemas import CROP_DICTIONARY, HISTORY_COLUMNS, LAND_COVER, PARCELS
from arpent.sources.tables import from_records
from tests.support.tables import (
    InputTables,
    assert_same_rows,
    create_df,
    grouped,
    get_latest_chapters,
)


def test_approx_parcel_sizes(tables):
    crops = grouped(
        [row for row in tables.rows("parcels") if row["area"] is not None], "code_cultu"
    )
    counts = {row["code_cultu"]: row["n"] for row in tables.run("approx_parcel_sizes")}
    assert counts == {code: len(rows) for code, rows in crops.items()}
    for row in tables.run("approx_parcel_sizes"):
        areas = sorted(parcel["area"] for parcel in crops[row["code_cultu"]])
        tolerance = 0.005 * row["n"] + 1
        for percent in (10, 50, 90, 99):
            first = bisect_left(areas, row[f"p{percent}_m2"]) + 1
            last = bisect_right(areas, row[f"p{percent}_m2"])
            assert (
                first <= last
                and first - tolerance <= percent / 100 * row["n"] <= last + tolerance
            )


def test_approx_zone_diversity(tables):
    zones = grouped(tables.rows("land_cover"), "nom_officiel") | {
        None: tables.rows("land_cover")
    }
    assert Counter(
        row["commune"] for row in tables.run("approx_zone_diversity")
    ) == Counter(list(zones))
    for name, n_rows, *estimates in (
        row.values() for row in tables.run("approx_zone_diversity")
    ):
        codes = {row["cs24"] for row in zones[name]} - {None}
        histories = {tuple(map(row.get, HISTORY_COLUMNS)) for row in zones[name]}
        assert (n_rows, estimates) == (
            len(zones[name]),
            pytest.approx([len(codes), len(histories)], rel=0.05),
        )


def test_high_cardinality_estimates_are_accurate_and_ignore_duplicates(spark):
    def get_estimates(cover_df):
        return {
            row.commune: row.approx_histories
            for row in approx_zone_diversity(cover_df).collect()
        }

    codes = {
        name: (col("id") % (997 + 2 * i)).cast("string")
        for i, name in enumerate(HISTORY_COLUMNS)
    }
    df = spark.range(75_000, numPartitions=1).withColumns(
        codes | {"nom_officiel": (col("id") % 3).cast("string")}
    )
    assert get_estimates(df) == pytest.approx(
        {"0": 25_000, "1": 25_000, "2": 25_000, None: 75_000}, rel=0.03
    )
    assert get_estimates(df) == get_estimates(df.union(df).repartition(7))


def test_sample_map_preview(tables):
    zones = grouped(tables.rows("land_cover"), "nom_officiel")
    samples = grouped(tables.run("sample_map_preview"), "commune")
    for name, rows in zones.items():
        size = min(20, len(rows))
        candidates = {
            (
                row["polygon_id"],
                name,
                row["cs24"],
                row["area"],
                len(rows),
                len(rows) / size,
            )
            for row in rows
        }
        assert (
            len(samples[name])
            == len(candidates & {tuple(row.values()) for row in samples[name]})
            == size
        )


def test_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(20_000).selectExpr(
        "id AS polygon_id", "id % 100 AS nom_officiel", "'CS1' AS cs24", "1 AS area"
    )
    ids = sorted(row.polygon_id for row in sample_map_preview(df).collect())
    assert ids == sorted(
        row.polygon_id for row in sample_map_preview(df.repartition(5)).collect()
    )
    assert list(
        Counter(polygon_id // 5_000 for polygon_id in ids).values()
    ) == pytest.approx([500] * 4, abs=70)


def assert_converged(points, clusters, distances, k=5):
    points, clusters = np.array(points), np.array(clusters)
    assert set(clusters) == set(range(1, min(k, len(np.unique(points, axis=0))) + 1))
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in sorted(set(clusters))]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), clusters - 1], abs=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.98


def test_zone_typology(tables):
    chapter_by_code = get_latest_chapters(tables.rows("crop_dictionary"))
    zones = {}
    for row in tables.rows("parcels"):
        if row["nom_officiel"] is not None and row["area"]:
            chapter = chapter_by_code.get(row["code_cultu"]) or "Non classé"
            zones.setdefault(row["nom_officiel"], Counter())[chapter] += row["area"]
    result = tables.result("zone_typology").to_pydict()
    chapters = sorted(set().union(*zones.values()))
    expected = [(name, areas.total() / 1e4) for name, areas in zones.items()]
    assert_same_rows(list(zip(result["commune"], result["surface_ha"])), expected)
    profiles = [
        [zones[name][chapter] / zones[name].total() for chapter in chapters]
        for name in result["commune"]
    ]
    assert_converged(profiles, result["cluster_id"], result["distance"])


@pytest.mark.parametrize("n_different", [3, 2_000])
def test_k_means_converges_on_all_rows_regardless_of_order(spark, n_different):
    rng = np.random.default_rng(0)
    points = np.resize(
        rng.normal(np.eye(5)[rng.integers(5, size=n_different)], 0.3), (2_000, 5)
    )
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), "id long, point array<double>"
    )
    first, second = (
        sorted(clustering.k_means(df.repartition(n), "point", 5).collect())
        for n in (1, 6)
    )
    assert [row.cluster_id for row in first] == [row.cluster_id for row in second]
    assert_converged(
        points, [row.cluster_id for row in first], [row.distance for row in first]
    )


def test_k_means_finds_small_distant_clusters_in_imbalanced_data(spark):
    rng = np.random.default_rng(1)
    labels = np.repeat(np.arange(5), [12_000, 7_990, 5, 3, 2])
    points = rng.normal(np.eye(5)[labels], 0.005)
    optimal_cost = sum(
        ((points[labels == i] - points[labels == i].mean(axis=0)) ** 2).sum()
        for i in range(5)
    )
    df = create_df(
        spark, [(point,) for point in points.tolist()], "point array<double>"
    )
    assert (
        clustering.k_means(df, "point", 5)
        .selectExpr("sum(distance * distance)")
        .first()[0]
        <= 1.25 * optimal_cost
    )


def test_naive_bayes_supports_hundreds_of_labels(spark):
    train_df = spark.range(3_000).selectExpr("id", "id % 300 AS label")
    model = bayes.NaiveBayes.fit(
        train_df, "label", {"a": col("id") % 25, "b": col("id") % 12}, smoothing=1
    )
    preds = (
        model.predict(train_df, keep=["label"])
        .select("label", bayes.most_likely_label().label)
        .collect()
    )
    assert len(preds) == 3_000 and all(
        str(label) == predicted for label, predicted in preds
    )


def accuracy_above_baseline(rows, training_labels):
    majority = Counter(training_labels).most_common(1)[0][0]
    labeled = [row for row in rows if row["true_chapter"]]
    n_correct = sum(row["predicted_chapter"] == row["true_chapter"] for row in labeled)
    return (n_correct - sum(row["true_chapter"] == majority for row in labeled)) / len(
        labeled
    )


def area_under_roc(rows):
    changed, unchanged = (
        np.array([row["risk"] for row in rows if row["changed"] == flag])
        for flag in (True, False)
    )
    return (np.sign(changed[:, None] - unchanged).mean() + 1) / 2


@pytest.fixture(scope="module")
def large(spark, sample_data, tmp_path_factory):
    return InputTables(spark, sample_data / "sf0.1", tmp_path_factory.mktemp("out"))


def test_models_beat_baseline_on_held_out_rows_of_large_tables(large):
    preds = large.run("crop_chapter_model")
    risks = large.run("cover_change_model")
    assert (
        accuracy_above_baseline(
            preds, [row["true_chapter"] for row in preds if row["true_chapter"]]
        )
        >= 0.15
    )
    assert area_under_roc(risks) >= 0.72
    assert abs(np.mean([row["risk"] - row["changed"] for row in risks])) <= 0.02


def test_crop_chapter_model(tables):
    chapter_by_code = get_latest_chapters(tables.rows("crop_dictionary"))
    labels = {
        row["parcel_id"]: chapter_by_code.get(row["code_cultu"])
        for row in tables.rows("parcels")
    }
    training = [
        labels.pop(parcel_id)
        for parcel_id in list(labels)
        if parcel_id % 5 and labels[parcel_id] is not None
    ]
    result = tables.run("crop_chapter_model")
    assert_same_rows(
        [(row["parcel_id"], row["true_chapter"]) for row in result],
        list(labels.items()),
    )
    assert all(
        row["predicted_chapter"] in training and 0 <= row["confidence"] <= 1
        for row in result
    )


def test_cover_change_model(tables):
    labeled = [
        row
        for row in tables.rows("land_cover")
        if None not in (row["cs21"], row["cs24"])
    ]
    pairs = tables.paired(
        "cover_change_model", [row for row in labeled if row["polygon_id"] % 5 == 0]
    )
    assert all(
        row["changed"] == (source["cs21"] != source["cs24"]) and 0 <= row["risk"] <= 1
        for source, row in pairs
    )


def test_crop_model_learns_zone_patterns_with_calibrated_confidence(spark):
    rng = random.Random(0)
    codes = [rng.choice("ABCD" + 4 * "ABCD"[n % 4]) for n in range(5_000)]
    parcels = [
        {"parcel_id": n, "nom_officiel": f"Zone {n % 12}", "code_cultu": code}
        for n, code in enumerate(codes)
    ]
    dictionary = [
        {"sheet_row": n, "code_culture": code, "nom_chapitre": code}
        for n, code in enumerate("ABCD")
    ]
    inputs = from_records(spark, parcels, PARCELS), from_records(
        spark, dictionary, CROP_DICTIONARY
    )
    preds = predictions.predict_chapters(*inputs).collect()
    assert accuracy_above_baseline(preds, "ABCD") > 0.3
    assert np.mean([row.confidence for row in preds]) == pytest.approx(5 / 8, abs=0.04)


def test_change_model_learns_from_history_without_target_leakage(spark):
    def predict_risks(rows):
        return sorted(
            predictions.predict_change_risk(
                from_records(spark, rows, LAND_COVER)
            ).collect()
        )

    rng = random.Random(0)
    cover = [
        {"polygon_id": n, "cs21": f"CS{n % 2}", "area": math.exp(n % 7)}
        for n in range(5_000)
    ]
    for row in cover:
        row["cs24"] = (
            "CS9"
            if rng.random() < {"CS0": 0.02, "CS1": 0.4}[row["cs21"]]
            else row["cs21"]
        )
    original_risks = predict_risks(cover)
    assert area_under_roc(original_risks) > 0.72
    relabeled_cover = [
        row if row["polygon_id"] % 5 else row | {"cs24": "CS8", "us24": "US8"}
        for row in cover
    ]
    assert [row.risk for row in predict_risks(relabeled_cover)] == [
        row.risk for row in original_risks
    ]
