"""Tests for streams and stored tables: late data, duplicates, and failures between a batch's write and its commit."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from arpent.catalog import get_sql_by_job, jobs
from arpent.plans.ingest.corrections import open_parcel_store, drop_deleted
from arpent.sources import batch_tables
from arpent.sources.batch_tables import BatchTable, KeyedTable
from arpent.sources.tables import load
from arpent.streaming.deliveries import stream_table
from tests.support import geometry as slow
from tests.support import map_checks
from tests.support.awkward import make_edge_case_tables
from tests.support.executions import executed_plans
from tests.support.tables import (
    assert_same_rows,
    apply_updates,
    rounded_hectares,
    read_parquet_rows,
    write_rows,
    write_tables,
)


def deduplicate_updates(tables):
    return list(
        {row["update_id"]: row for row in tables.rows("parcel_updates")}.values()
    )


def test_stream_feature_export(tables):
    source_shapes, exported_shapes = [], []
    for source, row in tables.paired(
        "stream_feature_export", deduplicate_updates(tables)
    ):
        values = list(row.values())[1:]
        if source["is_delete"] or source["shape"] is None:
            assert values == [source["parcel_id"], "remove", None, None, None, None]
        else:
            attributes = (
                source["nom_officiel"],
                source["code_cultu"],
                rounded_hectares(source["area"]),
            )
            assert values[:-1] == [source["parcel_id"], "draw", *attributes]
            source_shapes.append(source["shape"])
            exported_shapes.append(slow.from_geojson(json.loads(row["geometry_json"])))
    map_checks.assert_map_ready(source_shapes, exported_shapes)

    quarantined = read_parquet_rows(
        tables.output("stream_feature_export") / "feature_feed/quarantine"
    )
    corrupt = [
        row
        for row in deduplicate_updates(tables)
        if row["geom"] is not None and row["shape"] is None
    ]
    assert sorted(r["update_id"] for r in quarantined) == sorted(
        r["update_id"] for r in corrupt if not r["is_delete"]
    )


def test_stream_update_activity_stores_each_late_update_once(tables):
    late = [
        row
        for row in deduplicate_updates(tables)
        if row["received_at"] - row["changed_at"] > timedelta(hours=168)
    ]
    stored = read_parquet_rows(
        tables.output("stream_update_activity") / "update_activity/late"
    )
    assert sorted(row["update_id"] for row in stored) == sorted(
        row["update_id"] for row in late
    )


@pytest.mark.parametrize(
    ("name", "streamed"),
    [
        ("stream_crop_stats", "parcel_updates"),
        ("stream_update_activity", "parcel_updates"),
        ("stream_feature_export", "parcel_updates"),
        ("stream_zone_cover_profile", "land_cover"),
    ],
)
def test_stream_resumes_after_failure_and_ingests_new_files(
    spark, awkward, tmp_path, monkeypatch, name, streamed
):
    def run_job():
        return jobs()[name](spark, str(tmp_path), str(tmp_path / "out"))

    def append_then_fail(table, batch_id, df, append=BatchTable.append):
        append(table, batch_id, df)
        if batch_id == 0:
            raise InterruptedError

    inputs = make_edge_case_tables()
    stream_rows = inputs.pop(streamed)[::-1]
    for table, rows in inputs.items():
        write_rows(tmp_path / f"{table}.parquet", table, rows)
    write_rows(
        tmp_path / f"{streamed}.parquet/first.parquet", streamed, stream_rows[:30]
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchTable, "append", append_then_fail)
        run_job()
    write_rows(
        tmp_path / f"{streamed}.parquet/second.parquet", streamed, stream_rows[30:]
    )
    expected = (
        awkward.sql(get_sql_by_job()[name]).to_pylist()
        if name in get_sql_by_job()
        else awkward.run(name)
    )
    assert_same_rows(run_job().collect(), expected)


def test_single_file_is_streamed_exactly_once_in_multiple_batches(spark, awkward):
    output_dir = awkward.output("stream_feature_export")
    rerun_df = jobs()["stream_feature_export"](spark, awkward.folder, str(output_dir))
    assert_same_rows(rerun_df.collect(), awkward.run("stream_feature_export"))
    assert len(list((output_dir / "feature_feed/feed").iterdir())) == 3


def test_stream_table_rejects_modified_single_file_source(spark, tmp_path):
    stream_table(
        spark, str(write_tables(tmp_path)), "land_cover", str(tmp_path / "stream")
    )
    write_tables(tmp_path, land_cover=[{"polygon_id": 1}])
    with pytest.raises(ValueError, match="has changed"):
        stream_table(spark, str(tmp_path), "land_cover", str(tmp_path / "stream"))


def test_parcel_upsert_is_idempotent(spark, awkward):
    output_dir = awkward.output("parcel_upsert")
    files_before = sorted(output_dir.rglob("*.parquet"))
    rerun_df = jobs()["parcel_upsert"](spark, awkward.folder, str(output_dir))
    assert_same_rows(rerun_df.toArrow().to_pylist(), awkward.run("parcel_upsert"))
    assert sorted(output_dir.rglob("*.parquet")) == files_before


def test_stale_updates_do_not_overwrite_newer_ones_after_compaction(
    spark, awkward, tmp_path
):
    store = open_parcel_store(
        spark, str(tmp_path), load(spark, awkward.folder, "parcels")
    )
    updates_df = load(spark, awkward.folder, "parcel_updates")
    store.upsert(1, updates_df.filter("changed_at > TIMESTAMP '2024-04-03 00:00:00Z'"))
    store.compact()
    store.upsert(2, updates_df)
    expected = apply_updates(awkward.rows("parcels"), awkward.rows("parcel_updates"))
    stored = drop_deleted(store.read()).select("parcel_id", "update_id").collect()
    assert_same_rows(
        stored, [(row["parcel_id"], row.get("update_id")) for row in expected]
    )


def test_keyed_table_auto_compacts_at_batch_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "COMPACT_AFTER_BATCHES", 2)
    batches = [
        spark.range(batch_id, batch_id + 2).selectExpr("id", f"{batch_id} AS value")
        for batch_id in range(3)
    ]
    table = KeyedTable(spark, str(tmp_path), batches[0].schema, ["id"])
    for batch_id, batch_df in enumerate(batches):
        table.upsert(batch_id, batch_df)
    assert table.snapshots.batches() == [1]
    assert sorted(table.read().collect()) == [(0, 0), (1, 1), (2, 2), (3, 2)]
    assert sorted(table.read(before=1).collect()) == [(0, 0), (1, 0)]


def test_out_of_order_incremental_upserts_with_restart_match_single_run(
    spark, awkward, tmp_path, monkeypatch
):
    def run_job():
        return jobs()["parcel_upsert"](spark, str(tmp_path), str(tmp_path / "out"))

    def upsert_then_fail(table, batch_id, df, upsert=KeyedTable.upsert):
        upsert(table, batch_id, df)
        raise InterruptedError

    inputs = make_edge_case_tables()
    shuffled_updates = random.Random(0).sample(
        inputs["parcel_updates"], len(inputs["parcel_updates"])
    )
    write_rows(tmp_path / "parcels.parquet", "parcels", inputs["parcels"])
    write_rows(
        tmp_path / "parcel_updates.parquet/0.parquet",
        "parcel_updates",
        shuffled_updates[0::3],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", upsert_then_fail)
        run_job()
    for part in (1, 2):
        write_rows(
            tmp_path / f"parcel_updates.parquet/{part}.parquet",
            "parcel_updates",
            shuffled_updates[part::3],
        )
        result_df = run_job()
    assert_same_rows(result_df.toArrow().to_pylist(), awkward.run("parcel_upsert"))


def test_rows_scanned_per_batch_stay_bounded_as_table_and_history_grow(spark, tmp_path):
    n_stored, n_new = 500_000, 5_000
    stored_df = spark.range(n_stored).selectExpr("id", "sha1(string(id)) AS value")
    table = KeyedTable(spark, str(tmp_path), stored_df.schema, ["id"])
    rows_scanned = []
    table.create(stored_df)
    for batch_id in range(30):
        new_keys_df = spark.range(
            n_stored + batch_id * n_new,
            n_stored + (batch_id + 1) * n_new,
            numPartitions=1,
        )
        keys_df = new_keys_df.union(
            spark.range(batch_id, n_stored + batch_id * n_new, 260_000, numPartitions=1)
        )
        with executed_plans(spark) as plans:
            n_matched = table.look_up(keys_df).count()
        assert n_matched == len(range(batch_id, n_stored + batch_id * n_new, 260_000))
        rows_scanned.append(sum(plan.rows["Scan parquet"] for plan in plans))
        table.upsert(batch_id, keys_df.selectExpr("id", "'' AS value"))
    # One Parquet page for each of the three existing keys, plus at most one in each of the six delta directories.
    assert 0 < min(rows_scanned) and max(rows_scanned) <= (3 + 6) * 1_000
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) == 7
    assert table.read().count() == n_stored + 30 * n_new
