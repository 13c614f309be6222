"""Test the readers, writers and CLI."""

import json
import random
from contextlib import nullcontext
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql.functions import (
    assert_true,
    col,
    floor,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from arpent import cli, scratch
from arpent.functions.outlines import measure_geometry
from arpent.plans.crops.jobs import crop_counts, crop_surfaces
from arpent.plans.exports.jobs import geoparquet_export
from arpent.sources import folders, geoparquet, web
from arpent.sources.documents import JSON_ARRAY, write_documents
from arpent.sources.features import explode_features, parse_collections
from arpent.sources.geoparquet import read_geoparquet
from arpent.sources.json_arrays import read_json_array, write_json_array
from arpent.sources.schemas import CROP_DICTIONARY
from arpent.sources.tables import SchemaError, load, register_records, scan_layer
from tests.support.tables import (
    assert_same_rows,
    create_df,
    get_query_plan,
    read_json,
    read_parquet_rows,
    write_rows,
)

# Placeholder URL for tests; no real requests are sent to it.
BASE_URL = "https://example.invalid"


@pytest.mark.parametrize("store", ["writes at offsets", "joins files", "only appends"])
def test_document_spanning_tasks_is_concatenated_in_order(
    spark, scattered, tmp_path, monkeypatch, store
):
    def resolve_without_checksums(session, path, resolve=folders.hadoop_location):
        fs, location = resolve(session, path)
        return fs.getRawFileSystem(), location

    if store != "writes at offsets":
        remote_fs = arrow_fs.SubTreeFileSystem("/", arrow_fs.LocalFileSystem())
        monkeypatch.setattr(
            folders,
            "arrow_location",
            lambda path: (remote_fs, path.removeprefix("file:/")),
        )
    if store == "joins files":
        monkeypatch.setattr(folders, "hadoop_location", resolve_without_checksums)
    assert folders.can_concatenate(spark, str(tmp_path)) == (store == "joins files")

    file_name = when(col("id").between(50, 249), "hot").otherwise(
        floor(col("id") / 2).cast("string")
    )
    df = (
        spark.range(300)
        .orderBy("id")
        .select(file_name.alias("file"), col("id").cast("string").alias("item"))
    )
    write_documents(df, str(tmp_path / "out"), JSON_ARRAY)
    expected = {str(n): [2 * n, 2 * n + 1] for n in (*range(25), *range(125, 150))} | {
        "hot": list(range(50, 250))
    }
    assert {
        file.name: read_json(file) for file in (tmp_path / "out").iterdir()
    } == expected
    assert [entry.name for entry in tmp_path.iterdir()] == ["out"]


@pytest.mark.parametrize(
    "rows", [[], [('é\n"],', 0.1 + 0.2), (None, None), ("", 1e-300)]]
)
def test_json_array_round_trip_is_lossless(spark, tmp_path, rows):
    df = create_df(spark, rows, "name string, share double")
    path = str(tmp_path / "rows.json")
    assert (
        write_json_array(df, path).collect()
        == read_json_array(spark, path, df.schema).collect()
        == rows
    )


def test_failed_write_preserves_existing_file(spark, tmp_path):
    path = tmp_path / "rows.json"
    write_json_array(spark.range(2), str(path))
    write_json_array(spark.range(1), str(path))
    with pytest.raises(Exception, match="halfway"):
        write_json_array(
            spark.range(9).select(assert_true(col("id") < 8, "halfway").alias("id")),
            str(path),
        )
    assert read_json(path) == [{"id": 0}]


def test_malformed_geojson_files_are_quarantined_intact(awkward):
    quarantined_rows = read_parquet_rows(
        awkward.output("feature_ingest") / "features/part=quarantine"
    )
    readable_ids = {row["file_id"] for row in awkward.run("feature_file_bounds")}
    expected = [
        (f["file_id"], f["geojson"])
        for f in awkward.rows("feature_files")
        if f["file_id"] not in readable_ids
    ]
    assert_same_rows(
        [(row["file_id"], row["geojson"]) for row in quarantined_rows if row["reason"]],
        expected,
    )


def test_geojson_parser_allows_duplicate_keys_and_rejects_trailing_content(spark):
    def make_collection(properties, geometry='"type":"Point","coordinates":[1,2]'):
        feature = f'{{"properties":{{{properties}}},"geometry":{{{geometry}}}}}'
        return f'{{"type":"FeatureCollection","features":[{feature},null]}}'

    # Synthetic test data: each suffix deliberately corrupts the document.
    valid_doc = make_collection('"k":"A","s":2')
    suffixes = [
        ',"x":1',
        ',"complete":true} junk',
        ",{}",
        "]}",
        ',{"type":"x"}]} junk',
        f'],"parts":[{{}},{valid_doc}',
        valid_doc,
    ]
    duplicate_key_docs = [
        make_collection('"k":"A","s":2,"z":1,"z":2'),
        make_collection('"k":"B","k":"A","s":2,"u":7,"z":{"y":1,"y":2}'),
        make_collection(
            '"k":"A","s":2', '"type":"Point","coordinates":[0,0],"coordinates":[1,2]'
        ),
    ]
    files_df = create_df(
        spark,
        [
            (text,)
            for text in (
                valid_doc,
                *duplicate_key_docs,
                *(valid_doc + suffix for suffix in suffixes),
            )
        ],
        "geojson string",
    )
    features_df = explode_features(parse_collections(files_df)).select(
        "geojson", "feature_no", "k", "u", "s", "coordinates"
    )
    expected_features = [
        (1, "A", None, 2.0, [[[[1.0, 2.0]]]]),
        (2, None, None, None, None),
    ]
    assert_same_rows(
        features_df.collect(),
        [
            (text, *feature)
            for text in (valid_doc, *duplicate_key_docs)
            for feature in expected_features
        ],
    )


def test_column_type_mismatch_raises_schema_error(spark, awkward):
    with pytest.raises(SchemaError, match="area should be string but is double"):
        scan_layer(
            spark,
            f"{awkward.folder}/parcels.parquet",
            StructType.fromDDL("parcel_id long, area string"),
        )


def test_load_repartitions_only_when_scan_underutilizes_cores(spark, tmp_path):
    def is_shuffled(n_files):
        rows = [
            {"parcel_id": n, "geom": random.Random(n).randbytes(1_000)}
            for n in range(300)
        ]
        for part in range(n_files):
            write_rows(
                tmp_path / f"{n_files}/parcels.parquet/{part}.parquet",
                "parcels",
                rows[part::n_files],
            )
        return "Exchange" in get_query_plan(
            load(spark, f"{tmp_path}/{n_files}", "parcels", spread=True)
        )

    assert is_shuffled(1) == (spark.sparkContext.defaultParallelism > 1)
    assert not is_shuffled(2)


def test_native_parquet_geometry_is_read_as_wkb(spark, tmp_path):
    triangle_query = "SELECT 'POLYGON((0 0, 4 0, 0 3, 0 0))'::GEOMETRY AS geom"
    duckdb.sql(
        f"COPY ({triangle_query}) TO '{tmp_path}/layer.parquet' (GEOPARQUET_VERSION 'V2')"
    )
    layer_df = scan_layer(
        spark, f"{tmp_path}/layer.parquet", StructType.fromDDL("geom binary")
    )
    assert layer_df.select(measure_geometry("geom").area).collect() == [(6.0,)]


def mock_parquet_server(monkeypatch, table, path, forbidden=None):
    """Patch urlopen to serve a table as Parquet, raising PermissionError if the `forbidden` column is fetched."""
    pq.write_table(table, path, row_group_size=40, use_dictionary=False)
    content = path.read_bytes()
    footer = pq.read_metadata(path)
    chunks = [
        footer.row_group(n).column(c)
        for n in range(footer.num_row_groups)
        for c in range(footer.num_columns)
    ]
    forbidden_offsets = [
        chunk.data_page_offset for chunk in chunks if chunk.path_in_schema == forbidden
    ]

    def mock_urlopen(request, timeout):
        first, last = map(
            int,
            request.get_header("Range", "bytes=0-0").removeprefix("bytes=").split("-"),
        )
        is_footer = last == len(content) - 1 and last - first < 1 << 16
        if not is_footer and any(
            first <= offset <= last for offset in forbidden_offsets
        ):
            raise PermissionError(f"{forbidden} was fetched")
        headers = {"Content-Length": len(content)}
        return nullcontext(
            SimpleNamespace(
                status=206, headers=headers, read=lambda: content[first : last + 1]
            )
        )

    monkeypatch.setattr(web, "urlopen", mock_urlopen)


def test_statistics_jobs_prune_geometry_column_over_http(
    spark, awkward, tmp_path, monkeypatch
):
    parcels = pq.read_table(f"{awkward.folder}/parcels.parquet").drop_columns("geom")
    large_geom_table = parcels.append_column(
        "geom", [[random.Random(n).randbytes(5_000) for n in range(len(parcels))]]
    )
    mock_parquet_server(
        monkeypatch, large_geom_table, tmp_path / "served", forbidden="geom"
    )
    assert_same_rows(
        crop_counts(spark, BASE_URL, awkward.rows("crop_dictionary")).collect(),
        awkward.run("crop_counts"),
    )
    with pytest.raises(Exception, match="geom was fetched"):
        load(spark, BASE_URL, "parcels").collect()


def test_http_layer_is_read_with_parallel_range_requests(
    spark, awkward, tmp_path, monkeypatch
):
    parcels = pq.read_table(f"{awkward.folder}/parcels.parquet")
    mock_parquet_server(monkeypatch, parcels, tmp_path / "served")
    layer_df = load(spark, BASE_URL, "parcels")
    assert layer_df.toArrow().to_pylist() == parcels.to_pylist()
    assert layer_df.select(spark_partition_id()).distinct().count() == 3
    with pytest.raises(SchemaError, match="polygon_id"):
        load(spark, BASE_URL, "land_cover")


def test_geoparquet_http_read_matches_local_read(spark, awkward, tmp_path, monkeypatch):
    def mock_urlopen(request, timeout):
        content = (folder / request.full_url.removeprefix(f"{BASE_URL}/")).read_bytes()
        first, last = map(
            int,
            request.get_header("Range", "bytes=0-0").removeprefix("bytes=").split("-"),
        )
        headers = {"Content-Length": len(content)}
        return nullcontext(
            SimpleNamespace(
                status=206, headers=headers, read=lambda: content[first : last + 1]
            )
        )

    geoparquet_export(spark, awkward.folder, str(tmp_path), group_rows=10)
    folder = tmp_path / "geoparquet/parcels"
    monkeypatch.setattr(web, "urlopen", mock_urlopen)
    remote_rows, local_rows = (
        read_geoparquet(spark, location, ["bbox", "parcel_id"]).collect()
        for location in (BASE_URL, str(folder))
    )
    assert len(remote_rows) > 90 and set(remote_rows) == set(local_rows)


def test_crop_dictionary_accepts_in_memory_records(spark, awkward):
    records = awkward.rows("crop_dictionary")
    assert_same_rows(
        crop_counts(spark, awkward.folder, records).collect(),
        awkward.run("crop_counts"),
    )
    register_records(spark, "crops_in_memory", records, CROP_DICTIONARY)
    assert spark.sql(
        "SELECT count(*) FROM crops_in_memory WHERE code_culture = 'DUP'"
    ).collect() == [(2,)]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_cli_passes_options_and_writes_result(
    spark, awkward, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "crop_search",
            awkward.folder,
            "--texts",
            "orge",
            "double",
            "--result",
            str(tmp_path / "hits"),
        ]
    )
    hits = {
        (row["search_text"], row["code_cultu"])
        for row in read_parquet_rows(tmp_path / "hits")
    }
    assert hits == {("orge", "ORG"), ("double", "DUP")}
    assert "Double" in capsys.readouterr().out


def test_crop_surfaces_filters_by_search_text(spark, awkward):
    expected = [
        row for row in awkward.run("crop_surfaces") if row["code_cultu"] == "ORG"
    ]
    assert_same_rows(
        crop_surfaces(spark, awkward.folder, search=" ORGE ").collect(), expected
    )


def test_cli_applies_custom_crop_chapter_aliases(spark, awkward, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    aliases = {
        entry["nom_chapitre"]: "Mine"
        for entry in awkward.rows("crop_dictionary")
        if entry["nom_chapitre"]
    }
    for job, column in (
        ("chapter_composition", "short_label"),
        ("zone_parcel_list", "chapitre"),
    ):
        cli.main(
            [
                job,
                awkward.folder,
                "--aliases",
                json.dumps(aliases),
                "--result",
                str(tmp_path / job),
            ]
        )
        assert {row[column] for row in read_parquet_rows(tmp_path / job)} - {
            "Autres",
            "Non classé",
        } == {"Mine"}


def test_failed_geoparquet_task_leaves_no_partial_files(spark, monkeypatch, tmp_path):
    split_into_row_groups = geoparquet._split_into_row_groups

    # Inject a failure partway through the task's first attempt.
    def fail_first_attempt(batches, group_rows):
        for row_group in split_into_row_groups(batches, group_rows):
            yield row_group
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")

    def flaky_write_file(
        folder, staging_dir, group_rows, batches, original_write=geoparquet._write_file
    ):
        row_groups = fail_first_attempt(batches, group_rows)
        return original_write(
            folder,
            staging_dir,
            group_rows,
            (batch for row_group in row_groups for batch in row_group.to_batches()),
        )

    monkeypatch.setattr(geoparquet, "_write_file", flaky_write_file)
    bbox = struct(
        *((col("id") * 10.0).alias(side) for side in ("xmin", "ymin", "xmax", "ymax"))
    )
    df = spark.range(40).withColumns({"bbox": bbox, "geom": lit(None).cast("binary")})
    folder = tmp_path / "layer"
    geoparquet.write_geoparquet(df, "id", str(folder), group_rows=10)
    assert {file.name for file in folder.iterdir()} == {
        geoparquet.MANIFEST_FILE,
        *read_json(folder / geoparquet.MANIFEST_FILE),
    }
    assert sorted(read_geoparquet(spark, str(folder), ["id"]).collect()) == [
        (n,) for n in range(40)
    ]
    assert list(tmp_path.iterdir()) == [folder]
