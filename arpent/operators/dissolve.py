"""Geometric union per group, computed like an aggregation: partial unions first, then merges.

A partial union is a list of rings, each shell followed by its holes, each ring as WKB with its bounds and area. A merge
filters by bounding box and traces only the rings near a polygon of another union, a few seams at a time. All other
rings are passed through as bytes, so even a town-sized polygon costs little more than its shell.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    spark_partition_id,
)

from arpent.functions.positions import BBOX_FIELDS
from arpent.kernels import tracing, wkb
from arpent.kernels.arrays import (
    components,
    distinct,
    chunk_by_size,
    to_list_array,
    offsets,
    parent_indices,
)
from arpent.kernels.predicates import Edges, find_candidate_pairs, boxes_intersect_ring
from arpent.kernels.shapes import Shapes

# Maximum rows per partial union, slices or partitions per merge, and stacked shapes merged at once.
ROWS_PER_UNION = 2_500
FAN_IN = 32
PILE_HEIGHT = 6
# A shell whose bounding box intersects more rings of other unions than this is decoded to filter out false positives.
CROWDED_BOX = 32
# Tracing may shift an edge by a grid step, so rings within this distance count as touching.
MARGIN = 10 / tracing.FINE_SCALE

_UNION_SCHEMA = "array<struct<wkb binary, xmin double, ymin double, xmax double, ymax double, area double, is_shell boolean>>"


def dissolve(
    layer: DataFrame,
    keys: Sequence[str],
    sort_keys: Sequence[Column | str],
    geom: str = "geom",
) -> DataFrame:
    """Return the union of each key's regions, with its `area_m2` and `n_sources`, the number of parseable geometries.

    Rows are sorted by `keys` and the spatial `sort_keys`, which spreads a large group over many tasks, each dissolving
    the inner borders of a compact area. Later stages receive only the partial unions, which are about the size of the
    result, and reprocess only the seams. `sort_keys` affects performance only.
    """
    sorted_df = (
        layer.filter(isnotnull(geom)).orderBy(*keys, *sort_keys).select(*keys, geom)
    )
    schema_df = sorted_df.select(
        *keys,
        lit(0).cast("long").alias("n_sources"),
        lit(None).cast(_UNION_SCHEMA).alias("union"),
    )
    unions = sorted_df.mapInArrow(
        partial(_compute_partial_unions, keys=keys, geom=geom), schema_df.schema
    )

    n_blocks = int(layer.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    unions = unions.withColumn("block", spark_partition_id())
    while n_blocks > FAN_IN:
        unions = unions.select(
            *keys, floor(col("block") / FAN_IN).alias("block"), "n_sources", "union"
        )
        block_keys = [*keys, "block"]
        unions = _explode_rings_by_group(unions, block_keys).mapInArrow(
            partial(_merge_group_unions, keys=block_keys), unions.schema
        )
        n_blocks /= FAN_IN

    output_schema = sorted_df.select(
        *keys, lit(0).cast("long").alias("n_sources"), geom
    ).schema.add("area_m2", "double")
    return _explode_rings_by_group(unions, keys).mapInArrow(
        partial(_build_dissolved_shapes, keys=keys, geom=geom), output_schema
    )


def shapes_to_unions(shapes: Shapes) -> pa.ListArray:
    """Convert the output of `tracing.merge` to lists of rings. Holes have negative area."""
    rings = shapes._replace(is_shell=np.ones_like(shapes.is_shell)).polygons()
    columns = [
        wkb.encode(rings),
        *rings.bounds(),
        rings.areas() * np.where(shapes.is_shell, 1, -1),
        shapes.is_shell,
    ]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["wkb", *BBOX_FIELDS, "area", "is_shell"]),
        shapes.total(1),
    )


def merge_at_seams(
    unions: pa.ListArray, group: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Merge partial unions into one union per group."""
    rings = unions.flatten()
    source = parent_indices(np.asarray(unions.value_lengths()))
    shell = _parent_shell_indices(np.asarray(rings.field("is_shell")))
    seam_ids, is_traced = _find_seams(rings, shell, source, group)
    parts = [rings]
    ring_groups = [group[source]]
    shells = [shell]
    n_rings = len(rings)
    for chunk in _iter_seam_chunks(
        seam_ids, is_traced * np.asarray(pc.binary_length(rings.field("wkb")))
    ):
        chunk_groups, first_idx = distinct(group[source[chunk]])
        merged, hole_shells = _union_seam_rings(
            rings, chunk, chunk_groups, shell[chunk], is_traced[chunk]
        )
        shell[chunk[~is_traced[chunk]]] = n_rings + hole_shells
        parts.append(shapes_to_unions(merged).flatten().cast(rings.type))
        ring_groups.append(group[source[chunk[first_idx]]][merged.ring_shape])
        shells.append(n_rings + _parent_shell_indices(merged.is_shell))
        n_rings += len(merged.is_shell)

    output_idx = np.delete(np.arange(n_rings), np.flatnonzero(is_traced))
    ring_groups = np.concatenate(ring_groups)[output_idx]
    shell = np.concatenate(shells)[output_idx]
    order = output_idx[
        np.lexsort((shell != output_idx, shell, shell < len(rings), ring_groups))
    ]
    return to_list_array(
        pa.concat_arrays(parts).take(order),
        np.bincount(ring_groups, minlength=n_groups),
    )


def unions_to_shapes(unions: pa.Array) -> pa.Array:
    """Assemble each union's rings into a struct of `geom` and `area`."""
    rings = unions.flatten()
    sizes = np.asarray(unions.value_lengths())
    geom = wkb.join_rings(
        rings.field("wkb"), np.asarray(rings.field("is_shell")), sizes
    )
    area = np.bincount(parent_indices(sizes), rings.field("area"), len(sizes)).astype(
        float
    )
    return pa.StructArray.from_arrays([geom, area], ["geom", "area"])


def _parent_shell_indices(is_shell: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_shell)) * is_shell)


def _find_seams(
    rings: pa.Array, shell: np.ndarray, source: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the seam id of each ring's polygon, or -1, and whether the ring must be traced to merge that seam.

    A seam is a connected component of polygons, where two polygons of different unions are linked if each may intersect
    the other. A hole that intersects no shell of another union is left unchanged, as are the islands in it.
    """
    ring, candidate_shell = _find_candidate_shells(rings, shell, source, group)
    pairs = np.sort([ring, candidate_shell], axis=0)[:, shell[ring] == ring]
    pair_ids, first_idx = distinct(*pairs)
    links = pairs[:, first_idx[np.bincount(pair_ids) == 2]]
    at_seam = np.isin(shell, links)
    is_traced = at_seam & (np.bincount(ring, minlength=len(rings)) > 0)
    return np.where(at_seam, components(*links, len(rings))[shell], -1), is_traced


def _find_candidate_shells(
    rings: pa.Array, shell: np.ndarray, source: np.ndarray, group: np.ndarray
) -> np.ndarray:
    """Pair each ring with the shells of other unions in its group whose interior its bounding box may intersect."""
    xmin, ymin, xmax, ymax = (np.asarray(rings.field(field)) for field in BBOX_FIELDS)
    boxes = Edges(xmin + 1j * ymin, xmax + 1j * ymax, group[source])
    multi_union_idx = np.flatnonzero(np.bincount(group)[boxes.shape] > 1)
    pairs = multi_union_idx[np.array(find_candidate_pairs(boxes.take(multi_union_idx)))]
    pairs = pairs[:, source[pairs[0]] != source[pairs[1]]]
    pairs = np.append(pairs, pairs[::-1], axis=1)
    pairs = pairs[:, shell[pairs[1]] == pairs[1]]
    pairs = pairs[:, np.argsort(pairs[1], kind="stable")]

    boxes = boxes._replace(
        tail=boxes.tail - MARGIN * (1 + 1j), head=boxes.head + MARGIN * (1 + 1j)
    )
    pair_offsets = offsets(np.bincount(pairs[1]))
    may_intersect = np.ones(pairs.shape[1], bool)
    for shell_idx in np.flatnonzero(np.diff(pair_offsets) > CROWDED_BOX):
        tail, head, _ = wkb.decode(rings.field("wkb").take([shell_idx]))[0].edges()
        pair_slice = slice(pair_offsets[shell_idx], pair_offsets[shell_idx + 1])
        shell_edges = Edges(tail, head, np.full(len(tail), boxes.shape[shell_idx]))
        may_intersect[pair_slice] = boxes_intersect_ring(
            boxes.take(pairs[0, pair_slice]), shell_edges
        )
    return pairs[:, may_intersect]


def _iter_seam_chunks(
    seam_ids: np.ndarray, n_bytes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield ring indices in chunks sized for one tracing call, without splitting a seam."""
    ring_idx = np.flatnonzero(seam_ids >= 0)
    ring_idx = ring_idx[np.argsort(seam_ids[ring_idx], kind="stable")]
    dense_ids, first_idx = distinct(seam_ids[ring_idx])
    seam_offsets = np.append(first_idx, len(ring_idx))
    for chunk in chunk_by_size(
        np.bincount(dense_ids, n_bytes[ring_idx]), tracing.BYTES_AT_ONCE
    ):
        yield np.sort(ring_idx[seam_offsets[chunk.start] : seam_offsets[chunk.stop]])


def _union_seam_rings(
    rings: pa.Array,
    chunk: np.ndarray,
    group: np.ndarray,
    shell: np.ndarray,
    is_traced: np.ndarray,
) -> tuple[Shapes, np.ndarray]:
    """Return the union of each group's traced rings, and the new parent shell of each untraced hole."""
    traced = rings.take(chunk[is_traced])
    is_shell = np.asarray(traced.field("is_shell"))
    polygons = wkb.decode(traced.field("wkb"))[0]._replace(is_shell=is_shell).polygons()
    merged = tracing.merge(polygons, group[is_traced][is_shell], group.max() + 1)

    # A union never splits a polygon, so testing one of its holes gives the new shell for all of them.
    polygon_ids, first_idx = distinct(shell[~is_traced])
    samples = np.flatnonzero(~is_traced)[first_idx]
    probes = tracing.get_first_edges(
        wkb.decode(rings.field("wkb").take(chunk[samples]))[0]
    )._replace(shape=group[samples])
    probe_idx, enclosing_shell = tracing.find_enclosing_shells(probes, merged)
    new_shell = np.searchsorted(merged.ring_shape, probes.shape)
    new_shell[probe_idx] = enclosing_shell
    return merged, new_shell[polygon_ids]


def _explode_rings_by_group(unions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode to one row per ring, sorted by group. With one row per group, a batch would hold thousands of shapes."""
    with_ids = unions.withColumn("_source", monotonically_increasing_id())
    rings = with_ids.select(
        "*", posexplode_outer("union").alias("_place", "_ring")
    ).drop("union")
    return (
        rings.repartition(*keys)
        .sortWithinPartitions(*keys, "block", "_source", "_place")
        .drop("_place")
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by group, buffering each batch's last group until it is complete."""
    buffer = []
    for batch in filter(len, batches):
        prefix = [rows.slice(0, 1) for rows in buffer[:1]]
        _, first_idx = _group_ids(
            pa.concat_batches([rows.select(list(keys)) for rows in (*prefix, batch)]),
            keys,
        )
        if len(first_idx) > 1:
            buffer.append(batch.slice(0, first_idx[-1] - len(prefix)))
            batch = batch.slice(len(buffer[-1]))
            yield _drain_batches(buffer)
        buffer.append(batch)
    if buffer:
        yield _drain_batches(buffer)


def _drain_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the batches and clear the list, so that the rows are not held in memory twice."""
    combined = pa.concat_batches(batches)
    batches.clear()
    return combined


def _merge_group_unions(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge the output of `_explode_rings_by_group` into one union per group."""

    def merge_batch(batch):
        source, first_idx = distinct(np.asarray(batch["_source"]))
        sizes = np.bincount(
            source[np.asarray(batch["_ring"].is_valid())], minlength=len(first_idx)
        )
        unions = batch.select([*keys, "n_sources"]).take(first_idx)
        return _merge_rows(
            unions.append_column(
                "union", to_list_array(batch["_ring"].drop_null(), sizes)
            ),
            keys,
        )

    return map(merge_batch, _rebatch_by_group(batches, keys))


def _build_dissolved_shapes(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], geom: str
) -> Iterator[pa.RecordBatch]:
    for batch in _merge_group_unions(batches, keys):
        shape, area = unions_to_shapes(batch["union"]).flatten()
        yield batch.drop_columns("union").append_column(geom, shape).append_column(
            "area_m2", area
        )


def _merge_rows(batch: pa.RecordBatch, keys: Sequence[str]) -> pa.RecordBatch:
    group, result = _aggregate_groups(batch, keys, np.asarray(batch["n_sources"]))
    return result.append_column(
        "union", merge_at_seams(batch["union"], group, len(result))
    )


def _compute_partial_unions(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], geom: str
) -> Iterator[pa.RecordBatch]:
    """Union a partition's rows slice by slice, then merge the slices at their seams before the shuffle."""
    unions = (
        _union_by_key(rows, keys, geom)
        for batch in batches
        for rows in _iter_slices(batch, geom)
    )
    while chunk := list(islice(unions, FAN_IN)):
        yield from (
            _merge_rows(batch, keys) for batch in _rebatch_by_group(chunk, keys)
        )


def _iter_slices(batch: pa.RecordBatch, geom: str) -> Iterator[pa.RecordBatch]:
    """Split a batch by row count and geometry size into slices small enough to trace at once."""
    for start in range(0, len(batch), ROWS_PER_UNION):
        rows = batch.slice(start, ROWS_PER_UNION)
        yield from (
            rows[chunk]
            for chunk in chunk_by_size(
                np.asarray(pc.binary_length(rows[geom])), tracing.BYTES_AT_ONCE
            )
        )


def _union_by_key(
    batch: pa.RecordBatch, keys: Sequence[str], geom: str
) -> pa.RecordBatch:
    """Return one partial union for each key that has a parseable geometry."""
    shapes, parse_status = wkb.decode(batch[geom])
    group, result = _aggregate_groups(batch, keys, parse_status == wkb.READABLE)
    unions = shapes_to_unions(
        tracing.merge(
            *_union_stacked_shapes(tracing.to_oriented_regions(shapes), group),
            len(result),
        )
    )
    return result.append_column("union", unions).filter(
        pc.greater(result["n_sources"], 0)
    )


def _group_ids(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    return distinct(
        *(np.asarray(batch[key].dictionary_encode("encode").indices) for key in keys)
    )


def _aggregate_groups(
    batch: pa.RecordBatch, keys: Sequence[str], n_sources: np.ndarray
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return each row's group id, and each group's keys and summed `n_sources`."""
    group, first_idx = _group_ids(batch, keys)
    totals = pa.array(np.bincount(group, n_sources).astype(np.int64))
    return group, batch.select(list(keys)).take(first_idx).append_column(
        "n_sources", totals
    )


def _union_stacked_shapes(
    regions: Shapes, group: np.ndarray
) -> tuple[Shapes, np.ndarray]:
    """Merge shapes of similar size and location a few at a time, to avoid a quadratic number of intersections."""
    xmin, ymin, xmax, ymax = np.nan_to_num(regions.bounds())
    size = np.ldexp(1.0, np.frexp(np.maximum(xmax - xmin, ymax - ymin))[1])
    bucket, _ = distinct(group, size, (xmin + xmax) // size, (ymin + ymax) // size)
    is_stacked = np.bincount(bucket)[bucket] > PILE_HEIGHT
    if not is_stacked.any():
        return regions, group

    stacked = np.flatnonzero(is_stacked)[np.argsort(bucket[is_stacked], kind="stable")]
    others = np.flatnonzero(~is_stacked)
    chunk_ids, first_idx = distinct(
        bucket[stacked], np.arange(len(stacked)) // PILE_HEIGHT
    )
    reduced = regions.take(others).followed_by(
        tracing.merge(regions.take(stacked), chunk_ids, len(first_idx))
    )
    return _union_stacked_shapes(reduced, group[np.append(others, stacked[first_idx])])
