"""Brute-force reference geometry that shares no code with the library.

A shape is a list of polygons, a polygon a list of rings and a ring a closed list of (x, y). Tests that need exact
arithmetic use fractions.
"""

import math
import struct
from fractions import Fraction
from itertools import combinations, pairwise


def ring(*coords):
    """Build a closed ring from flat coordinates: x, y, x, y, ..."""
    points = list(zip(coords[::2], coords[1::2]))
    return points + points[:1]


def square(x, y, side=1):
    return ring(x, y, x + side, y, x + side, y + side, x, y + side)


def moved(shape, transform):
    return [
        [[transform(x, y) for x, y in points] for points in polygon]
        for polygon in shape
    ]


def to_wkb(shape, multi=False, order="<"):
    def encode_header(geom_type, count):
        return struct.pack(f"{order}BII", order == "<", geom_type, count)

    def encode_polygon(rings):
        body = (
            struct.pack(
                f"{order}I{2 * len(r)}d", len(r), *(v for point in r for v in point)
            )
            for r in rings
        )
        return encode_header(3, len(rings)) + b"".join(body)

    if multi or len(shape) > 1:
        return encode_header(6, len(shape)) + b"".join(map(encode_polygon, shape))
    return encode_polygon(shape[0] if shape else [])


def from_wkb(value):
    """Decode a WKB value into a shape, or return None if it is missing or malformed."""
    remaining = memoryview(value or b"")

    def unpack(fmt):
        nonlocal remaining
        values, remaining = (
            struct.unpack_from(fmt, remaining),
            remaining[struct.calcsize(fmt) :],
        )
        return values

    def read_geometry(allowed_types):
        order = "><"[unpack("B")[0]]
        geom_type, count = unpack(f"{order}II")
        if geom_type not in allowed_types:
            raise IndexError(geom_type)
        if geom_type == 6:
            return [polygon for _ in range(count) for polygon in read_geometry({3})]
        return [
            [
                [unpack(f"{order}dd") for _ in range(unpack(f"{order}I")[0])]
                for _ in range(count)
            ]
        ]

    try:
        shape = [polygon for polygon in read_geometry({3, 6}) if polygon]
    except (struct.error, IndexError):
        return None
    well_formed = all(len(r) >= 4 and r[0] == r[-1] for r in get_rings(shape))
    return (
        shape
        if well_formed
        and not remaining
        and all(math.isfinite(v) for p in get_points(shape) for v in p)
        else None
    )


def get_geometry_type(value):
    return "MultiPolygon" if 6 in value[1:5] else "Polygon"


def from_geojson(geometry):
    polygons = (
        geometry["coordinates"]
        if geometry["type"] == "MultiPolygon"
        else [geometry["coordinates"]]
    )
    return moved([polygon for polygon in polygons if polygon], lambda x, y: (x, y))


def get_rings(shape):
    return [points for polygon in shape for points in polygon]


def get_points(shape):
    return [point for points in get_rings(shape) for point in points]


def get_edges(shape):
    return [
        (a, b) for points in get_rings(shape) for a, b in pairwise(points) if a != b
    ]


def get_undirected_segments(shape):
    return frozenset(frozenset(edge) for edge in get_edges(shape or []))


def bounds(shape):
    xs, ys = zip(*get_points(shape))
    return min(xs), min(ys), max(xs), max(ys)


def boxes_intersect(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def cross(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def measured_area(shape):
    def ring_area(points):
        return abs(sum(cross(points[0], a, b) for a, b in pairwise(points))) / 2

    return sum(
        ring_area(polygon[0]) - sum(map(ring_area, polygon[1:])) for polygon in shape
    )


def contains(shape, point):
    """Return whether a point is inside the shape, using the even-odd rule."""
    straddling_edges = (
        (a, b) for a, b in get_edges(shape) if (a[1] > point[1]) != (b[1] > point[1])
    )
    return (
        sum((cross(a, b, point) > 0) == (b[1] > a[1]) for a, b in straddling_edges) % 2
        == 1
    )


def distance_to_segment(point, a, b):
    p = complex(*point) - complex(*a)
    d = complex(*b) - complex(*a)
    return abs(p - d * min(1, max(0, (p / d).real))) if d else abs(p)


def distance_to_rings(shape, point):
    return min(
        (
            distance_to_segment(point, a, b)
            for r in get_rings(shape)
            for a, b in pairwise(r)
        ),
        default=math.inf,
    )


def douglas_peucker(points, tolerance):
    distances = [
        distance_to_segment(point, points[0], points[-1]) for point in points[1:-1]
    ]
    if max(distances, default=0) <= tolerance:
        return [points[0], points[-1]]
    split = 1 + distances.index(max(distances))
    return douglas_peucker(points[: split + 1], tolerance)[:-1] + douglas_peucker(
        points[split:], tolerance
    )


def max_simplification_error(points, simplified):
    """Return the maximum distance from a dropped point to its replacement segment; `simplified` must be a subsequence."""
    indices = [0]
    for point in simplified[1:-1]:
        indices.append(points.index(point, indices[-1] + 1))
    spans = pairwise([*indices, len(points) - 1])
    return max(
        distance_to_segment(point, points[i], points[j])
        for i, j in spans
        for point in points[i:j]
    )


def area_where(predicate, *shapes):
    """Compute overlay area by slab decomposition; `predicate` selects regions (`any`: union, `all`: intersection)."""
    x0, y0 = next((point for shape in shapes for point in get_points(shape)), (0, 0))
    translated = [moved(shape, lambda x, y: (x - x0, y - y0)) for shape in shapes]
    edges = [
        (min(a, b), max(a, b), shape_idx)
        for shape_idx, shape in enumerate(translated)
        for a, b in get_edges(shape)
    ]
    slab_bounds = {endpoint[0] for edge in edges for endpoint in edge[:2]}
    for (a, b, _), (c, d, _) in combinations(edges, 2):
        if a[0] < d[0] and c[0] < b[0] and cross(a, b, c) * cross(a, b, d) < 0:
            slab_bounds.add(
                c[0]
                + (d[0] - c[0]) * cross(a, b, c) / (cross(a, b, c) - cross(a, b, d))
            )

    total = 0
    for left, right in pairwise(sorted(slab_bounds)):
        x = (left + right) / 2
        crossings = sorted(
            (a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0]), k)
            for a, b, k in edges
            if a[0] <= x < b[0]
        )
        inside = [False] * len(shapes)
        for (low, shape_idx), (high, _) in pairwise(crossings):
            inside[shape_idx] ^= True
            total += (right - left) * (high - low) * predicate(inside)
    return total


def symmetric_difference_area(a, b):
    return area_where(lambda inside: inside[0] != inside[1], a, b)


def is_valid(shape):
    """Check OGC validity by comparing all pairs of edges."""
    scale = 2 * max(
        (Fraction(v).denominator for point in get_points(shape) for v in point),
        default=1,
    )
    shape = moved(
        shape, lambda x, y: (int(Fraction(x) * scale), int(Fraction(y) * scale))
    )
    rings = get_rings(shape)
    if not all(map(_is_simple, rings)):
        return False
    touch_points = {}
    for (i, ring_a), (j, ring_b) in combinations(enumerate(rings), 2):
        if boxes_intersect(bounds([[ring_a]]), bounds([[ring_b]])):
            intersections = [
                _get_touch_points(e, f)
                for e in get_edges([[ring_a]])
                for f in get_edges([[ring_b]])
            ]
            if None in intersections:
                return False
            for point in set().union(*intersections):
                touch_points.setdefault(point, set()).update((i, j))

    offset = 0
    for polygon_idx, (shell, *holes) in enumerate(shape):
        ring_ids, offset = set(
            range(offset, offset + 1 + len(holes))
        ), offset + 1 + len(holes)
        other_polygons = shape[:polygon_idx] + shape[polygon_idx + 1 :]
        if any(
            contains([other], point)
            for other in other_polygons
            for point in _sample_ring_points(shell, touch_points)
        ):
            return False
        for hole in holes:
            nearby_holes = [
                [other]
                for other in holes
                if other is not hole
                and boxes_intersect(bounds([[hole]]), bounds([[other]]))
            ]
            for point in _sample_ring_points(hole, touch_points):
                if not contains([[shell]], point) or any(
                    contains([other], point) for other in nearby_holes
                ):
                    return False
        if _has_cycle(
            [touching_ids & ring_ids for touching_ids in touch_points.values()]
        ):
            return False
    return True


def to_degrees(x, y):
    """Convert Lambert-93 to (lon, lat) by fixed-point iteration, using the projection's published constants."""
    east = x - 700_000
    south = 12_655_612.049876 - y
    cone = 0.725607765053267
    eccentricity = 0.0818191910428158
    isometric_lat = -math.log(math.hypot(east, south) / 11_754_255.426096) / cone
    lat = 0.8
    for _ in range(7):
        lat = math.asin(
            math.tanh(
                isometric_lat + eccentricity * math.atanh(eccentricity * math.sin(lat))
            )
        )
    return 3 + math.degrees(math.atan2(east, south) / cone), math.degrees(lat)


def to_metres(lon, lat):
    sin_lat = math.sin(math.radians(lat))
    cone = 0.725607765053267
    eccentricity = 0.0818191910428158
    radius = 11_754_255.426096 * math.exp(
        -cone
        * (math.atanh(sin_lat) - eccentricity * math.atanh(eccentricity * sin_lat))
    )
    angle = cone * math.radians(lon - 3)
    return 700_000 + radius * math.sin(angle), 12_655_612.049876 - radius * math.cos(
        angle
    )


def _is_on_segment(point, a, b):
    return min(a, b) <= point <= max(a, b) and cross(a, b, point) == 0


def _get_touch_points(e, f):
    """Return a set with the point where two edges touch, if any, or None if they cross or overlap."""
    if max(e) < min(f) or max(f) < min(e):
        return set()
    shared = {p for p in e if _is_on_segment(p, *f)} | {
        p for p in f if _is_on_segment(p, *e)
    }
    crosses = (
        cross(*e, f[0]) * cross(*e, f[1]) < 0 and cross(*f, e[0]) * cross(*f, e[1]) < 0
    )
    return None if crosses or len(shared) > 1 else shared


def _is_simple(points):
    edges = get_edges([[points]])
    for (i, e), (j, f) in combinations(enumerate(edges), 2):
        shared = _get_touch_points(e, f)
        if shared is None or (shared and j - i not in (1, len(edges) - 1)):
            return False
    return len(edges) >= 3


def _sample_ring_points(points, touch_points):
    """Split a ring's edges where other rings touch them and yield the midpoint of each segment."""
    for a, b in get_edges([[points]]):
        split_points = sorted(
            {a, b, *(point for point in touch_points if _is_on_segment(point, a, b))}
        )
        yield from (
            ((p[0] + q[0]) // 2, (p[1] + q[1]) // 2) for p, q in pairwise(split_points)
        )


def _has_cycle(touching_ring_sets):
    component_by_ring = {}
    for ring_ids in touching_ring_sets:
        components = [
            component_by_ring.setdefault(ring_id, ring_id) for ring_id in ring_ids
        ]
        if len(set(components)) < len(components):
            return True
        component_by_ring = {
            ring_id: components[0] if label in components else label
            for ring_id, label in component_by_ring.items()
        }
    return False
