"""Small edge-case tables with ties, nulls, duplicates and corrupt values. All names and corrupt values are synthetic."""

import json
import math
import random
import struct
from datetime import UTC, datetime, timedelta

from arpent.plans.vocabulary import DEFAULT_COMMUNE
from arpent.sources.schemas import DICTIONARY_COLUMNS, HISTORY_COLUMNS
from tests.support.geometry import bounds, from_wkb, moved, ring, square, to_wkb
from tests.support.xlsx import workbook

NAMES = [
    "Évin",
    "Evin",
    "Évin",
    "Nœux",
    "l’Orée",
    "???",
    "",
    'Le "Gué" \\ 50%',
    "ﬁef ½",
    "Ｚone",
    "🌾 Blé",
]
NAMES += [DEFAULT_COMMUNE] * 6
CROP_CODES = [
    "BLE",
    "BLE",
    "BLE",
    "ORG",
    "DUP",
    "TWO",
    "NIL",
    "ble",
    " BLE",
    "",
    "ZZZ",
    None,
    *(f"C{n}" for n in range(14)),
]
COVER_CODES = [
    "CS1.1",
    "CS1.1.2",
    "CS1",
    "CS10.1.1",
    "CS2.1",
    "CS2.2",
    "CS2.1\n",
    "CS3.",
    "CS4x",
    "cs1",
    "XX9",
    "",
    None,
]
AREAS = [None, 0.0, 5.0, 5005.0, 10000.0, 10000.0, 20000.0, 12345.5]

HEADER = list(DICTIONARY_COLUMNS)
SHEETS = {
    1: [
        HEADER,
        ["BLE", ("Blé ", "ancien"), 10, "A & B"],
        [],
        ["OLD", " Vieux ", 2.0],
        [None, "Sans code"],
        ["OLD"],
    ],
    2: [
        ["remarque", "nom_culture", "code_culture"],
        ["x", "Local", "OLD"],
        ["only a remark"],
        [None, "", 7],
    ],
    3: [HEADER],
    4: [["nom_culture"], ["Pas de code"]],
}


def to_projected_coords(shape):
    return moved(shape, lambda x, y: (round(655_000 + x, 2), round(6_992_500 + y, 2)))


def make_grid_cell(column: int, row: int):
    """Build a 100 m grid cell whose jittered borders have the same vertices as those of adjacent cells."""

    def make_border(start, end):
        rng = random.Random(repr((start, end)))
        direction = complex(*end) - complex(*start)
        offsets = [
            0,
            *(step / 6 + 1j * rng.uniform(-0.14, 0.14) for step in range(1, 6)),
            1,
        ]
        return [
            (100 * point.real, 100 * point.imag)
            for point in (complex(*start) + direction * offset for offset in offsets)
        ]

    a = (column, row)
    b = (column + 1, row)
    c = (column + 1, row + 1)
    d = (column, row + 1)
    return [
        [
            make_border(a, b)[:-1]
            + make_border(b, c)[:-1]
            + make_border(d, c)[:0:-1]
            + make_border(a, d)[::-1]
        ]
    ]


def make_edge_case_geometries() -> list[bytes | None]:
    large_shell = [
        (2000 + 700 * math.cos(n / 20) + 9 * (n % 3), 300 + 700 * math.sin(n / 20))
        for n in range(125)
    ]
    bump_shell = ring(0, -500, 50, -508, 100, -500, 100, -400, 0, -400)
    bump_hole = ring(48, -505, 52, -505, 50, -502)
    shapes = [
        [[ring(0, 0, 100, 100, 100, 0, 0, 100)]],
        [[ring(200, 0, 300, 0, 300, 50, 350, 50, 300, 50, 300, 100, 200, 100)]],
        [[square(0, 200, 100), square(200, 400, 10)]],
        [[square(400, 0, 100)], [square(450, 50, 100)]],
        [[square(600, 0, 100), ring(600, 50, 650, 20, 650, 80)]],
        [[ring(0, 0, 10, 0, 20, 0)]],
        [[ring(5, 5, 5, 5, 5, 5)]],
        [[square(300.1, 300.1, 0.2)]],
        [[ring(310, 310, 313, 310, 313, 310, 313, 313, 310, 313)]],
        [[large_shell + large_shell[:1], square(1900, 200, 50), square(2100, 300, 8)]],
        [[square(1900, 200, 50)]],
        [[ring(2108, 308, 2100, 308, 2100, 300, 2108, 300)]],
        [[bump_shell, bump_hole]],
        [[bump_hole]],
        [[ring(0, -500, 50, -509, 100, -500, 50, -508)]],
        [[ring(0, -500, 0, -600, 100, -600, 100, -500, 50, -509)]],
        [[], [square(500, 500, 30)]],
    ]
    base_square = to_projected_coords([[square(120, 130, 160)]])
    equivalent_square = to_projected_coords(
        [[ring(280, 290, 280, 130, 120, 130, 120, 130, 120, 290)]]
    )
    return [
        *(to_wkb(to_projected_coords(shape)) for shape in shapes),
        *(
            to_wkb(base_square),
            to_wkb(equivalent_square, multi=True, order=">"),
            to_wkb([]),
            to_wkb([], multi=True),
            None,
            b"",
        ),
        # Synthetic test data: deliberately malformed values.
        *(
            to_wkb(base_square)[:-3],
            to_wkb(base_square) + b"\0",
            to_wkb([[base_square[0][0][:-1]]]),
        ),
        *(
            to_wkb([[ring(0, 0, 1, math.nan, 1, 1)]]),
            struct.pack("<BII4d", 1, 2, 2, 0, 0, 1, 1),
        ),
    ]


def make_common_columns(rng: random.Random, geom: bytes | None) -> dict:
    """Generate the columns shared by both layers. The bounding box is occasionally null or incorrect."""
    xmin, ymin, xmax, ymax = bounds(
        from_wkb(geom) or to_projected_coords([[square(33, 44, 10)]])
    )
    valid_bbox = {
        "xmin": xmin - 1,
        "ymin": ymin - 1,
        "xmax": xmax + 1.4,
        "ymax": ymax + 2.4,
    }
    bbox = rng.choice(
        [valid_bbox] * 9
        + [None, valid_bbox | {"ymin": None}, valid_bbox | {"xmax": xmin}]
    )
    return {
        "nom_officiel": rng.choice([*NAMES, None]),
        "area": rng.choice(AREAS),
        "bbox": bbox,
        "geom": geom,
    }


def make_parcel(rng: random.Random, parcel_id: int, geom: bytes | None) -> dict:
    return make_common_columns(rng, geom) | {
        "parcel_id": parcel_id,
        "code_cultu": rng.choice(CROP_CODES),
        "culture_d1": rng.choice([None, "", "D1", "d1", "D2"]),
        "culture_d2": rng.choice([None, None, "D1"]),
        "code_insee_du_departement": rng.choice(["01", "01", "7B", None]),
    }


def field(rng: random.Random) -> bytes:
    x = rng.uniform(0, 2500)
    y = rng.uniform(-100, 700)
    return to_wkb(
        to_projected_coords(
            moved(make_grid_cell(0, 0), lambda a, b: (x + a + b / 3, y + b))
        )
    )


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    geometries = [
        *make_edge_case_geometries(),
        *(field(rng) for _ in range(70)),
        *[field(rng)] * 12,
    ]
    parcels = [make_parcel(rng, i * 3 - 40, geom) for i, geom in enumerate(geometries)]
    for i, name in enumerate(["Calme", "Partie", "Sans-Aire"]):
        parcels.append(
            make_parcel(rng, 2**62 + i, field(rng))
            | {"nom_officiel": name, "area": None, "bbox": None}
        )
    return {
        "parcels": parcels,
        "land_cover": _make_land_cover(rng),
        "parcel_updates": _make_updates(rng, parcels),
        "crop_dictionary": _make_crop_dictionary(),
        "crop_workbooks": _make_workbooks(),
        "feature_files": _make_feature_files(),
    }


def _make_land_cover(rng: random.Random) -> list[dict]:
    cells = (
        [(column, row) for column in range(10) for row in range(7)]
        + [(3, 3)] * 45
        + [(8, 3)] * 3
    )
    rows = [
        make_common_columns(rng, to_wkb(to_projected_coords(make_grid_cell(*cell))))
        for cell in cells
    ]
    rows = [
        row | {"nom_officiel": None} if column > 4 else row
        for row, (column, _) in zip(rows, cells)
    ]
    rows += [make_common_columns(rng, geom) for geom in make_edge_case_geometries()]
    rows.append({"nom_officiel": "Sans-Aire"})
    ids = rng.sample(range(-100, 900), len(rows))
    return [
        row | {"polygon_id": n} | {c: rng.choice(COVER_CODES) for c in HISTORY_COLUMNS}
        for row, n in zip(rows, ids)
    ]


def _make_updates(rng: random.Random, parcels: list[dict]) -> list[dict]:
    geometries = [*make_edge_case_geometries(), *(field(rng) for _ in range(25))]
    rows = [
        make_parcel(rng, rng.randrange(-12, 12), geom)
        | {"is_delete": rng.random() < 0.3}
        for geom in geometries
    ]
    rows += [
        parcels[-3] | {"is_delete": False, "culture_d1": "NEW"},
        parcels[-2] | {"is_delete": False, "nom_officiel": "PARTIE"},
        {"parcel_id": parcels[-1]["parcel_id"], "is_delete": True},
        make_parcel(rng, 999, field(rng))
        | {"is_delete": False, "nom_officiel": "NŒUX"},
    ]
    for update_id, row in enumerate(rows):
        changed_at = datetime(2024, 4, 1, 23, 30, tzinfo=UTC) + timedelta(
            hours=12 * rng.randrange(5)
        )
        delay = rng.choice(
            [
                timedelta(0),
                timedelta(hours=168),
                timedelta(hours=168, microseconds=1),
                timedelta(40),
            ]
        )
        row.update(
            update_id=update_id, changed_at=changed_at, received_at=changed_at + delay
        )
    return sorted(rows, key=lambda row: row["received_at"]) + rows[::5]


def _make_crop_dictionary() -> list[dict]:
    entries = [
        ("BLE", "Blé d'hiver", "1", "Grains de plaine", "LB", "A"),
        (
            "ORG",
            "Orge d'Été sous abri léger, à récolter en vert",
            "10",
            "Famille au nom long de 33 signes.",
        ),
        (
            "DUP",
            "Double",
            "2",
            "Herbages semés, regains et mélanges de courte durée",
            "HD",
            "B",
        ),
        (
            "DUP",
            "Double",
            "2",
            "Herbages semés, regains et mélanges de courte durée",
            "HD",
            "B",
        ),
        ("TWO", "Première", "1", "Grains de plaine", "LB", "A"),
        ("TWO", "Blé d'hiver", "3", "Autres", "VG", "C"),
        ("NIL", None, None, None, None, None),
        (None, "Sans code", "4", "Orpheline", None, None),
        ("FREE", "Jamais semée", "4", "Orpheline", None, None),
        *(
            (f"C{n}", f"Culture {n}", str(5 + n % 6), f"Famille {n % 6}", "LB", None)
            for n in range(14)
        ),
    ]
    return [
        dict(zip(DICTIONARY_COLUMNS, entry), sheet_row=row)
        for row, entry in enumerate(entries, 2)
    ][::-1]


def _make_workbooks() -> list[dict]:
    contents = {
        workbook_id: workbook(rows, inline=workbook_id % 2 == 0)
        for workbook_id, rows in SHEETS.items()
    }
    # Synthetic test data: a duplicate, a truncated file, CSV text and a missing file.
    contents |= {
        5: contents[1],
        6: contents[1][:-30],
        7: b"code_culture;nom_culture\nBLE;x\n",
        8: None,
    }
    return [
        {"workbook_id": n, "file_name": "a.xlsx", "edition": 2020 + n % 2, "xlsx": x}
        for n, x in contents.items()
    ]


def _make_feature_files() -> list[dict]:
    def make_feature(
        properties, geom_type="Polygon", coordinates=(square(2, 50, 0.5),)
    ):
        geometry = geom_type and {"coordinates": coordinates, "type": geom_type}
        return {"geometry": geometry, "type": "Feature", "properties": properties}

    features = [
        make_feature({"k": "TWO", "u": "US1", "s": 2, "note": [1, {"k": 2}]}),
        make_feature(
            {"k": "DUP", "s": 2.0},
            "MultiPolygon",
            [[], [square(-1.25, 49), square(-3e-5, 60)]],
        ),
        make_feature({"k": 5, "u": True, "s": "1.5"}, coordinates=[]),
        make_feature({"k": ["BLE"], "u": {"a": 1}, "s": True}, coordinates=[[]]),
        make_feature({"k": "ORG", "s": 1e-7}, None),
        make_feature(
            {"k": 'é"\n', "s": 0.1234567890123456},
            "LineString",
            [[0, 40, 9], [1, 41, 9]],
        ),
        make_feature(None, "Point", [7, 8]),
        {"type": "Feature"},
        None,
    ]
    collection = {"features": features, "name": "x", "type": "FeatureCollection"}
    # Synthetic test data: valid collections, followed by deliberately malformed GeoJSON.
    texts = [
        *(
            json.dumps(collection),
            json.dumps(collection, indent=1, ensure_ascii=False) + "\n",
            json.dumps(collection)[:-1],
        ),
        *(
            json.dumps(collection | {"features": value})
            for value in ([], features[2:5], None, {}, "none")
        ),
        *(
            json.dumps(collection) * 2,
            json.dumps(collection) + "}",
            json.dumps([collection]),
            json.dumps(collection | {"type": "Notice"}),
        ),
        *("{'type':'FeatureCollection','features':[]}", "null", "", None),
    ]
    layer_communes = [
        ("parcels", DEFAULT_COMMUNE),
        ("cover", DEFAULT_COMMUNE),
        ("parcels", DEFAULT_COMMUNE.upper()),
        ("cover", None),
    ]
    files = [
        {"layer": layer, "nom_officiel": name, "geojson": text}
        for text in texts
        for layer, name in layer_communes
    ]
    return [file | {"file_id": i - 2, "campaign": 2020} for i, file in enumerate(files)]
