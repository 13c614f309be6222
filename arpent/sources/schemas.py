"""Schemas of the input tables. The first column of each table is its row number."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


# Columns of the crop spreadsheet, followed by the land cover and land use columns for each survey year.
DICTIONARY_COLUMNS = (
    "code_culture",
    "nom_culture",
    "num_chapitre",
    "nom_chapitre",
    "categorie_surf_agricole",
    "categorie_ecoregime",
)
COVER_BY_YEAR = {2005: "cs05", 2015: "cs15", 2021: "cs21", 2024: "cs24"}
HISTORY_COLUMNS = ("cs05", "us05", "cs15", "us15", "cs21", "us21", "cs24", "us24")

_GEOMETRY_FIELDS = [
    StructField("area", DoubleType()),
    StructField(
        "bbox", StructType(_fields(FloatType(), "xmin", "ymin", "xmax", "ymax"))
    ),
    StructField("geom", BinaryType()),
]
_PARCEL_FIELDS = [
    *_fields(
        StringType(),
        "code_cultu",
        "culture_d1",
        "culture_d2",
        "nom_officiel",
        "code_insee_du_departement",
    ),
    *_GEOMETRY_FIELDS,
]

PARCELS = StructType([StructField("parcel_id", LongType()), *_PARCEL_FIELDS])
LAND_COVER = StructType(
    [
        StructField("polygon_id", LongType()),
        *_fields(StringType(), *HISTORY_COLUMNS, "nom_officiel"),
        *_GEOMETRY_FIELDS,
    ]
)
PARCEL_UPDATES = StructType(
    [
        *_fields(LongType(), "update_id", "parcel_id"),
        StructField("is_delete", BooleanType()),
        *_fields(TimestampType(), "changed_at", "received_at"),
        *_PARCEL_FIELDS,
    ]
)
CROP_DICTIONARY = StructType(
    [StructField("sheet_row", LongType()), *_fields(StringType(), *DICTIONARY_COLUMNS)]
)
CROP_WORKBOOKS = StructType(
    [
        StructField("workbook_id", LongType()),
        StructField("file_name", StringType()),
        StructField("edition", IntegerType()),
        StructField("xlsx", BinaryType()),
    ]
)
FEATURE_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("layer", StringType()),
        StructField("campaign", IntegerType()),
        *_fields(StringType(), "nom_officiel", "geojson"),
    ]
)

TABLE_SCHEMAS = {
    "parcels": PARCELS,
    "land_cover": LAND_COVER,
    "parcel_updates": PARCEL_UPDATES,
    "crop_dictionary": CROP_DICTIONARY,
    "crop_workbooks": CROP_WORKBOOKS,
    "feature_files": FEATURE_FILES,
}
