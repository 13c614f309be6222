"""Read XLSX workbooks as DataFrames. Spark distributes the files, and tasks parse them with the standard library."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat_ws,
    inline,
    isnull,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

# Errors raised by a corrupt archive, malformed XML or a dangling reference inside a workbook.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    RuntimeError,
    SyntaxError,
    LookupError,
    ValueError,
    ArithmeticError,
)
_ESCAPE_PATTERN = re.compile("_x(00[0-9A-Fa-f]{2})_")


def parse_workbooks(
    files_df: DataFrame, content_col: str, columns: Sequence[str]
) -> DataFrame:
    """Parse each workbook's first sheet into an `entries` column, or set `reason` if the workbook is rejected.

    Each entry holds `sheet_row` and `columns` as strings. Columns are matched by header; only the first is required.
    """
    entry_type = pa.struct(
        [("sheet_row", pa.int64()), *((name, pa.string()) for name in columns)]
    )
    result_type = pa.struct(
        [("reason", pa.string()), ("entries", pa.list_(entry_type))]
    )
    parse_udf = arrow_udf(
        lambda workbooks: pa.array(
            [_parse_workbook(workbook.as_py(), columns) for workbook in workbooks],
            result_type,
        ),
        from_arrow_type(result_type),
    )
    return files_df.withColumn("_outcome", parse_udf(content_col)).select(
        *files_df.columns, "_outcome.*"
    )


def read_workbooks(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Recursively read the entries of all `.xlsx` files, with their source `path`. An invalid file fails the job."""
    files_df = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.xlsx", recursiveFileLookup=True
    )
    parse_error = raise_error(concat_ws(": ", "path", "reason"))
    entries = when(isnull("reason"), col("entries")).otherwise(parse_error)
    return parse_workbooks(files_df, "content", columns).select("path", inline(entries))


def _parse_workbook(
    workbook: bytes | None, columns: Sequence[str]
) -> tuple[str | None, list[tuple] | None]:
    if workbook is None:
        return "the file is missing", None
    try:
        rows = list(_read_first_sheet(zipfile.ZipFile(io.BytesIO(workbook))))
    except _CORRUPT_FILE_ERRORS as error:
        return f"not a readable XLSX file: {error}", None

    header = (
        {text: col_number for col_number, text in reversed(rows[0][1].items())}
        if rows
        else {}
    )
    if columns[0] not in header:
        return f"no {columns[0]} header", None
    col_numbers = [header.get(name) for name in columns]
    entries = [
        (row_number, *map(cells.get, col_numbers)) for row_number, cells in rows[1:]
    ]
    return None, [entry for entry in entries if entry.count(None) < len(columns)]


def _read_first_sheet(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, str | None]]]:
    """Yield the row number and the cell values, keyed by column number, for each row of the first sheet."""

    def read_part(name: str) -> Element:
        return ElementTree.fromstring(
            archive.read(posixpath.normpath(posixpath.join("/xl", name))[1:])
        )

    workbook = read_part("workbook.xml")
    rels = [rel.attrib for rel in read_part("_rels/workbook.xml.rels")]
    namespace = workbook.tag.removesuffix("workbook")
    sheet_ref = workbook.findall(f"{namespace}sheets/{namespace}sheet")[0]
    rel_id = {name.rpartition("}")[2]: value for name, value in sheet_ref.items()}["id"]
    sheet = read_part({rel["Id"]: rel["Target"] for rel in rels}[rel_id])
    string_tables = [
        read_part(rel["Target"])
        for rel in rels
        if rel["Type"].endswith("/sharedStrings")
    ]
    shared_strings = [
        _join_text_runs(element, namespace)
        for table in string_tables
        for element in table
    ]

    row_number = 0
    for row in sheet.iter(f"{namespace}row"):
        row_number = int(row.get("r", row_number + 1))
        col_number = 0
        cells = {}
        for cell in row:
            col_number = _column_number(cell.get("r", "")) or col_number + 1
            cells[col_number] = _cell_text(cell, namespace, shared_strings)
        yield row_number, cells


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _cell_text(cell: Element, namespace: str, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        inline_string = cell.find(f"{namespace}is")
        return (
            None if inline_string is None else _join_text_runs(inline_string, namespace)
        )
    value = cell.findtext(f"{namespace}v")
    if not value:
        return value if cell_type == "str" else None
    if cell_type == "s":
        return shared_strings[int(value)]
    return (
        str(round(Decimal(value)))
        if cell_type == "n" and float(value).is_integer()
        else value
    )


def _join_text_runs(element: Element, namespace: str) -> str:
    """Concatenate plain or rich text runs, skipping phonetic hints and unescaping control characters."""
    joined = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (element, *element.findall(f"{namespace}r"))
    )
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), joined)
