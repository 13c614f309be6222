"""Build minimal XLSX files for tests."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def workbook(rows: list[list], inline: bool = False) -> bytes:
    """Build a workbook whose first sheet is stored as sheet2.xml. None skips a cell; a tuple becomes rich text runs."""
    shared_strings = []

    def render_cell(cell_ref, value):
        if isinstance(value, int | float):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        runs = (
            [f"<t>{escape(value)}</t>"]
            if isinstance(value, str)
            else [f"<r><t>{escape(v)}</t></r>" for v in value]
        )
        if inline:
            return f'<c r="{cell_ref}" t="inlineStr"><is>{"".join(runs)}</is></c>'
        shared_strings.append(f"<si>{''.join(runs)}<rPh><t>hint</t></rPh></si>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number, values):
        columns = ("B", "C", "Y", "Z", "AA", "AB", "BA")
        cells = (
            render_cell(f"{column}{row_number}", value)
            for column, value in zip(columns, values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    sheet = "".join(
        render_row(row_number, values) for row_number, values in enumerate(rows, 1)
    )
    parts = {
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{sheet}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {MAIN_XMLNS}>{''.join(shared_strings)}</sst>",
        "xl/workbook.xml": f"""<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NS}"><sheets>
            <sheet name="Codes" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/>
            </sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": f"""<Relationships>
            <Relationship Id="a" Type="{RELATIONSHIPS_NS}/worksheet" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Type="{RELATIONSHIPS_NS}/worksheet" Target="/xl/worksheets/sheet2.xml"/>
            <Relationship Id="c" Type="{RELATIONSHIPS_NS}/sharedStrings" Target="sharedStrings.xml"/>
            </Relationships>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
