"""Builders for small test inputs. All names, values and corrupt files in the tests are synthetic."""

import io
import json
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from rentlens.sources.feeds import OCCUPATION_FIELDS
from rentlens.sources.landing import delivery_name
from rentlens.sources.sheets import BOND_LAYOUT, BOND_SHEETS
from rentlens.sources.tables import RawTables

QUARTERS = [quarter.column for quarter in BOND_LAYOUT.quarters]
OCTOBER = datetime(2025, 10, 14)
JANUARY = datetime(2026, 1, 13)
APRIL = datetime(2026, 4, 14)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us")
_SHEET_SCHEMA = {
    "suburb": _TEXT,
    "dwelling": _TEXT,
    **dict.fromkeys(QUARTERS, _LONG),
    "snapshot_ts": _TIME,
}
_FILE_SCHEMA = {"file_name": _TEXT, "landed_at": _TIME, "file_bytes": pa.binary()}
SCHEMAS = {
    "sub_rents": _SHEET_SCHEMA,
    "sub_all_bonds": _SHEET_SCHEMA,
    "sub_new_bonds": _SHEET_SCHEMA,
    "raw_suburbs": {
        "suburb_name": _TEXT,
        "longitude": pa.float64(),
        "latitude": pa.float64(),
        "snapshot_ts": _TIME,
    },
    "raw_occupations": {
        **dict.fromkeys(OCCUPATION_FIELDS, _TEXT),
        "snapshot_ts": _TIME,
    },
    "sale_prices": {
        "sale_id": _LONG,
        "suburb": _TEXT,
        "dwelling": _TEXT,
        "sold_on": pa.date32(),
        "price": _LONG,
    },
    "sheet_cells": {
        "file_name": _TEXT,
        "sheet_name": _TEXT,
        "row_no": _INT,
        "col_no": _INT,
        "cell_text": _TEXT,
    },
    "feed_pages": {
        "page_id": _LONG,
        "file_name": _TEXT,
        "feed": _TEXT,
        "page_offset": _INT,
        "landed_at": _TIME,
        "body": _TEXT,
    },
    "workbooks": _FILE_SCHEMA,
    "extract_files": {"file_id": _LONG, **_FILE_SCHEMA},
}


def series(suburb, dwelling, at=APRIL, every=None, **overrides) -> dict:
    """Build a bond sheet row, setting each quarter to `every` unless it is given in `overrides`."""
    return {
        "suburb": suburb,
        "dwelling": dwelling,
        **dict.fromkeys(QUARTERS, every),
        **overrides,
        "snapshot_ts": at,
    }


def suburb_row(name, longitude=None, latitude=None, at=APRIL) -> dict:
    return {
        "suburb_name": name,
        "longitude": longitude,
        "latitude": latitude,
        "snapshot_ts": at,
    }


def occupation_row(region, area, code, *counts, at=APRIL, **overrides) -> dict:
    group_code = code and code[:2]
    dimension_values = (
        region,
        region,
        area,
        group_code,
        group_code and f"group {group_code}",
        code,
        code and f"job {code}",
    )
    return {
        **dict(zip(OCCUPATION_FIELDS, (*dimension_values, *counts))),
        **overrides,
        "snapshot_ts": at,
    }


def write_rows(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet, leaving any not given in `tables` empty."""
    for name in SCHEMAS:
        write_rows(directory / f"{name}.parquet", name, tables.get(name, []))
    return str(directory)


def raw_tables(spark, directory: Path, **tables: list[dict]) -> RawTables:
    return RawTables.in_folder(spark, write_tables(directory, **tables))


def write_landing_file(
    directory: Path,
    delivery_id: int,
    file_name: str,
    content: bytes | str,
    day: int = 1,
) -> None:
    directory.mkdir(parents=True, exist_ok=True)
    path = directory / delivery_name(delivery_id, datetime(2026, 5, day), file_name)
    path.write_bytes(content.encode() if isinstance(content, str) else content)


def parquet_bytes(**columns) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue().to_pybytes()


def page_json(*records: dict, total: int | None = None) -> str:
    return json.dumps(
        {"total_count": len(records) if total is None else total, "results": records}
    )


def xlsx_bytes(sheets: dict[str, str], shared_strings: str = "") -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Worksheet files are numbered in reverse tab order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_rels_xml(relationships: list[tuple[str, str]]) -> str:
        elements = "".join(
            f'<Relationship Id="r{n}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for n, (rel_type, target) in enumerate(relationships)
        )
        package_ns = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{package_ns}">{elements}</Relationships>'

    targets = [f"worksheets/sheet{len(sheets) - n}.xml" for n in range(len(sheets))]
    workbook_rels = [("worksheet", target) for target in targets] + [
        ("sharedStrings", "/xl/sharedStrings.xml")
    ]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{n}"/>' for n, name in enumerate(sheets)
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels", build_rels_xml([("officeDocument", "xl/workbook.xml")])
        )
        archive.writestr("xl/_rels/workbook.xml.rels", build_rels_xml(workbook_rels))
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {main_xmlns}>{shared_strings}</sst>"
        )
        for target, rows_xml in zip(targets, sheets.values()):
            archive.writestr(
                f"xl/{target}",
                f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>",
            )
    return buffer.getvalue()


def bond_workbook(
    *rows: tuple[str, str, str, str],
    sheets=tuple(BOND_SHEETS),
    quarters=("Mar 2021", "Jun 2021"),
) -> bytes:
    """Build a workbook with the same rows on every sheet. Each row has a suburb, dwelling and two quarterly values."""

    def build_row_xml(row_no: int, values: tuple) -> str:
        cells = (
            f'<c r="{column}{row_no}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            for column, value in zip("CDST", values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    header = build_row_xml(6, ("Suburb", "Dwelling", *quarters))
    return xlsx_bytes(
        dict.fromkeys(
            sheets,
            header
            + "".join(
                build_row_xml(row_no, values) for row_no, values in enumerate(rows, 9)
            ),
        )
    )
