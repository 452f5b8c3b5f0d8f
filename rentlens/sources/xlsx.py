"""Decode XLSX workbooks into cells, in parallel by file. All downstream processing uses native Spark operations."""

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.sources.storage import replace_table, work_folder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DECODED_SCHEMA = "file_name string, sheet_name string, row_no int, col_no int, cell_text string, problem string"
_ESCAPED_CHARACTERS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")


@dataclass(frozen=True)
class Workbooks:
    """Decoded workbooks.

    cells: file_name, sheet_name, row_no, col_no and cell_text for every readable file.
    files: file_name and problem, which is null for a readable file that has every requested sheet.
    """

    cells: DataFrame
    files: DataFrame


def decode_workbooks(
    files_df: DataFrame, sheet_names: Collection[str], folder: str | None = None
) -> Workbooks:
    """Decode the named sheets of each (file_name, file_bytes) row. A corrupt file produces no cells.

    Decoding is expensive, so the result is materialized in `folder` or a new work folder.
    """
    requested_sheets = tuple(sheet_names)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["file_bytes"]):
                yield from _decode_file(name.as_py(), content.as_py(), requested_sheets)

    rows_df = files_df.select("file_name", "file_bytes").mapInArrow(
        decode_batches, _DECODED_SCHEMA
    )
    decoded_df = replace_table(
        rows_df, folder or work_folder(files_df.sparkSession, "cells")
    )
    return Workbooks(
        cells=decoded_df.filter(F.col("sheet_name").isNotNull()).drop("problem"),
        files=decoded_df.filter(F.col("sheet_name").isNull()).select(
            "file_name", "problem"
        ),
    )


def _decode_file(
    file_name: str, content: bytes, sheet_names: tuple[str, ...]
) -> list[pa.RecordBatch]:
    """Return one batch of cells per sheet, followed by a file status row with a null sheet_name."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts, shared_strings = _open_workbook(archive)
            batches = [
                _build_record_batch(
                    file_name, s, *_read_sheet(archive, parts[s], shared_strings)
                )
                for s in sheet_names
                if s in parts
            ]
        missing_sheets = [sheet for sheet in sheet_names if sheet not in parts]
        problem = (
            f"missing sheets: {', '.join(missing_sheets)}" if missing_sheets else None
        )
    except MemoryError:
        raise
    except Exception as error:
        # Only in-memory bytes are read here, so any other failure means the file itself is invalid.
        batches, problem = [], f"unreadable: {error}"
    return [
        *batches,
        _build_record_batch(file_name, None, [None], [None], [None], problem),
    ]


def _build_record_batch(
    file_name, sheet_name, row_numbers, col_numbers, cell_texts, problem=None
) -> pa.RecordBatch:
    def repeat_value(value):
        return pa.repeat(pa.scalar(value, pa.string()), len(row_numbers))

    return pa.record_batch(
        {
            "file_name": repeat_value(file_name),
            "sheet_name": repeat_value(sheet_name),
            "row_no": pa.array(row_numbers, pa.int32()),
            "col_no": pa.array(col_numbers, pa.int32()),
            "cell_text": pa.array(cell_texts, pa.string()),
            "problem": repeat_value(problem),
        }
    )


def _open_workbook(archive: zipfile.ZipFile) -> tuple[dict[str, str], list[str]]:
    """Return a mapping from sheet name to archive member, and the shared strings table."""
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    parts = {}
    for sheet in ElementTree.fromstring(archive.read(workbook_part)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {key.rpartition("}")[2]: value for key, value in sheet.items()}
        parts[attributes["name"]] = relationships[attributes["id"]][1]
    strings_part = dict(relationships.values()).get("sharedStrings")
    has_shared_strings = strings_part in archive.namelist()
    return parts, (
        [_rich_text(item) for item in _iter_elements(archive, strings_part, "si")]
        if has_shared_strings
        else []
    )


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Return a part's relationships as a mapping from id to (type, archive member)."""
    folder, name = posixpath.split(part)
    relationships = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = (
            rel.attrib["Type"].rpartition("/")[2],
            member,
        )
    return relationships


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield a part's `tag` elements incrementally to avoid loading a large sheet's full XML tree into memory."""
    tag_suffix = "}" + tag
    with archive.open(part) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag.endswith(tag_suffix):
                yield element
                element.clear()


def _read_sheet(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> tuple[list, list, list]:
    row_numbers, col_numbers, cell_texts = [], [], []
    row_no = 0
    for row in _iter_elements(archive, part, "row"):
        namespace = row.tag.removesuffix("row")
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        for cell in row.findall(namespace + "c"):
            col_no = _column_number(cell.get("r", "")) or col_no + 1
            text = _cell_text(cell, namespace, shared_strings)
            if text is not None:
                row_numbers.append(row_no)
                col_numbers.append(col_no)
                cell_texts.append(text)
    return row_numbers, col_numbers, cell_texts


def _column_number(cell_ref: str) -> int:
    col_no = 0
    for letter in cell_ref.rstrip("0123456789"):
        col_no = 26 * col_no + ord(letter) - ord("A") + 1
    return col_no


def _cell_text(
    cell: ElementTree.Element, namespace: str, shared_strings: list[str]
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        inline_string = cell.find(namespace + "is")
        return None if inline_string is None else _rich_text(inline_string)
    raw_value = cell.findtext(namespace + "v")
    if cell_type == "str":
        return raw_value and _unescape(raw_value)
    if not raw_value:
        return None
    return shared_strings[int(raw_value)] if cell_type == "s" else raw_value


def _rich_text(element: ElementTree.Element) -> str:
    """Concatenate a string's plain text and rich text runs, excluding phonetic guides."""
    nodes = (
        node
        for child in element
        if not child.tag.endswith("}rPh")
        for node in child.iter()
    )
    return _unescape(
        "".join(node.text or "" for node in nodes if node.tag.endswith("}t"))
    )


def _unescape(text: str) -> str:
    """Decode `_x000D_` escapes, which are UTF-16 code units."""
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTERS.sub(
        lambda match: bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", "replace"
        ),
        text,
    )
