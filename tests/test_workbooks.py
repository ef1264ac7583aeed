"""Reading a folder of workbooks that the test writes."""

from __future__ import annotations

import zipfile
from xml.sax.saxutils import escape

import pytest

from spamsift.sources import workbooks

HEADERS = [korean for korean, _, _ in workbooks.REVIEW_COLUMNS]
SPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write(path, sheets: dict[str, list[list[str | None]]]) -> None:
    """A workbook of text cells."""
    with zipfile.ZipFile(path, "w") as book:
        names = "".join(f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets))
        book.writestr("xl/workbook.xml", f'<workbook {SPACE} xmlns:r="{LINKS}"><sheets>{names}</sheets></workbook>')
        targets = "".join(f'<Relationship Id="r{i}" Target="{i}.xml"/>' for i in range(len(sheets)))
        book.writestr("xl/_rels/workbook.xml.rels",
                      f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{targets}</Relationships>')
        for i, rows in enumerate(sheets.values()):
            lines = "".join(f'<row r="{n}">' + "".join(f'<c r="{chr(65 + c)}{n}" t="inlineStr"><is><t>{escape(v)}</t></is></c>'
                                                       for c, v in enumerate(row) if v is not None) + "</row>" for n, row in enumerate(rows, 1))
            book.writestr(f"xl/{i}.xml", f"<worksheet {SPACE}><sheetData>{lines}</sheetData></worksheet>")


def review(number: int, text: str | None) -> list[str | None]:
    return [str(number), "2025-01-02 03:04:05.678", None, "s", "c", "v", "SMS", text, None, "정상", None, "m", "비스팸", ""]


def test_one_read_takes_named_sheets_and_sets_corrupt_files_aside(spark, tmp_path):
    write(tmp_path / "a.xlsx", {"first": [HEADERS, review(1, "one_x000D_"), review(1, "one_x000D_")]})
    write(tmp_path / "b.xlsx", {"cover": [["nothing here"]], "data": [HEADERS, review(2, None)]})
    (tmp_path / "c.xlsx").write_bytes(b"PK no workbook")
    (tmp_path / "d.csv").write_text("ignored")
    (tmp_path / "deeper").mkdir()
    write(tmp_path / "deeper" / "e.xlsx", {"first": [HEADERS, review(3, "too deep")]})
    rows, errors = workbooks.read_review_workbooks(spark, str(tmp_path), sheets={"b.xlsx": "data"})
    assert sorted((row.id, row.message) for row in rows.collect() if row.message) == [(1, "one\r"), (1, "one\r")]
    assert rows.count() == 3 and rows.where("id = 2 and message is null and note is null").count() == 1
    assert rows.first().reported_at.microsecond == 678_000
    assert [row.path.rsplit("/", 1)[1] for row in errors.collect()] == ["c.xlsx"]
    assert rows.rdd.getNumPartitions() == 3  # a task for each workbook


def test_every_file_needs_the_required_columns(spark, tmp_path):
    write(tmp_path / "a.xlsx", {"first": [HEADERS, review(1, "fine")]})
    write(tmp_path / "b.xlsx", {"first": [[h for h in HEADERS if h != "AI 분류"], ["2"]]})
    with pytest.raises(ValueError, match="b.xlsx.*AI 분류"):
        workbooks.read_review_workbooks(spark, str(tmp_path))


def test_nothing_to_read_is_an_error(spark, tmp_path):
    with pytest.raises(Exception, match="no file matching"):
        workbooks.read_workbook_cells(spark, str(tmp_path))
    (tmp_path / "a.xlsx").write_bytes(b"")
    with pytest.raises(ValueError, match="could be read"):
        workbooks.read_workbook_cells(spark, str(tmp_path))
