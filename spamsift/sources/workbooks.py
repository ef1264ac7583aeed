"""Parallel ingest of spreadsheet workbooks (.xlsx).

``WorkbookSource`` is a Spark data source with one partition per workbook, each
with the name of the sheet to read.  Rows come out in a generic (path, row,
header -> text) form that the typed readers then cast with JVM expressions.  A
file that fails to decode yields one error row (path and reason) instead of
failing the job.

The decoder understands the parts of the format that message exports use:
shared and inline strings, numbers, booleans, date-formatted numbers and
Excel's ``_xHHHH_`` character escapes.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import os
import re
import xml.etree.ElementTree as ET
import zipfile
from collections.abc import Iterator
from fnmatch import fnmatch

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from spamsift.sources.shared_files import shared_folder

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
_M = "{%s}" % NS["m"]
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
EXCEL_EPOCH = dt.datetime(1899, 12, 30)
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")

#: How the error of a workbook without a required column begins.
MISSING = "missing required column(s): "
GENERIC_SCHEMA = "path string, sheet string, row_no int, cells map<string,string>, error string"


def unescape(s: str) -> str:
    """Decode Excel's ``_xHHHH_`` escapes (``_x000D_`` is a carriage return)."""
    return _ESCAPE.sub(lambda m: chr(int(m.group(1), 16)), s) if "_x" in s else s


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(el) -> str:
    """Concatenated text of a string item (plain or rich-text runs)."""
    return "".join(t.text or "" for t in el.iter(_M + "t"))


def _is_date_format(code: str) -> bool:
    c = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return any(ch in c for ch in "dmyhs")


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date or time."""
    try:
        root = ET.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(n.get("numFmtId")): n.get("formatCode", "") for n in root.iter(_M + "numFmt")}
    xfs = root.find("m:cellXfs", NS)
    out = set()
    if xfs is not None:
        for i, xf in enumerate(xfs.findall("m:xf", NS)):
            fid = int(xf.get("numFmtId", "0"))
            if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                out.add(i)
    return out


def _sheet_path(z: zipfile.ZipFile, sheet: str | None) -> tuple[str, str]:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheets = wb.find("m:sheets", NS).findall("m:sheet", NS)
    if not sheets:
        raise ValueError("workbook has no sheets")
    chosen = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
    if chosen is None:
        raise ValueError(f"no sheet named {sheet!r}")
    rid = chosen.get("{%s}id" % NS["r"])
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("pr:Relationship", NS) if r.get("Id") == rid)
    target = target.lstrip("/")
    return chosen.get("name"), target if target.startswith("xl/") else "xl/" + target


def _excel_time(v: float) -> str:
    t = EXCEL_EPOCH + dt.timedelta(milliseconds=round(v * 86400000))
    return t.strftime("%Y-%m-%d %H:%M:%S.") + f"{t.microsecond // 1000:03d}"


def decode_workbook(data: bytes, sheet: str | None = None, required: tuple[str, ...] = ()) -> tuple[str, list[tuple[int, dict]]]:
    """(sheet name, [(row number, {header: text})]) of one workbook.

    Row 1 is the header; it must hold the ``required`` names.  Empty cells and cells holding "" are left out
    (they read as NULL); dates become ``yyyy-MM-dd HH:mm:ss.SSS`` text.
    """
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sroot = ET.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sroot.findall("m:si", NS)]
        dates = _date_styles(z)
        name, path = _sheet_path(z, sheet)
        header: dict[int, str] = {}
        rows: list[tuple[int, dict]] = []
        with z.open(path) as fh:
            for _, el in ET.iterparse(fh):
                if el.tag != _M + "row":
                    continue
                rno = int(el.get("r"))
                vals: dict[int, str] = {}
                for c in el.findall("m:c", NS):
                    ref = _CELL_REF.match(c.get("r", ""))
                    col = _col_index(ref.group(1)) if ref else len(vals)
                    t = c.get("t", "n")
                    v = c.find("m:v", NS)
                    if t == "inlineStr":
                        is_ = c.find("m:is", NS)
                        val = _text_of(is_) if is_ is not None else None
                    elif v is None or v.text is None:
                        val = None
                    elif t == "s":
                        val = shared[int(v.text)]
                    elif t in ("str", "e"):
                        val = v.text
                    elif t == "b":
                        val = "true" if v.text == "1" else "false"
                    else:
                        num = float(v.text)
                        if int(c.get("s", "0")) in dates:
                            val = _excel_time(num)
                        elif num.is_integer() and "e" not in v.text.lower() and "." not in v.text:
                            val = str(int(num))
                        else:
                            val = v.text
                    if val is not None and val != "":
                        vals[col] = unescape(val) if t in ("s", "inlineStr", "str") else val
                el.clear()
                if not header:
                    header = {i: h for i, h in vals.items()}
                    if missing := [h for h in required if h not in header.values()]:
                        raise ValueError(MISSING + ", ".join(missing))
                    continue
                rows.append((rno, {header[i]: x for i, x in vals.items() if i in header}))
        if not header:
            raise ValueError("sheet has no header row")
        return name, rows


class Workbook(InputPartition):
    """One workbook to read, and the sheet (None: the first)."""

    def __init__(self, path: str, sheet: str | None):
        super().__init__((path, sheet))
        self.path, self.sheet = path, sheet


class WorkbookReader(DataSourceReader):
    """Plans one task per workbook of the folders."""

    def __init__(self, options: dict):
        self.folders = [folder.rstrip("/") for folder in json.loads(options.get("folders", "[]")) or [options["path"]]]
        self.pattern = options.get("pattern", "*.xlsx")
        self.sheets, self.required = json.loads(options.get("sheets", "{}")), tuple(json.loads(options.get("required", "[]")))

    def partitions(self) -> list[Workbook]:
        found = []
        for folder in self.folders:
            files, root = shared_folder(folder)
            names = sorted(info.base_name for info in files.get_file_info(fs.FileSelector(root))
                           if info.type == fs.FileType.File and fnmatch(info.base_name, self.pattern))
            found += [Workbook(f"{folder}/{name}", self.sheets.get(name)) for name in names]
        if not found:
            raise FileNotFoundError(f"no file matching {self.pattern!r} in {', '.join(self.folders)}")
        return found

    def read(self, partition: Workbook) -> Iterator[tuple]:
        try:
            files, name = shared_folder(partition.path)
            with files.open_input_stream(name) as file:
                sheet, rows = decode_workbook(file.read(), partition.sheet, self.required)
        except Exception as error:
            yield partition.path, None, None, None, f"{type(error).__name__}: {error}"[:1000]
            return
        for row_no, cells in rows:
            yield partition.path, sheet, row_no, cells, None


class WorkbookSource(DataSource):
    """``spark.read.format("workbook")`` after ``spark.dataSource.register(WorkbookSource)``.

    Options: ``folders`` (JSON list) to read several at once instead of the
    loaded path, ``pattern`` for file names in the one folder level that is read,
    ``sheets`` (JSON: file name to sheet name) and ``required`` (JSON list of headers).
    """

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return GENERIC_SCHEMA

    def reader(self, schema: StructType) -> WorkbookReader:
        return WorkbookReader(self.options)


def read_workbook_cells(spark: SparkSession, folder: str | list[str], pattern: str = "*.xlsx", sheets: dict[str, str] | None = None,
                        required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """(cells, errors) of every workbook matching ``pattern`` in ``folder``, or in several, from one parallel read.

    ``sheets`` names the sheet to read by file name (default: the first).
    Raises when no file matches, none loads, or a readable file lacks one of the
    ``required`` headers.
    """
    spark.dataSource.register(WorkbookSource)
    folders = [folder] if isinstance(folder, str) else list(folder)
    decoded = (spark.read.format("workbook").option("pattern", pattern).option("sheets", json.dumps(sheets or {}))
               .option("required", json.dumps(required)).option("folders", json.dumps(folders)).load()).cache()
    errors = decoded.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    cells = decoded.filter(F.col("error").isNull()).drop("error")
    lacking = errors.where(F.col("reason").contains(MISSING)).orderBy("path").limit(10).collect()
    if lacking:
        raise ValueError("; ".join(f"{row.path}: {row.reason}" for row in lacking))
    if cells.isEmpty() and not errors.isEmpty():
        raise ValueError(f"none of the files matching {pattern!r} in {', '.join(folders)} could be read")
    return cells, errors


def _rel(path_col, base: str):
    """Path relative to ``base`` (the listing gives full URIs)."""
    b = os.path.abspath(base).rstrip("/") + "/" if "://" not in base else base.rstrip("/") + "/"
    pos = F.instr(path_col, b)
    return F.when(pos > 0, F.substring(path_col, pos + F.lit(len(b)), F.lit(1 << 20))).otherwise(path_col)


MESSAGE_COLUMNS = {"timestamp": "string", "message": "string", "is_spam": "int"}


def read_message_dir(spark: SparkSession, folder: str | list[str], pattern: str = "*.xlsx", relative_to: str | None = None,
                     columns: dict = MESSAGE_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Labelled message workbooks of one folder, or of several, as one table with provenance.

    ``source_file`` is the path relative to ``relative_to`` (default: the
    first folder's parent), ``row_no`` the sheet row.  Columns a file lacks are NULL.
    Returns (rows, errors).
    """
    cells, errors = read_workbook_cells(spark, folder, pattern)
    base = relative_to or os.path.dirname(os.path.abspath(folder if isinstance(folder, str) else folder[0]).rstrip("/"))
    out = cells.select(_rel(F.col("path"), base).alias("source_file"), F.col("row_no").cast("int"),
                       *[F.col("cells")[c].cast(t).alias(c) for c, t in columns.items()])
    return out, errors.select(_rel(F.col("path"), base).alias("path"), "reason")


# Column names of the review export and their table names and types.
REVIEW_COLUMNS = [
    ("일련번호", "id", "bigint"), ("접수시간", "reported_at", "timestamp"), ("수신시간", "received_at", "timestamp"),
    ("서비스ID", "service_id", "string"), ("업체명", "company", "string"), ("서비스", "service", "string"),
    ("메시지 타입", "message_type", "string"), ("내용", "message", "string"), ("KISA 분류", "agency_label", "string"),
    ("AI 분류", "model_label", "string"), ("AI 오류", "model_error", "string"), ("AI 모델", "model_name", "string"),
    ("휴먼 분류", "human_label", "string"), ("엑셀 업로드 일시", "note", "string"),
]
REVIEW_REQUIRED = ("내용", "휴먼 분류", "AI 분류")


def read_review_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx",
                          sheets: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Review workbooks as the typed review table.

    ``sheets`` maps a file name to the sheet to read (default: the first).
    Fails when a file lacks a required column (내용, 휴먼 분류, AI 분류).
    """
    cells, errors = read_workbook_cells(spark, folder, pattern, sheets, REVIEW_REQUIRED)
    cols = []
    for ko, en, t in REVIEW_COLUMNS:
        v = F.col("cells")[ko]
        cols.append((F.to_timestamp(v, "yyyy-MM-dd HH:mm:ss.SSS") if t == "timestamp" else v.cast(t)).alias(en))
    return cells.select(*cols), errors
