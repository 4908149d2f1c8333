"""Cell-level reading of ``.xlsx`` workbooks (zipped SpreadsheetML), standard library only.

This is the per-file helper that Spark runs inside ``mapInArrow`` tasks
(:mod:`sheetflow.sources.workbooks`).  It only turns one workbook's bytes into
physical rows of ``(text, kind)`` cells; header handling, typing, cleaning and
all cross-file work happen in Spark.

Cell text follows the usual spreadsheet-reader conventions: whole numbers print
without ``.0``, other numbers in shortest round-trip form, date-formatted serials
as ``yyyy-mm-dd HH:MM:SS``, shared and inline strings resolved, booleans as
``True``/``False``, error cells null, and the missing-value texts in
:data:`NULL_TEXTS` null.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from xml.parsers import expat

from sheetflow.functions.names import reader_header

# Texts that a spreadsheet reader turns into missing values (pandas' default NA list).
NULL_TEXTS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])

# Cell kinds, as stored in the ``kinds`` array of sheet rows.
NULL, TEXT, INTEGER, FLOAT, BOOLEAN, DATETIME = 0, 1, 2, 3, 4, 5

ZIP_MAGIC = b"PK\x03\x04"
OLE_MAGIC = b"\xd0\xcf\x11\xe0"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])

_REL_OFFICE_DOC = "officeDocument"
_STRIP_FORMAT = re.compile(r'"[^"]*"|\[(?!h+\]|m+\]|s+\])[^\]]*\]|\\.|_.|\*.')
_DATE_TOKEN = re.compile(r"[dmyhs]", re.IGNORECASE)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
_DIGITS = "0123456789"
_CHUNK_BYTES = 1 << 16

# Rows and cells of a worksheet as most programs write them: a cell has at most a value without escapes.
_PLAIN = re.compile(r'<(?:c(?: r="([A-Z]++)[0-9]++")?+(?: s="([0-9]++)")?+(?: t="(\w++)")?+(?:/>|>(?:<v>([^<&\r]*+)</v>)?+</c>)'
                    r'|(row(?: [\w:]++="[^"&<]*+")*+)/?>)')
_ROW_NUMBER = re.compile(r' r="([^"]*)"')
_PLAIN_HEAD = re.compile(rb'(?:<\?xml version="1.0"(?: encoding="(?:UTF|utf)-8")?(?: standalone="\w+")?\?>)?\s*<worksheet[ >][^!?]*$')

#: Texts and kinds of a row's cells.
Row = tuple[list[str | None], list[int]]
#: Column letters, style, type and value (or inline text) of a cell, empty where it has none, and an unused text.
Cell = tuple[str, str, str, str, str]


class WorkbookError(Exception):
    """The bytes are not a readable workbook."""


class SheetError(Exception):
    """One sheet of a readable workbook cannot be decoded."""


def _local(tag: str) -> str:
    return tag.rpartition("}")[2]


def _parse(data: bytes) -> ET.Element:
    return ET.fromstring(data)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def is_date_format(code: str) -> bool:
    """True when a custom number-format code displays a date or time."""
    if code.lower() == "general":
        return False
    return _DATE_TOKEN.search(_STRIP_FORMAT.sub("", code)) is not None


def serial_to_datetime(serial: float, date1904: bool) -> _dt.datetime:
    """Spreadsheet date serial to a naive datetime (1900 or 1904 epoch)."""
    if date1904:
        base = _dt.datetime(1904, 1, 1)
    elif serial < 60:
        base = _dt.datetime(1899, 12, 31)
    else:
        base = _dt.datetime(1899, 12, 30)
    whole = int(serial // 1)
    micros = round((serial - whole) * 86_400_000_000)
    return base + _dt.timedelta(days=whole, microseconds=micros)


def _number_text(raw: str) -> tuple[str, int]:
    value = float(raw)
    if value.is_integer() and abs(value) < 1e300:
        return str(int(value)), INTEGER
    return repr(value), FLOAT


def _text_of(elem: ET.Element) -> str:
    """Concatenated ``<t>`` text of a string item, skipping phonetic runs."""
    parts: list[str] = []
    for child in elem:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for t in child:
                if _local(t.tag) == "t":
                    parts.append(t.text or "")
    return "".join(parts)


class Workbook:
    """An opened workbook: its sheets in order, shared strings and date styles."""

    def __init__(self, data: bytes):
        head = data[:4]
        if head == OLE_MAGIC:
            raise WorkbookError("legacy binary workbook (.xls); only .xlsx packages are decoded")
        if head != ZIP_MAGIC:
            raise WorkbookError(f"not a zip package (leading bytes {head.hex() or 'none'})")
        try:
            self._zip = zipfile.ZipFile(io.BytesIO(data))
            self._names = set(self._zip.namelist())
            self._open_parts()
        except WorkbookError:
            raise
        except Exception as exc:  # damaged, encrypted or unknown packages fail in many ways
            raise WorkbookError(f"unreadable workbook package: {exc}") from exc
        self._shared: list[str] | None = None
        self._date_styles: set[int] | None = None
        self._dates: dict[str, str] = {}

    # -- package structure -------------------------------------------------
    def _read(self, name: str) -> bytes:
        return self._zip.read(name)

    def _plain_cells(self, part: str) -> Iterator[tuple[str | None, list[Cell]]]:
        """:meth:`_row_cells` of a part that holds plain cells only, several times as fast.

        The parser only checks the part; an expression takes the cells.  Raises an error at anything
        else, such as inline strings, formulas, comments or damage.
        """
        check = expat.ParserCreate(namespace_separator="}")
        held, inside, ended = b"", False, False
        with self._zip.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                check.Parse(chunk, False)
                if ended:
                    continue
                held += chunk
                if not inside:
                    head, inside, rest = held.partition(b"<sheetData>")
                    if not inside:
                        continue
                    if not _PLAIN_HEAD.match(head):
                        raise ValueError("not a plain worksheet")
                    held = rest
                cut = held.rfind(b"</row>") + len(b"</row>")
                if cut >= len(b"</row>"):
                    yield from _plain_rows(held[:cut].decode())
                    held = held[cut:]
                ended = b"</sheetData>" in held
            check.Parse(b"", True)
        if not ended:
            raise ValueError("not a plain worksheet")

    def _row_cells(self, part: str) -> Iterator[tuple[str | None, list[Cell]]]:
        """Each row's number and cells of a worksheet part, parsed as it inflates."""
        done: list[tuple[str | None, list[list]]] = []
        cells: list[list] | None = None  # of the row being read
        inline: list[str] | None = None  # open elements below the inline string being read
        text: list[str] = []
        cell_tag = value_tag = inline_tag = ""

        def start(tag: str, attributes: dict[str, str]) -> None:
            nonlocal cells, inline, cell_tag, value_tag, inline_tag
            if cells is None:
                if _local(tag) == "row":
                    space = tag[:-len("row")]
                    cell_tag, value_tag, inline_tag = space + "c", space + "v", space + "is"
                    cells = []
                    done.append((attributes.get("r"), cells))
            elif inline is not None:
                inline.append(_local(tag))
                text.clear()
            elif tag == cell_tag:
                place = _CELL_REF.match(attributes.get("r", ""))
                cells.append([place.group(1) if place else "", attributes.get("s", ""), attributes.get("t", ""), "", ""])
            elif tag == value_tag:
                text.clear()
            elif tag == inline_tag and cells:
                inline = []
                if cells[-1][2] == "inlineStr":
                    cells[-1][3] = ""

        def end(tag: str) -> None:
            nonlocal cells, inline
            if inline is not None:
                if not inline:
                    inline = None
                    return
                if inline in (["t"], ["r", "t"]) and cells[-1][2] == "inlineStr":  # others are phonetic runs
                    cells[-1][3] += "".join(text)
                inline.pop()
            elif tag == value_tag and cells and cells[-1][2] != "inlineStr":
                cells[-1][3] = "".join(text)
            elif tag != cell_tag and cells is not None and _local(tag) == "row":
                cells = None

        parser = expat.ParserCreate(namespace_separator="}")
        parser.buffer_text = True
        parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text.append
        with self._zip.open(part) as stream:
            more, damage = True, None
            while more and not damage:
                chunk = stream.read(_CHUNK_BYTES)
                more = bool(chunk)
                try:
                    parser.Parse(chunk, not more)
                except expat.ExpatError as exc:
                    damage = exc
                whole = len(done) if cells is None else len(done) - 1
                yield from done[:whole]
                del done[:whole]
            if damage:
                raise damage

    def _rels(self, part: str) -> dict[str, tuple[str, str]]:
        folder, base = posixpath.split(part)
        rels_name = posixpath.join(folder, "_rels", base + ".rels")
        if rels_name not in self._names:
            return {}
        out = {}
        for rel in _parse(self._read(rels_name)):
            target = rel.get("Target", "")
            if rel.get("TargetMode") == "External":
                continue
            if target.startswith("/"):
                path = target.lstrip("/")
            else:
                path = posixpath.normpath(posixpath.join(folder, target))
            out[rel.get("Id", "")] = (rel.get("Type", "").rpartition("/")[2], path)
        return out

    def _open_parts(self) -> None:
        workbook_part = "xl/workbook.xml"
        for kind, path in self._rels("").values():
            if kind == _REL_OFFICE_DOC:
                workbook_part = path
        if workbook_part not in self._names:
            raise WorkbookError("package has no workbook part")
        root = _parse(self._read(workbook_part))
        rels = self._rels(workbook_part)
        self.date1904 = False
        self.sheets: list[tuple[str, str | None]] = []
        for child in root:
            name = _local(child.tag)
            if name == "workbookPr":
                self.date1904 = child.get("date1904", "").lower() in ("1", "true")
            elif name == "sheets":
                for sheet in child:
                    rid = next((v for k, v in sheet.attrib.items() if _local(k) == "id"), "")
                    target = rels.get(rid)
                    self.sheets.append((sheet.get("name", ""), target[1] if target else None))
        if not self.sheets:
            raise WorkbookError("workbook part lists no sheets")
        self._styles_part = next((p for k, p in rels.values() if k == "styles"), None)
        self._strings_part = next((p for k, p in rels.values() if k == "sharedStrings"), None)

    # -- lazily read shared parts -------------------------------------------
    def shared_strings(self) -> list[str]:
        if self._shared is None:
            self._shared = []
            if self._strings_part and self._strings_part in self._names:
                self._shared = [_text_of(si) for si in _parse(self._read(self._strings_part))]
        return self._shared

    def date_styles(self) -> set[int]:
        if self._date_styles is None:
            styles: set[int] = set()
            if self._styles_part and self._styles_part in self._names:
                root = _parse(self._read(self._styles_part))
                custom: dict[int, str] = {}
                xfs: list[int] = []
                for child in root:
                    name = _local(child.tag)
                    if name == "numFmts":
                        for fmt in child:
                            custom[int(fmt.get("numFmtId", "0"))] = fmt.get("formatCode", "")
                    elif name == "cellXfs":
                        xfs = [int(xf.get("numFmtId", "0")) for xf in child]
                for i, fmt_id in enumerate(xfs):
                    if fmt_id in DATE_FORMAT_IDS or (fmt_id in custom and is_date_format(custom[fmt_id])):
                        styles.add(i)
            self._date_styles = styles
        return self._date_styles

    # -- cells ----------------------------------------------------------------
    def _date_text(self, serial: str) -> str:
        """A date serial as text; a sheet repeats few dates in many rows."""
        if serial not in self._dates:
            self._dates[serial] = str(serial_to_datetime(float(serial), self.date1904))
        return self._dates[serial]

    def physical_rows(self, index: int) -> list[Row]:
        """All physical rows of sheet ``index`` from row 1, trailing blank rows dropped.

        Each row is its cells' texts and their kinds; trailing empty cells are trimmed,
        missing rows are empty, and missing-value texts are already null.
        """
        name, part = self.sheets[index]
        if part is None or part not in self._names:
            raise SheetError(f"sheet {name!r} has no worksheet part")
        try:
            return self._rows(self._plain_cells(part))
        except Exception:  # whatever is not plain, damage included, is left to the parser
            pass
        try:
            return self._rows(self._row_cells(part))
        except Exception as exc:  # one damaged sheet must not keep the others from loading
            raise SheetError(f"sheet {name!r} cannot be decoded: {exc}") from exc

    def _rows(self, found: Iterator[tuple[str | None, list[Cell]]]) -> list[Row]:
        date_styles = {str(s) for s in self.date_styles()}
        shared: list[str] | None = None
        columns: dict[str, int] = {}
        rows: list[Row] = []
        next_row = 1
        for r, cells in found:
            row_number = int(r) if r else next_row
            next_row = row_number + 1
            texts: list[str | None] = []
            kinds: list[int] = []
            next_col = 0
            for letters, style, t, v, _ in cells:
                col = next_col
                if letters:
                    if letters not in columns:
                        columns[letters] = _column_index(letters)
                    col = columns[letters]
                next_col = col + 1
                if t == "inlineStr" or t == "str":
                    text, kind = v, TEXT
                elif not v:
                    continue
                elif t == "s":
                    if shared is None:
                        shared = self.shared_strings()
                    text, kind = shared[int(v)], TEXT
                elif not t or t == "n":
                    if style in date_styles:
                        text, kind = self._date_text(v), DATETIME
                    elif v.isdigit() and len(v) < 16:
                        text, kind = v.lstrip("0") or "0", INTEGER
                    else:
                        text, kind = _number_text(v)
                elif t == "b":
                    text, kind = "True" if v.strip() in ("1", "true") else "False", BOOLEAN
                elif t == "d":
                    text, kind = str(_dt.datetime.fromisoformat(v.strip().rstrip("Z"))), DATETIME
                else:
                    continue
                if kind == TEXT and text in NULL_TEXTS:
                    continue
                if col == len(texts):
                    texts.append(text)
                    kinds.append(kind)
                    continue
                if col > len(texts):
                    kinds.extend([NULL] * (col + 1 - len(texts)))
                    texts.extend([None] * (col + 1 - len(texts)))
                texts[col], kinds[col] = text, kind
            while len(rows) < row_number - 1:
                rows.append(([], []))
            rows.append((texts, kinds))
        while rows and not rows[-1][0]:
            rows.pop()
        return rows


def _plain_rows(text: str) -> list[tuple[str | None, list[Cell]]]:
    """Rows and cells of whole ``<row>`` elements that hold plain cells only."""
    found = _PLAIN.findall(text)
    starts = [i for i, item in enumerate(found) if item[4]]
    if len(starts) != text.count("<row") or len(found) - len(starts) != text.count("<c") or "<!" in text or "<?" in text or ":row" in text:
        raise ValueError("not a plain worksheet")
    numbers = [_ROW_NUMBER.search(found[i][4]) for i in starts]
    return [(number and number.group(1), found[i + 1:end]) for number, i, end in zip(numbers, starts, [*starts[1:], len(found)])]


def sheet_table(rows: list[Row], skip_rows: int) -> tuple[list[str], Iterator[tuple[int, list[str | None], list[int]]]] | None:
    """Header and data rows of a sheet after skipping ``skip_rows`` physical rows.

    Returns ``None`` when the sheet has no header row.  Data rows are
    ``(row_number, texts, kinds)``, padded to the sheet's widest row, blank rows
    included; ``row_number`` is the 1-based physical row.
    """
    if len(rows) <= skip_rows:
        return None
    width = max(len(texts) for texts, _ in rows)
    names = rows[skip_rows][0]
    header = reader_header(names + [None] * (width - len(names)))

    def data() -> Iterator[tuple[int, list[str | None], list[int]]]:
        for i in range(skip_rows + 1, len(rows)):
            texts, kinds = rows[i]
            missing = width - len(texts)
            yield i + 1, texts + [None] * missing, kinds + [NULL] * missing

    return header, data()
