"""Landing CSV lines against a brute-force parser, and workbook decoding of built packages."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import re
import zipfile

import pytest

from twofold.functions.text import MISSING_TOKENS

TOKENS = set(MISSING_TOKENS)


def brute_force_scan(rows):
    """Expected (good rows, rejects) from plain Python over (path, line_no, line) rows."""
    by_path = {}
    for path, line_no, line in rows:
        by_path.setdefault(path, []).append((line_no, line))
    good, bad = {}, {}
    for path, lines in by_path.items():
        lines.sort()
        text = {n: l[:-1] if l.endswith("\r") else l for n, l in lines}
        header = next(csv.reader([text[1].removeprefix("\ufeff")]))
        names = [h.strip().upper() for h in header]
        for n, line in sorted(text.items()):
            if n == 1 or line.strip() == "":
                continue
            fields = next(csv.reader([line])) if line else [""]
            if len(fields) != len(names):
                bad[(path, n)] = "field_count"
                continue
            cell = dict(zip(names, fields))
            uid = cell.get("USER_ID")
            if uid is None or uid in TOKENS:
                uid_value = None
            elif re.fullmatch(r"[+-]?[0-9]+(\.0+)?", uid.strip()):
                uid_value = int(uid.strip().split(".")[0])
            else:
                bad[(path, n)] = "bad_user_id"
                continue
            good[(path, n)] = (uid_value, *[None if cell.get(c) in TOKENS else cell.get(c)
                                            for c in ("NAME", "GENDER", "DOB", "CITY")])
    return good, bad


def _xlsx(sheets, first_part="xl/worksheets/sheet2.xml", date1904=False, shared=("NAME", "Ann", "male")):
    """Build a small workbook package: the first listed sheet is stored under ``first_part``."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet_tags = "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (n, _) in enumerate(sheets))
    wb = f'<workbook {ns} {rns}><workbookPr date1904="{1 if date1904 else 0}"/><sheets>{sheet_tags}</sheets></workbook>'
    parts = [first_part] + [f"xl/worksheets/other{i}.xml" for i in range(1, len(sheets))]
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" '
        f'Target="{p.removeprefix("xl/")}"/>' for i, p in enumerate(parts))
    rels += ('<Relationship Id="rIdS" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings" '
             'Target="sharedStrings.xml"/><Relationship Id="rIdT" '
             'Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>')
    sst = "".join(f"<si><t>{s}</t></si>" for s in shared)
    styles = (f'<styleSheet {ns}><numFmts><numFmt numFmtId="164" formatCode="yyyy\\-mm\\-dd"/></numFmts>'
              '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/></cellXfs></styleSheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("_rels/.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="r1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" '
                   'Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/sharedStrings.xml", f"<sst {ns}>{sst}</sst>")
        z.writestr("xl/styles.xml", styles)
        for p, (_, body) in zip(parts, sheets):
            z.writestr(p, f"<worksheet {ns}><sheetData>{body}</sheetData></worksheet>")
    return buf.getvalue()


FIRST = ('<row r="1"><c r="A1" t="inlineStr"><is><t> user_id </t></is></c><c r="B1" t="s"><v>0</v></c>'
         '<c r="C1" t="inlineStr"><is><t>Gender </t></is></c><c r="D1" t="inlineStr"><is><t>dob</t></is></c></row>'
         '<row r="2"><c r="A2"><v>15</v></c><c r="B2" t="s"><v>1</v></c><c r="C2" t="s"><v>2</v></c>'
         '<c r="D2" s="1"><v>36526</v></c></row>'
         '<row r="3"><c r="A3"><v>16</v></c><c r="D3" t="inlineStr"><is><t>1990/02/03</t></is></c></row>'
         '<row r="4"><c r="C4" t="inlineStr"><is><t>NA</t></is></c><c r="D4" s="2"><v>0</v></c></row>'
         '<row r="5"></row>')
NOTES = '<row r="1"><c r="A1" t="inlineStr"><is><t>notes</t></is></c></row>'


def test_files_with_clashing_headers_are_listed(spark, tmp_path):
    from twofold.jobs import landing as jobs
    # Made-up export files for the test: the second has one name twice.
    lines = [("good.csv", 1, "user_id, Name"), ("bad.csv", 1, "Name,NAME "), ("bad.csv", 2, "a,b")]
    spark.createDataFrame(lines, "path string, line_no bigint, line string").write.parquet(f"{tmp_path}/csv_lines.parquet")
    assert {(r.path, r.name) for r in jobs.normalize_headers(spark, str(tmp_path)).collect()} == {("good.csv", "USER_ID"), ("good.csv", "NAME")}
    assert [tuple(r) for r in spark.table("twofold.header_conflicts").collect()] == [("bad.csv", ["NAME", "NAME"])]
