"""Raw download files: CSV and XLSX decoding, alignment by name, staging and exports.

All file contents here are made up for the tests.
"""

import io
import os
import zipfile

from spendlens.sources import raw_files
from spendlens.sources.raw_files import number_text

HEADER_A = ["awarding_agency_name", "total_dollars_obligated", "naics_code", "transaction_description"]
HEADER_B = ["transaction_description", "naics_code", "awarding_agency_name", "total_dollars_obligated", "download_note"]


def write(path, data: bytes):
    with open(path, "wb") as f:
        f.write(data)


def csv_files(folder):
    # BOM, CRLF line ends, a quoted newline, doubled quotes and null tokens.
    a = (
        "\ufeff" + ",".join(HEADER_A) + "\r\n"
        'Dept A,100.50,541611,"SAYS ""HELLO"""\r\n'
        'Dept B,N/A,541612,"TWO\nLINES"\r\n'
        "Dept C,7,0401\r\n"
        "Dept D,,#N/A,\r\n"
    ).encode("utf-8")
    b = (
        ",".join(HEADER_B) + "\n"
        "Étude,541613,Dept E,1e3,note one\n"
        "plain,541614,Dept F,  12 ,NULL\n"
    ).encode("utf-8")
    write(os.path.join(folder, "a.csv"), a)
    write(os.path.join(folder, "b.csv"), b)


def xlsx_bytes(rows):
    """A minimal workbook: the data sheet is first in workbook order but stored as
    sheet2; text cells alternate between shared and inline strings; None cells
    are left out."""
    shared = []
    counter = {"text": 0}

    def cell(ref, value):
        if value is None:
            return ""
        if isinstance(value, (int, float)):
            return f'<c r="{ref}"><v>{value}</v></c>'
        counter["text"] += 1
        if counter["text"] % 2:
            shared.append(value)
            return f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>'
        return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'

    body = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(cell(f"{chr(65 + j)}{i}", v) for j, v in enumerate(row))
        body.append(f'<row r="{i}">{cells}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet = f'<?xml version="1.0"?><worksheet {ns}><sheetData>{"".join(body)}</sheetData></worksheet>'
    notes = (
        f'<?xml version="1.0"?><worksheet {ns}><sheetData><row r="1">'
        '<c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>'
    )
    strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
    workbook = (
        f'<?xml version="1.0"?><workbook {ns} {rel_ns}><sheets>'
        '<sheet name="Data" sheetId="1" r:id="rId2"/><sheet name="Notes" sheetId="2" r:id="rId1"/></sheets></workbook>'
    )
    rels = (
        '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="rId2" Type="worksheet" Target="worksheets/sheet2.xml"/></Relationships>'
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", notes)
        z.writestr("xl/worksheets/sheet2.xml", sheet)
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {ns}>{strings}</sst>')
    return buf.getvalue()


def sorted_rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_number_text_is_shortest_decimal():
    assert number_text("4913.10") == "4913.1"
    assert number_text("541611") == "541611"
    assert number_text("541611.0") == "541611"
    assert number_text(".75") == "0.75"
    assert number_text("1E+19") == "10000000000000000000"


def test_many_given_files_are_found_without_a_task_for_each(spark, scratch):
    paths = [f"{scratch}/{i}.csv" for i in range(40)]
    for path in paths:
        with open(path, "w") as file:
            file.write("a,b\n1,2\n")
    context = spark.sparkContext
    context.setJobGroup(scratch, "read many files")
    assert raw_files.file_records(spark, raw_files.file_headers(spark, paths), ["a"]).count() == 40
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(scratch) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) < 40
