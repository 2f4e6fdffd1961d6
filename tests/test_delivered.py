"""CSV files split into landed lines, compared with a reader that goes by single characters."""

from __future__ import annotations

import os

from linkforge.plans import batch
from linkforge.sources.delivered import land_lines, read_files, write_landed


def records(content: bytes) -> list[str]:
    text = content.decode("utf-8", "replace").removeprefix("\ufeff").replace("\r\n", "\n").replace("\r", "\n")
    out, begin, i, field_start = [], 0, 0, True
    while i < len(text):
        if field_start and text[i] == '"':
            i += 1
            while i < len(text) and (text[i] != '"' or text[i:i + 2] == '""'):
                i += 2 if text[i] == '"' else 1
            field_start = False
        elif text[i] == "\n":
            out.append(text[begin:i])
            begin, field_start = i + 1, True
        else:
            field_start = text[i] == ","
        i += 1
    return out + [text[begin:]] if begin < len(text) else out


def test_records_match_a_character_reader(spark):
    """File contents made up for the test, some of them damaged on purpose."""
    contents = [b"", b"\n", b"a,b\nc,d", b"a,b\r\nc,d\r\n\r\n", b"a\rb\r", "\ufeffh\né,\"x\ny\"\n".encode(), b'a,"b ""q""\n c",d\n"e"f"\n,g\n',
                b'a"b\nc"\n', b'a,"open\nuntil the end\n', b"bad \xff\xe2\x82 \xf0\x9f\x98 \xc0\xaf end\n,,\n", b'"' + b"long, \n" * 20_000 + b'"\nz',
                b'x,"' + b'""' * 50_000 + b'",y\nz\n', b",".join([b"f"] * 20_000) + b"\nz"]
    files = spark.createDataFrame(list(enumerate(contents)), "file_id bigint, content binary")
    found = {i: {} for i in range(len(contents))}
    for r in land_lines(files).collect():
        found[r.file_id][r.line_no] = r.line
    assert found == {i: dict(enumerate(records(c), 1)) for i, c in enumerate(contents)}


def test_delivered_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    want = {(r.file_id, n): line for r in spark.read.parquet(f"{folder}/delivered_files.parquet").collect() for n, line in enumerate(records(bytes(r.content)), 1)}
    assert want == {(r.file_id, r.line_no): r.line for r in batch.land_csv_files(spark, folder).collect()}


def test_a_folder_of_files_can_be_staged(spark, tmp_path):
    for source, line in {"naukri": "Asha,a@ex.com,9000000001,pune,2,4,,sql", "gig_workers": "b@ex.com,Bina,5/hr,Noida,on,go", "cbnexus": "Chetan,9000000003,Pune,Y,2"}.items():
        os.makedirs(tmp_path / source)
        (tmp_path / source / "one.csv").write_text(f"header\n{line}\n")
        write_landed(land_lines(read_files(spark, str(tmp_path / source), source)), str(tmp_path / "tables"))
    rows = batch.stage_applicants(spark, str(tmp_path / "tables")).collect()
    assert [(r.source_file, r.line_number, r.raw_email) for r in rows] == [("one.csv", 2, "a@ex.com")]
    assert batch.persons(spark, str(tmp_path / "tables")).count() == 3
