"""Landing raw call files; the file texts are made up for the test."""

from __future__ import annotations

from datetime import datetime

from feedloom.plans import call_files

FILES = {
    "plain.csv": "Call Id,Member\na,x\nb,\n",
    "crlf.csv": '\ufeffMember,Call Id\r\n\r\n"x, ""y""\r\nz",c\r\nonly\r\n',
    "cut.csv": 'Call Id,Member\na,x\nb,"cut off',
    "twice.csv": "Call Id,Call Id\na,b\n",
    "long.csv": "Call Id\na,b\n",
    "header.csv": "Call Id,Member",
    "nothing.csv": "",
    "null.csv": None,
    "part.csv.tmp": "Call Id\na\n",
}


def test_good_files_land_and_others_are_reported(spark, scratch_dir):
    files = spark.createDataFrame([(n, datetime(2024, 1, 1), c) for n, c in FILES.items()],
                                  "file_name string, landed_ts timestamp_ntz, content string")
    files.write.parquet(f"{scratch_dir}/call_files.parquet")
    rows = {(r.file_name, r.row_no): r.record for r in call_files.land_call_files(spark, scratch_dir).collect()}
    assert rows == {
        ("plain.csv", 1): {"Call Id": "a", "Member": "x"}, ("plain.csv", 2): {"Call Id": "b", "Member": ""},
        ("crlf.csv", 1): {"Member": 'x, "y"\r\nz', "Call Id": "c"}, ("crlf.csv", 2): {"Member": "only", "Call Id": None}}
    status = {r.file_name: (r.status, r.reason, r.n_rows) for r in call_files.landed_call_file_status(spark, scratch_dir).collect()}
    assert status == {
        "plain.csv": ("landed", None, 2), "crlf.csv": ("landed", None, 2),
        "cut.csv": ("rejected", "ends inside a quoted cell", 0), "twice.csv": ("rejected", "repeats a header", 0),
        "long.csv": ("rejected", "a row has more cells than headers", 0), "header.csv": ("empty", None, 0),
        "nothing.csv": ("empty", None, 0), "null.csv": ("empty", None, 0), "part.csv.tmp": ("skipped", "not a .csv file", 0)}


def test_each_file_lands_once(spark, data_root, scratch_dir):
    files = spark.read.parquet(f"{data_root}/sf0.01/call_files.parquet")
    call_files.land_new_files(files.where("landed_ts < '2024-02-01'"), f"{scratch_dir}/rows")
    call_files.land_new_files(files, f"{scratch_dir}/rows", spark.read.parquet(f"{scratch_dir}/rows"))
    written = spark.read.parquet(f"{scratch_dir}/rows")
    assert written.count() == call_files.landed_file_rows(files).count() > 0
    assert written.select("file_name", "row_no").distinct().count() == written.count()
