"""What the tasks of a job hold and shuffle, read from its plan, with the job's result on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from feedloom.plans import calls, contacts


def grouped_columns(df: DataFrame) -> set[str]:
    """The columns that the plan's aggregations read, so that their tasks sort, spill and shuffle them."""
    found, nodes = set(), [df._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        below = [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Aggregate":
            found |= {below[0].output().apply(i).name() for i in range(below[0].output().size())}
        nodes += below
    return found


def test_repeated_calls_are_grouped_without_their_records(spark, scratch_dir):
    # Made-up export rows: cells in another order, a missing cell, and rows without a call id.
    rows = [("a.csv", 1, {"Call Id": "same", "Member": "x", "Project": None}),
            ("b.csv", 1, {"Project": None, "Member": "x", "Call Id": "same"}),
            ("a.csv", 2, {"Call Id": "changed", "Member": "x"}), ("a.csv", 3, {"Call Id": "changed", "Member": None}),
            ("a.csv", 4, {"Call Id": "once"}), ("b.txt", 1, {"Call Id": "once"}),
            ("a.csv", 5, {"Call Id": ""}), ("a.csv", 6, {"Call Id": ""}),
            ("a.csv", 7, {"Call Id": None}), ("a.csv", 8, {"Member": "x"}), ("a.csv", 9, None), ("b.csv", 9, None)]
    (spark.createDataFrame(rows, "file_name string, row_no int, record map<string,string>")
          .write.parquet(os.path.join(scratch_dir, "call_rows.parquet")))
    got = calls.duplicate_call_exports(spark, scratch_dir)
    assert sorted(map(tuple, got.collect())) == [("changed", 2, 1, False), ("same", 2, 2, True)]
    assert "record" not in grouped_columns(got)


def test_custom_field_texts_are_not_grouped(spark, scratch_dir):
    # Made-up contacts: an older landing with more fields, a copied row, and missing lists, fields and texts.
    rows = [("p1", 1, "t", 1, 7, ["old", "old", "old"]), ("p2", 1, "t", 2, 7, ["a", " \t\n"]),
            ("p2", 2, "t", 2, 8, [None, " b ", ""]), ("p2", 2, "t", 2, 8, [None, " b ", ""]),
            ("p2", 3, "t", 2, 9, None), ("p2", 4, "t", 2, 10, []), ("p2", 5, None, 2, 11, ["\u00a0"]),
            ("p2", 6, "u", None, None, ["c"]), ("p2", 7, "u", None, None, ["", "d"])]
    landed = spark.createDataFrame(rows, "landed_path string, line_no int, tenant string, run_ts int, id long, texts array<string>")
    fields = "transform(texts, text -> if(text = '', null, struct(1L AS id, text AS content))) AS custom_fields"
    landed.selectExpr("*", fields).drop("texts").write.parquet(os.path.join(scratch_dir, "crm_contacts.parquet"))
    got = contacts.custom_field_widths(spark, scratch_dir)
    assert {tuple(r) for r in got.collect()} == {("t", 0, 2, 1), ("t", 1, 2, 1), ("t", 2, 1, 0), (None, 0, 1, 1),
                                                 ("u", 0, 1, 0), ("u", 1, 1, 1)}
    assert "custom_fields" not in grouped_columns(got)
