"""Wide and inferred tables checked cell by cell against the landed rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from feedloom.plans import calls, contacts


def _con(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(data_dir, f)}')")
    return con


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contact_columns_follow_the_catalogue_and_no_value_is_lost(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    con = _con(data_dir)
    latest = con.execute("""
        SELECT id, tenant, email_addresses, addresses, custom_fields, tag_ids FROM crm_contacts
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_ts DESC, line_no DESC, landed_path DESC) = 1
    """).fetchall()
    slots = {(t, name, field, i) for t, name, field, own in con.execute(
        "SELECT tenant, list_column, field, slots FROM contact_slots").fetchall() for i in own}
    table = contacts.publish_contacts(spark, data_dir)
    assert {c for c in table.columns if c[-1].isdigit()} == {f"{name}_{field}_{i}" for _, name, field, i in slots}
    wide = {r["id"]: r.asDict() for r in table.collect()}
    found = {(r.id, r.list_column, r.field, r.slot): r.value for r in contacts.unpublished_contact_values(spark, data_dir).collect()}
    assert set(wide) == {r[0] for r in latest} and not any((wide[i]["tenant"], *place) in slots for i, *place in found)
    found |= {(i, name, field, slot): str(row[f"{name}_{field}_{slot}"]) for i, row in wide.items()
              for tenant, name, field, slot in slots if tenant == row["tenant"] and row[f"{name}_{field}_{slot}"] is not None}
    want = {(i, name, field, slot): str(value).replace(";", "") for i, _, *lists, _ in latest
            for name, elements in zip(("email_addresses", "addresses", "custom_fields"), lists)
            for slot, element in enumerate(elements or []) for field, value in (element or {}).items() if value is not None}
    assert found == want
    for i, *_, tags in latest:
        if tags is not None:
            assert wide[i]["tag_ids"] == "[" + ", ".join(str(t) for t in tags if t is not None) + "]"


def test_backfill_casts_each_column_to_its_inferred_type(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    types = {r["column_name"]: r["inferred_type"] for r in calls.infer_call_types(spark, data_dir).collect()}
    table = calls.backfill_calls(spark, data_dir)
    spark_type = {"bigint": "bigint", "boolean": "boolean", "text": "string"}
    dtypes = dict(table.dtypes)
    assert set(dtypes) == set(types) | {"file_name", "row_no"}
    for name, t in types.items():
        assert dtypes[name] == spark_type[t]
    assert table.count() == calls.ingest_call_drops(spark, data_dir).count()
