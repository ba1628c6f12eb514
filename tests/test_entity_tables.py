"""Published entity tables against a plain reading of the same pages."""

from __future__ import annotations

import json
import os
from datetime import date, datetime, timedelta

import pytest

from feedloom.plans import entities


def plain_table(pages: list, api: str, key: str, rows_of: str | None = None) -> dict:
    """(tenant, key, element key) to the last record and element, for every usable page in landing order."""
    out, ended = {}, set()
    for p in sorted((p for p in pages if p.api == api), key=lambda p: (p.run_ts, p.tenant, p.page_no)):
        run = (p.tenant, p.run_ts)
        if run in ended:
            continue
        body = json.loads(p.body)
        first = next(iter(body.values()), None) if isinstance(body, dict) else None
        records = body if isinstance(body, list) else first if isinstance(first, list) else [first] if isinstance(
            first, dict) else [body] if body else []
        if p.next is None or not records:
            ended.add(run)
        for r in records:
            for e in (r.get(rows_of) or [None]) if rows_of else [None]:
                own = e.get("id") if isinstance(e, dict) else e
                if (own if key == "element" else r.get(key)) is not None:
                    out[p.tenant, None if key == "element" else r[key], own] = (r, e)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_entities_equal_a_plain_reading(spark, folder):
    pages = spark.read.parquet(f"{folder}/entity_pages.parquet").distinct().collect()

    def text(value):
        return value.replace(";", "") if value is not None else None

    def time(value):
        try:
            return datetime.fromisoformat(value[:19]) if value else None
        except ValueError:
            return None

    want = plain_table(pages, "opportunities", "id")
    got = {(r.tenant, r.id, None): r for r in entities.publish_opportunities(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    for k, (r, _) in want.items():
        stage, contact = r.get("stage") or {}, r.get("contact") or {}
        assert (got[k].stage_id, got[k].stage_name, got[k].contact_email, got[k].opportunity_title, got[k].date_created) == (
            stage.get("id"), text(stage.get("name")), text(contact.get("email")), text(r.get("opportunity_title")),
            time(r.get("date_created")))
    want = plain_table(pages, "products", "id", "subscription_plans")
    got = {(r.tenant, r.id, r.subscription_plans_id): r for r in entities.publish_products(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    assert all(got[k].subscription_plans_cycle == text((e or {}).get("cycle")) for k, (_, e) in want.items())
    want = plain_table(pages, "merchants", "element", "merchant_accounts")
    got = {(r.tenant, None, r.merchant_accounts_id): r for r in entities.publish_merchants(spark, folder).collect()}
    assert got.keys() == want.keys() and got
    want = plain_table(pages, "campaigns", "id")
    got = {(r.tenant, r.id, None): r for r in entities.publish_campaigns(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all((got[k].name, got[k].published_status) == (text(r.get("name")), r.get("published_status"))
               for k, (r, _) in want.items())


def test_landings_add_up_to_the_published_tables(spark, folder):
    changes = entities.entity_tables(spark, folder).collect()
    pages = spark.read.parquet(f"{folder}/entity_pages.parquet")
    assert len(changes) == pages.select("tenant", "api", "run_ts").distinct().count()
    jobs = {"tags": entities.publish_tags, "products": entities.publish_products, "merchants": entities.publish_merchants,
            "accountProfile": entities.publish_account_profile, "affiliateRedirects": entities.publish_affiliate_redirects,
            "userInfo": entities.publish_user_info, "affiliateCommissions": entities.publish_affiliate_commissions}
    for api, job in jobs.items():
        size, last = {}, {}
        for r in sorted((r for r in changes if r.api == api), key=lambda r: r.run_ts):
            size[r.tenant] = size.get(r.tenant, 0) + r.inserted
            assert r.table_rows == size[r.tenant] and r.n_rows >= r.unkeyed + r.inserted + r.replaced
            last[r.tenant] = r.table_rows
        assert {t: n for t, n in last.items() if n} == {r.tenant: r["count"] for r in job(spark, folder).groupBy("tenant").count().collect()}


def test_stage_stays_equal_a_plain_reading(spark, folder):
    pages = spark.read.parquet(f"{folder}/entity_pages.parquet").where("api = 'opportunities'").collect()
    seen, stays = {}, {}
    for run in sorted({p.run_ts for p in pages}):
        for (tenant, key, _), (r, _) in plain_table([p for p in pages if p.run_ts == run], "opportunities", "id").items():
            stage = (r.get("stage") or {}).get("id")
            before = seen.get((tenant, key))
            if before is None or before[0] != stage:
                if before:
                    stays[tenant, before[0]].append((run - before[1]).total_seconds() / 86400)
                    stays[tenant, before[0]].remove(None)
                seen[tenant, key] = (stage, run)
                stays.setdefault((tenant, stage), []).append(None)
    got = {(r.tenant, r.stage_id): r for r in entities.opportunity_stage_times(spark, folder).collect()}
    assert got.keys() == stays.keys() and got
    for k, days in stays.items():
        ended = [d for d in days if d is not None]
        assert (got[k].stays, got[k].open_stays) == (len(days), days.count(None))
        assert got[k].avg_days == (pytest.approx(sum(ended) / len(ended)) if ended else None)


def test_monthly_churn_equals_a_count_per_month(spark, folder):
    rows = [r for r in entities.publish_subscriptions(spark, folder).collect()
            if r.start_date and not (r.end_date and r.end_date < r.start_date)]
    want, month = {}, min(r.start_date for r in rows).replace(day=1)
    while month <= date(2024, 3, 1):
        after = (month + timedelta(days=31)).replace(day=1)
        for r in rows:
            n = want.setdefault((r.tenant, r.product_id, month), [0, 0, 0])
            n[0] += month <= r.start_date < after
            n[1] += bool(r.end_date and month <= r.end_date < after)
            n[2] += r.start_date < after and not (r.end_date and r.end_date < after)
        month = after
    got = {(r.tenant, r.product_id, r.month): [r.started, r.ended, r.active_at_end]
           for r in entities.subscription_churn_monthly(spark, folder).collect()}
    assert got == {k: n for k, n in want.items() if any(n)}


def test_field_register_only_widens(spark, scratch_dir):
    import datetime

    from feedloom.plans.entities import register_entity_fields

    # Made-up pages: later landings bring new fields and values of other types.
    def page(day: int, *records: str):
        return ("t", "tags", datetime.datetime(2024, 1, day), 0, None, '{"tags": [' + ", ".join(records) + "]}")

    landings = [page(1, '{"id": 1, "a": {"b": true, "c": null}, "n": 5}', '{"id": 2, "n": 7, "list": [], "o": {}}'),
                page(2, '{"id": 3, "a_b": false, "n": 1.5, "list": [1, [2]]}'),
                page(3, '{"id": 99999999999999999999, "n": "x", "list": [{"d": "y"}]}', "5")]
    schema = "tenant string, api string, run_ts timestamp_ntz, page_no int, next string, body string"
    register = os.path.join(scratch_dir, "register")
    for n in (1, 3):
        folder = os.path.join(scratch_dir, str(n))
        spark.createDataFrame(landings[:n], schema).write.parquet(os.path.join(folder, "entity_pages.parquet"))
        found = {r.column_name: (r.type, r.n_values, r.first_run_ts.day, r.last_run_ts.day)
                 for r in register_entity_fields(spark, folder, register).collect()}
        if n == 1:
            assert found == {"id": ("bigint", 2, 1, 1), "a_b": ("boolean", 1, 1, 1), "a_c": (None, 0, 1, 1), "n": ("bigint", 2, 1, 1)}
    assert found == {"id": ("decimal", 4, 1, 3), "a_b": ("boolean", 2, 1, 2), "a_c": (None, 0, 1, 1), "n": ("string", 4, 1, 3),
                     "list": ("bigint", 2, 2, 2), "list_d": ("string", 1, 3, 3)}
