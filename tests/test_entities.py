"""Typed CRM entity tables built from the published keyed records."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedloom.plans import api_feeds


def test_entity_tables_keep_every_published_record_and_type_dates(spark, small_dir):
    published = api_feeds.publish_crm_entities(spark, small_dir)
    counts = {r["entity"]: r["count"] for r in published.groupBy("entity").count().collect()}
    tables = api_feeds.entity_tables(spark, small_dir)
    assert set(tables) == set(counts)
    for entity, table in tables.items():
        assert table.count() >= counts[entity]
        types = dict(table.dtypes)
        for c in api_feeds.ENTITY_DATETIMES.get(entity, []):
            if c in types:
                assert types[c] == "timestamp_ntz"
        for c in api_feeds.ENTITY_DATES.get(entity, []):
            if c in types:
                assert types[c] == "date"


def test_entities_without_their_key_field_fall_back_to_id(spark, small_dir):
    published = api_feeds.publish_crm_entities(spark, small_dir)
    assert api_feeds.unkeyed_entity_records(spark, small_dir).count() == 0
    for entity in api_feeds.ENTITY_KEYS:
        rows = published.where(F.col("entity") == entity)
        landed = (api_feeds.landed_records(spark, small_dir, kinds=("api",))
                  .where(F.col("api") == entity).count())
        assert (rows.count() > 0) == (landed > 0)
