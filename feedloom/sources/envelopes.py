"""API response envelopes and page assembly.

A landed page is one response body. Its records follow the first-key rule:
a JSON array yields its elements; an object yields, by its first key (in
the body's own key order), the elements of a list, that object, or for a
scalar the whole body; an empty object yields nothing.

Each body is parsed once: the pages are stored with their records. One window
pass over slim facts (next link, first key, record count) then decides which
pages each run keeps and every kept page's record offset, and these rows are
joined back to the stored pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..operators.sinks import stored

RUN_KEYS = ["tenant", "api", "run_ts"]
# APIs paged by number (0, 1, 2, ...) rather than by a next link.
NUMBERED_APIS = ["payments", "sales_report", "goal_report"]

# White space that JSON allows around values.
JSON_SPACE = " \t\r\n"


def _first_key() -> Column:
    """The first key of a JSON object body, in the body's own key order."""
    return F.get(F.json_object_keys(F.col("body")), 0)


def _first_value() -> Column:
    return F.try_element_at(F.from_json(F.col("body"), "map<string,variant>"), _first_key())


def with_records(pages: DataFrame) -> DataFrame:
    """Add ``first_key``, ``shape`` and ``records`` (array<variant>) to each page.

    Bodies that are not valid JSON get no shape and no records.
    """
    is_array = F.ltrim(F.col("body"), F.lit(JSON_SPACE)).startswith("[")
    top = F.from_json(F.col("body"), "array<variant>")
    v = F.col("__v")
    vtype = F.schema_of_variant(v)
    shape = (F.when(is_array & top.isNotNull(), "array")
              .when(F.col("first_key").isNull(), F.lit(None))
              .when(vtype.startswith("ARRAY"), "list")
              .when(vtype.startswith("OBJECT"), "object")
              .otherwise("scalar"))
    records = (F.when(F.col("shape") == "array", top)
                .when(F.col("shape") == "list", F.try_variant_get(v, "$", "array<variant>"))
                .when(F.col("shape") == "object", F.array(v))
                .when(F.col("shape") == "scalar", F.array(F.try_parse_json(F.col("body"))))
                .otherwise(F.array().cast("array<variant>")))
    return (pages.withColumn("first_key", F.when(~is_array, _first_key()))
                 .withColumn("__v", F.when(F.col("first_key").isNotNull(), _first_value()))
                 .withColumn("shape", shape)
                 .withColumn("records", records)
                 .withColumn("n_records", F.size("records"))
                 .drop("__v"))


def explode_records(pages: DataFrame) -> DataFrame:
    """One row per yielded record with its 0-based position ``pos`` in the page."""
    return pages.select(*[c for c in pages.columns if c != "records"],
                        F.posexplode("records").alias("pos", "record"))


def page_facts(pages: DataFrame) -> DataFrame:
    """Slim per-page facts: run keys, page number, next link, first key and record count."""
    return pages.select(*RUN_KEYS, "page_no", "next", "first_key", "n_records")


def kept_pages(facts: DataFrame, stop_on_empty: bool = True) -> DataFrame:
    """The pages each run really returned, with ``offset``: records of its earlier kept pages.

    Numbered APIs keep pages 0, 1, 2, ... before the first missing page
    number, ``message`` page or empty page; cursor APIs keep pages in order
    up to and including the first without a next link (or, with
    ``stop_on_empty``, the first empty one). Kept pages are a prefix of the
    run in page order, so a page's offset is the record count of all pages
    before it. One window pass over the slim facts decides everything; no
    body moves.
    """
    numbered = F.col("api").isin(NUMBERED_APIS)
    facts = facts.where(~numbered | (F.col("page_no") >= 0))
    w = Window.partitionBy(*RUN_KEYS).orderBy("page_no")
    run = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    empty = F.col("n_records") == 0
    last = F.col("next").isNull() | empty if stop_on_empty else F.col("next").isNull()
    gap = F.when(F.col("page_no") != F.col("__rn"), F.col("__rn"))
    bad = F.when((F.col("first_key") == "message") | empty, F.col("page_no"))
    ranked = facts.withColumn("__rn", F.row_number().over(w) - 1)
    stops = (ranked.withColumn("__stop_numbered", F.least(F.min(gap).over(run), F.min(bad).over(run)))
                   .withColumn("__stop_cursor", F.min(F.when(last, F.col("page_no"))).over(run))
                   .withColumn("offset", F.coalesce(F.sum("n_records").over(
                       w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint")))
    keep = F.when(numbered, F.col("__stop_numbered").isNull() | (F.col("page_no") < F.col("__stop_numbered"))) \
            .otherwise(F.col("__stop_cursor").isNull() | (F.col("page_no") <= F.col("__stop_cursor")))
    return stops.where(keep).select(*RUN_KEYS, "page_no", "offset")


def assemble(pages: DataFrame, stop_on_empty: bool = True) -> DataFrame:
    """Pages (with records, without bodies) that their runs really returned, each with its record ``offset``."""
    pages = stored(pages.drop("body"), "pages")
    return pages.join(kept_pages(page_facts(pages), stop_on_empty), [*RUN_KEYS, "page_no"])


def assemble_numbered(pages: DataFrame) -> DataFrame:
    """Pages 0, 1, 2, ... before the first missing, ``message`` or empty page."""
    return assemble(pages.where(F.col("api").isin(NUMBERED_APIS)))


def assemble_cursor(pages: DataFrame, stop_on_empty: bool = True) -> DataFrame:
    """Pages in order up to and including the first without a next link (or empty)."""
    return assemble(pages.where(~F.col("api").isin(NUMBERED_APIS)), stop_on_empty)
