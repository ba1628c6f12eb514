"""Flattening nested documents into flat rows or wide columns.

Two shapes are produced from the same nested data:

* rows: struct paths join into column names and every array element makes a
  row (an empty or NULL array keeps its parent as one row with NULLs);
  sibling arrays multiply, arrays of arrays collapse into one level.
* wide columns: one row per record, array-of-struct columns spread into
  ``<col>_<field>_<i>`` slots.

Both are schema walks that emit plain ``select`` / ``explode_outer``
expressions, so the work is a narrow, codegen'd projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from .names import col


def expand_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by its fields, recursively.

    A field ``b`` of struct ``a`` becomes ``a<sep>b``; a NULL struct gives
    NULL children. When two paths give the same name, the later one in
    field order wins and the name keeps its first position.
    """
    while any(isinstance(f.dataType, StructType) for f in df.schema.fields):
        out: dict[str, Column] = {}
        for f in df.schema.fields:
            if isinstance(f.dataType, StructType):
                for sub in f.dataType.fields:
                    out[f"{f.name}{sep}{sub.name}"] = col(f.name).getField(sub.name)
            else:
                out[f.name] = col(f.name)
        df = df.select(*[c.alias(n) for n, c in out.items()])
    return df


def _collapse_nested(c: Column, dt: ArrayType) -> tuple[Column, ArrayType]:
    """Collapse ``array<array<...>>`` into one level; NULL inner arrays count as one NULL."""
    while isinstance(dt.elementType, ArrayType):
        inner: ArrayType = dt.elementType
        elem: DataType = inner.elementType
        missing = F.array(F.lit(None).cast(elem))
        c = F.flatten(F.transform(c, lambda x: F.coalesce(x, missing)))
        dt = ArrayType(elem, True)
    return c, dt


def flatten_to_rows(df: DataFrame, sep: str = "_", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten to any depth: structs to columns and array elements to rows.

    ``keep`` names array columns that stay as arrays. The number of rows per
    input row is the product, over sibling arrays, of max(1, length).
    """
    df = expand_structs(df, sep)
    while True:
        target = next((f for f in df.schema.fields
                       if isinstance(f.dataType, ArrayType) and f.name not in keep), None)
        if target is None:
            return df
        arr, _ = _collapse_nested(col(target.name), target.dataType)
        df = df.select(*[F.explode_outer(arr).alias(f.name) if f.name == target.name else col(f.name)
                         for f in df.schema.fields])
        df = expand_structs(df, sep)


def normalize_structs(df: DataFrame) -> DataFrame:
    """One row per record; struct paths join with '.', arrays stay intact."""
    return expand_structs(df, ".")


def row_fanout(arrays: list[Column]) -> Column:
    """Rows that flattening would produce: product of max(1, length) over sibling arrays."""
    out = F.lit(1).cast("bigint")
    for a in arrays:
        out = out * F.greatest(F.coalesce(F.size(a), F.lit(0)), F.lit(1)).cast("bigint")
    return out


def array_width(df: DataFrame, column: str) -> int:
    """Widest array in ``column``: one aggregate row reaches the driver."""
    row = df.agg(F.max(F.coalesce(F.size(col(column)), F.lit(0))).alias("w")).first()
    return int(row["w"] or 0)


def _size_of(field: str):
    return lambda x: F.size(x[field])


def _longer_than(field: str, n: int):
    return lambda x: F.size(x[field]) > n


def widen_array(df: DataFrame, column: str, width: int | None = None, sep: str = "_",
                inner_width: int | None = None) -> DataFrame:
    """Spread an array-of-struct column into ``<col>_<field>_<i>`` slots, i from 0.

    A struct field inside an element gives ``<col>_<field>_<sub>_<i>``. An
    array field inside an element follows the wide layout's rule: a scalar
    array gives one slot per outer index holding that element's last inner
    value; an array of structs gives ``<col>_<field>_<sub>_<j>`` per inner
    index j, taken from the last outer element that has an inner element j.
    The row count is unchanged and the source column is dropped. ``width``
    (and ``inner_width`` for nested arrays) fix the slot counts, as streams
    need; otherwise they come from one aggregate.
    """
    if width is None:
        width = array_width(df, column)
    elem = df.schema[column].dataType.elementType
    nested = [f.name for f in elem.fields if isinstance(f.dataType, ArrayType)
              and isinstance(f.dataType.elementType, StructType)]
    if nested and inner_width is None:
        row = df.agg(*[F.max(F.coalesce(F.array_max(F.transform(col(column), _size_of(n))),
                                        F.lit(0))).alias(n) for n in nested]).first()
        inner_width = max(int(row[n] or 0) for n in nested)
    new_cols: list[Column] = []
    for field in elem.fields:
        name = field.name
        if isinstance(field.dataType, StructType):
            for sub in field.dataType.fields:
                for i in range(width):
                    new_cols.append(F.get(col(column), i).getField(name).getField(sub.name)
                                    .alias(f"{column}{sep}{name}{sep}{sub.name}{sep}{i}"))
        elif isinstance(field.dataType, ArrayType) and isinstance(field.dataType.elementType, StructType):
            for sub in field.dataType.elementType.fields:
                for j in range(inner_width or 0):
                    having = F.filter(col(column), _longer_than(name, j))
                    last = F.try_element_at(having, F.lit(-1))
                    new_cols.append(F.get(last.getField(name), j).getField(sub.name)
                                    .alias(f"{column}{sep}{name}{sep}{sub.name}{sep}{j}"))
        elif isinstance(field.dataType, ArrayType):
            for i in range(width):
                inner = F.get(col(column), i).getField(name)
                new_cols.append(F.when(F.size(inner) > 0, F.try_element_at(inner, F.lit(-1)))
                                .alias(f"{column}{sep}{name}{sep}{i}"))
        else:
            for i in range(width):
                new_cols.append(F.get(col(column), i).getField(name)
                                .alias(f"{column}{sep}{name}{sep}{i}"))
    return df.select(*[col(c) for c in df.columns if c != column], *new_cols)


def scalar_array_text(c: Column) -> Column:
    """A scalar array written as ``[1, 2]`` or ``[]``."""
    return F.concat(F.lit("["), F.array_join(c, ", "), F.lit("]"))


def strip_chars_everywhere(df: DataFrame, chars: str, skip: tuple[str, ...] = ()) -> DataFrame:
    """Delete ``chars`` from every string value, including inside structs and arrays."""

    def fix(c: Column, dt: DataType) -> Column:
        if isinstance(dt, StringType):
            return F.translate(c, chars, "")
        if isinstance(dt, StructType):
            return F.when(c.isNull(), F.lit(None).cast(dt)).otherwise(
                F.struct(*[fix(c.getField(f.name), f.dataType).alias(f.name) for f in dt.fields]))
        if isinstance(dt, ArrayType):
            return F.transform(c, lambda x: fix(x, dt.elementType))
        return c

    return df.select(*[col(f.name) if f.name in skip else fix(col(f.name), f.dataType).alias(f.name)
                       for f in df.schema.fields])
