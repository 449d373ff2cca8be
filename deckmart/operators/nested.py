"""Free-form JSON payloads: flatten to leaves and infer their schema.

``commander_data`` is an arbitrary JSON object whose keys and value types
vary between rows.  Flattening walks nested objects and emits one row per
leaf, named by the key path joined with ``__``.  The walk is a small
Arrow-batched Python function (JSON of unknown depth has no fixed Spark
schema); everything around it - de-duplication, explode, aggregation - is
Spark.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEAF = T.StructType([T.StructField("path", T.StringType()),
                     T.StructField("value", T.StringType()),
                     T.StructField("json_type", T.StringType())])
LEAVES = T.ArrayType(LEAF)


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


class JsonNumber(str):
    """A JSON number as it was written, so that no digits or exponents get lost."""


def _json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, JsonNumber):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array"


def _json_text(v) -> str:
    """Compact JSON text; a string that UTF-8 cannot hold (half a surrogate pair) stays escaped."""
    if isinstance(v, JsonNumber):
        return str(v)
    if isinstance(v, list):
        return f"[{','.join(map(_json_text, v))}]"
    if isinstance(v, dict):
        return f"{{{','.join(f'{_json_text(k)}:{_json_text(x)}' for k, x in v.items())}}}"
    return json.dumps(v, ensure_ascii=False).encode("utf-8", "backslashreplace").decode()


def parse_json_object(text: str | None) -> dict | None:
    """A JSON object with its numbers as written, or None when the text is not one."""
    try:
        doc = json.loads(text or "", parse_constant=_reject_constant, parse_int=JsonNumber, parse_float=JsonNumber)
    except (ValueError, RecursionError):
        return None
    return doc if isinstance(doc, dict) else None


def json_object_leaves(text: str | None) -> list[dict] | None:
    """Leaves of a JSON object text, or None when it is not a JSON object."""
    doc = parse_json_object(text)
    if doc is None:
        return None
    out: list[dict] = []
    try:
        stack = [("", doc)]
        while stack:
            prefix, obj = stack.pop()
            for key, value in obj.items():
                path = f"{prefix}__{key}" if prefix else key
                if isinstance(value, dict):
                    stack.append((path, value))
                else:
                    out.append({"path": path.encode("utf-8", "backslashreplace").decode(),
                                "value": _json_text(value), "json_type": _json_type(value)})
    except (ValueError, RecursionError):
        return None
    return out


@F.pandas_udf(LEAVES)
def json_leaves(texts: pd.Series) -> pd.Series:
    """Arrow-batched: the leaves of each JSON object text (null when not an object)."""
    return pd.Series([json_object_leaves(t) for t in texts])


def flatten_commander_data(commanders: DataFrame) -> DataFrame:
    """One row per leaf of each commander's JSON payload (rows sharing ``_dlt_id`` once)."""
    rows = (commanders.select("_dlt_id", "commander_data")
            .where(F.col("commander_data").isNotNull())
            .dropDuplicates(["_dlt_id"]))
    return (rows.select("_dlt_id", F.explode(json_leaves("commander_data")).alias("leaf"))
            .select("_dlt_id", "leaf.path", "leaf.value", "leaf.json_type"))


def infer_commander_data_schema(commanders: DataFrame) -> DataFrame:
    """Per leaf path: the JSON types seen, how many rows hold it, and unparsed rows.

    Every payload is parsed once.  Payloads that are no JSON object form a group of their own,
    whose size is put beside every path; only the counted paths meet for that.
    """
    parsed = commanders.where(F.col("commander_data").isNotNull()).select(
        "_dlt_id", json_leaves("commander_data").alias("leaves"))
    leaves = parsed.select("_dlt_id", F.col("leaves").isNull().alias("bad"), F.explode_outer("leaves").alias("leaf"))
    counted = leaves.groupBy("leaf.path").agg(
        F.array_sort(F.collect_set("leaf.json_type")).alias("types"),
        F.count_distinct("_dlt_id").alias("rows_with_path"), F.count_if("bad").alias("bad"))
    return counted.select("path", "types", "rows_with_path",
                          F.sum("bad").over(Window.partitionBy()).alias("unparsed")).where("path is not null")


def flatten_struct_columns(df: DataFrame, separator: str = "__") -> DataFrame:
    """Replace nested struct columns by their leaf fields named ``parent__child``.

    Walks the schema on the driver (no data is read) and emits one ``select``
    of aliased leaf fields, so it costs nothing at run time.  Two leaves that
    would get the same name raise instead of silently merging.
    """
    leaves: list = []

    def walk(prefix: list[str], dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                walk(prefix + [field.name], field.dataType)
        else:
            leaves.append(prefix)

    for field in df.schema.fields:
        walk([field.name], field.dataType)
    names = [separator.join(p) for p in leaves]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"flattened column names collide: {dup}")
    cols = []
    for path, name in zip(leaves, names):
        col = F.col(f"`{path[0]}`")
        for part in path[1:]:
            col = col.getField(part)
        cols.append(col.alias(name))
    return df.select(*cols)
