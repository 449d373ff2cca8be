"""Landed bulk card files (JSON arrays and JSON Lines) to a columnar copy.

Bulk exports arrive as one top-level JSON array per file; incremental drops
arrive as JSON Lines.  JSON Lines files split across tasks; an array file is
one document and is read whole by one task (``multiLine``), which is why the
landed files are converted to Parquet once and every later job reads the
columnar copy.  Both readers use the declared card schema in ``FAILFAST``
mode: a value of the wrong JSON type fails the job instead of turning into a
null, a key missing from an object reads as null, and blank lines yield no
rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deckmart.schemas import BULK_CARD

COLUMNS = [f.name for f in BULK_CARD.fields]


def _landed_type(declared: T.DataType) -> T.DataType:
    """The type to read a column as: text as a variant, which still knows its JSON type.

    A column read as text would take numbers, booleans and objects as well.
    """
    if isinstance(declared, T.StringType):
        return T.VariantType()
    if isinstance(declared, T.ArrayType):
        return T.ArrayType(_landed_type(declared.elementType))
    if isinstance(declared, T.MapType):
        return T.MapType(declared.keyType, _landed_type(declared.valueType))
    return declared


def _declared(value: Column, declared: T.DataType, name: str) -> Column:
    """A landed column in its declared type; a value that is not text raises where text belongs."""
    if isinstance(declared, T.StringType):
        is_text = value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")
        return F.when(is_text, value.cast("string")).otherwise(
            F.raise_error(F.lit(f"bulk card field {name} holds a value that is not text")))
    if isinstance(declared, T.ArrayType):
        return F.transform(value, lambda v: _declared(v, declared.elementType, name))
    if isinstance(declared, T.MapType):
        return F.transform_values(value, lambda _, v: _declared(v, declared.valueType, name))
    return value


def _read(spark: SparkSession, paths: Sequence[str], multi_line: bool) -> DataFrame:
    landed = T.StructType([T.StructField(f.name, _landed_type(f.dataType)) for f in BULK_CARD])
    rows = (spark.read.schema(landed).option("mode", "FAILFAST")
            .option("multiLine", multi_line).option("dateFormat", "yyyy-MM-dd")
            .option("encoding", "UTF-8").json(list(paths)))
    return rows.select(*[_declared(F.col(f.name), f.dataType, f.name).alias(f.name)
                         for f in BULK_CARD])


def scan_bulk_json(spark: SparkSession, array_paths: Sequence[str] = (),
                   line_paths: Sequence[str] = ()) -> DataFrame:
    """One row per card object across JSON-array files and JSON-Lines files."""
    parts = []
    if array_paths:
        parts.append(_read(spark, array_paths, True))
    if line_paths:
        parts.append(_read(spark, line_paths, False))
    if not parts:
        return spark.createDataFrame([], BULK_CARD)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land_bulk_json(spark: SparkSession, columnar_path: str, array_paths: Sequence[str] = (),
                   line_paths: Sequence[str] = ()) -> DataFrame:
    """Convert the landed JSON files to Parquet once and return the Parquet scan."""
    scan_bulk_json(spark, array_paths, line_paths).write.mode("errorifexists") \
        .parquet(columnar_path)
    return spark.read.parquet(columnar_path)
