"""Tab-separated result files: the text layout the batch jobs write and read back.

Rows are unquoted, headerless lines with one tab between fields. Tabs and line breaks inside a
value are written as spaces, NULL is written as '', arrays as ``[a, b]``. Writing is either
``overwrite`` (replace earlier output) or ``errorifexists`` (refuse if the folder exists).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_MODES = ("overwrite", "errorifexists")


def _render(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        text = F.concat(F.lit("["), F.array_join(col.cast("array<string>"), ", "), F.lit("]"))
    elif isinstance(dtype, T.StringType):
        text = col
    else:
        text = col.cast("string")
    return F.coalesce(F.regexp_replace(text, r"[\t\r\n]", " "), F.lit(""))


def render_tab_separated(df: DataFrame) -> DataFrame:
    """One ``line`` column per row: the fields rendered as text and joined by tabs."""
    fields = [_render(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def write_tab_separated(
    df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False
) -> None:
    """Write ``df`` as tab-separated text lines under ``path``.

    ``single_file`` keeps row order for small ranked results (top lists); large results are written
    in parallel, one file per partition.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
    out = render_tab_separated(df)
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def _parse(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.ArrayType):
        inner = F.regexp_replace(col, r"^\[|\]$", "")
        items = F.when(inner == "", F.array()).otherwise(F.split(inner, ", "))
        return F.transform(items, lambda x: x.try_cast(dtype.elementType))
    if isinstance(dtype, T.StringType):
        return col
    return F.when(col == "", F.lit(None)).otherwise(col.try_cast(dtype))


def read_tab_separated(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read tab-separated lines written by :func:`write_tab_separated` back into typed columns."""
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    n = len(schema.fields)
    fields = F.split(F.col("value"), "\t", n)
    return spark.read.text(path).select(
        *[
            _parse(F.get(fields, i), f.dataType).cast(f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)
        ]
    )
