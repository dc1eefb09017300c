"""Catalogue cleaning and label encoding.

Missing-value tokens become nulls (exact match: case and white space count),
rows with any null are dropped before any column is removed, and every kept
feature column is label-encoded: a value's code is its 0-based position among
the column's distinct kept values in ascending order (strings by code point,
numbers numerically). Numeric columns are encoded too.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from atelier.operators.joins import is_small
from atelier.operators.numbering import dense_positions
from atelier.session import reliable_checkpoint

# Up to so many tokens are written into the plan; a longer list is joined.
LISTED_TOKENS = 10_000


def null_tokens(df: DataFrame, tokens: Sequence[str] | DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace string values equal to one of ``tokens`` by null; other columns stay.

    ``tokens`` is a list or a table with a column ``token``.
    """
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = [c for c in strings if columns is None or c in columns]
    if isinstance(tokens, DataFrame):
        table = tokens.select("token").filter("token is not null").distinct()
        listed = [row.token for row in table.limit(LISTED_TOKENS + 1).collect()]
        if len(listed) > LISTED_TOKENS:
            out = df
            for c in targets:
                token = table.select(F.col("token").alias(c), F.lit(True).alias("_missing"))
                out = out.join(token, c, "left").withColumn(c, F.when(F.col("_missing").isNull(), F.col(c))).drop("_missing")
            return out.select(*df.columns)
        tokens = listed
    return df.withColumns({c: F.when(~F.col(c).isin(list(tokens)), F.col(c)) for c in targets}) if targets else df


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows with no null in any of ``columns`` (NaN is a value, not a null)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column``, ``text`` and ``number`` of every distinct value: one unpivot, one distinct."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    cells = []
    for c in columns:
        numeric = isinstance(kinds[c], T.NumericType)
        cells.append(F.struct(
            F.lit(c).alias("column"),
            (F.lit(None).cast("string") if numeric else F.col(c).cast("string")).alias("text"),
            (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("number")))
    return df.select(F.explode(F.array(*cells)).alias("v")).select("v.*").distinct()


def _coded(values: DataFrame) -> DataFrame:
    """Give the values of each column codes from 0: one ordered numbering of all of
    them, less the first position of the column."""
    numbered = dense_positions(values, ["column", "text", "number"], "_pos")
    starts = numbered.groupBy("column").agg(F.min("_pos").alias("_start"))
    # one row per encoded column
    return numbered.join(F.broadcast(starts), "column").select(
        "column", "text", "number", (F.col("_pos") - F.col("_start")).alias("code"))


def label_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column, text, number, code`` for every distinct value of every column."""
    return reliable_checkpoint(_coded(_values(df, columns)))


def extended_dictionary(dictionary: DataFrame, df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The dictionary with the values of ``df`` that it lacks. They get each column's
    next free codes in ascending order; codes given before stay."""
    known = F.col("v.column").eqNullSafe(F.col("d.column")) & F.col("v.text").eqNullSafe(F.col("d.text")) \
        & F.col("v.number").eqNullSafe(F.col("d.number"))
    new = _coded(_values(df, columns).alias("v").join(dictionary.alias("d"), known, "left_anti"))
    free = dictionary.groupBy("column").agg((F.max("code") + 1).alias("_free"))
    return reliable_checkpoint(dictionary.select("column", "text", "number", "code").unionByName(
        new.join(F.broadcast(free), "column", "left").select(
            "column", "text", "number", (F.col("code") + F.coalesce("_free", F.lit(0))).alias("code"))))


def encode(df: DataFrame, dictionary: DataFrame, columns: Sequence[str],
           keep: Sequence[str] = ()) -> DataFrame:
    """Replace each of ``columns`` by its code. When the dictionaries pass one
    size check they are broadcast, so the rows themselves are never shuffled."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    small = is_small(dictionary)
    out = df
    for c in columns:
        numeric = isinstance(kinds[c], T.NumericType)
        d = dictionary.where(F.col("column") == c)
        if numeric:
            d = d.select(F.col("number").alias("_v"), F.col("code").alias(f"_code_{c}"))
            key = F.col(c).cast("double")
        else:
            d = d.select(F.col("text").alias("_v"), F.col("code").alias(f"_code_{c}"))
            key = F.col(c).cast("string")
        out = out.withColumn("_v", key).join(F.broadcast(d) if small else d, "_v").drop("_v")
    return out.select(*keep, *[F.col(f"_code_{c}").cast("long").alias(c) for c in columns])


def number_rows(df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """1-based gap-free numbering in ascending ``order_col`` (unique)."""
    return dense_positions(df, [order_col], out_col).withColumn(out_col, F.col(out_col) + 1)
