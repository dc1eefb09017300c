"""Read whole CSV files with a header into typed product rows.

A file is one string. It is cut at its double quotes: every second stretch lies
inside quotes, where commas and line breaks are text, and nothing between two
stretches means a doubled quote. Line breaks and commas outside become marks, at
which records and fields are split. All of it runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.operators.encoding import null_tokens
from atelier.operators.numbering import dense_positions

PRODUCT_COLUMNS = {
    "sku": "long", "gender": "string", "ageGroup": "string", "articleType": "string", "baseColour": "string",
    "season": "string", "usage": "string", "year": "int", "brandName": "string", "price": "double",
    "articleAttributes": "string", "displayCategories": "string"}
# Text that counts as a value of each type; \z is the very end, after any line break
_WRITTEN = {"long": r"^[+-]?[0-9]+\z", "int": r"^[+-]?[0-9]+\z",
            "double": r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"}
# Unicode sets these two code points aside for use inside a program; no text holds them
_FIELD, _RECORD = "\ufdd0", "\ufdd1"


def _with_records(files: DataFrame) -> DataFrame:
    """``file_no`` and ``records``, each an array of its fields; blank lines are left out.

    Every step is a column of its own, so that none is worked out again for each stretch.
    """
    outside = lambda text: F.replace(F.regexp_replace(text, "\r?\n", _RECORD), F.lit(","), F.lit(_FIELD))
    cut = files.select("file_no", F.split(F.coalesce("content", F.lit("")), '"').alias("stretches"))
    sized = cut.select("file_no", "stretches", (F.size("stretches") - 1).alias("last"))
    marked = sized.select("file_no", F.array_join(F.transform("stretches", lambda text, i: F.when(i % 2 == 1, text).when(
        (text == "") & (i > 0) & (i < F.col("last")), '"').otherwise(outside(text))), "").alias("marked"))
    return marked.select("file_no", F.transform(F.filter(F.split("marked", _RECORD), lambda record: record != ""),
                                                lambda record: F.split(record, _FIELD)).alias("records"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """``file_no`` and ``content`` of the CSV files at ``path``, numbered by name."""
    files = spark.read.text(path, wholetext=True).select(F.col("value").alias("content"), F.input_file_name().alias("name"))
    numbered = dense_positions(files.select("name"), ["name"], "file_no").withColumn("file_no", F.col("file_no") + 1)
    return files.join(numbered, "name").select("file_no", "content")


def parse_files(files: DataFrame, missing: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """``file_no``, ``record_no``, ``reason`` (null when accepted) and the typed ``columns``.

    The first record of a file names its columns, in any order; ``record_no`` counts
    the others from 1. A field that equals a ``token`` of ``missing`` is null, and so
    are fields that a record lacks. A record with more fields than the header, or
    with text where a number belongs, has a reason. A file without records gives no
    rows; one without a column has it null; null contents count as empty.
    """
    columns = columns or PRODUCT_COLUMNS
    # taken out first, or every row would carry its whole file along; the outer form
    # adds no filter that would split the file a second time
    headed = _with_records(files).select("file_no", F.get("records", F.lit(0)).alias("header"), "records")
    rows = headed.select("file_no", "header", F.posexplode_outer("records")).filter("pos > 0")
    text = null_tokens(rows.select(
        "file_no", F.col("pos").cast("long").alias("record_no"), (F.size("col") > F.size("header")).alias("_long"),
        *[F.get("col", (F.array_position("header", F.lit(name)) - 1).cast("int")).alias(name) for name in columns]),
        missing, columns)
    reason = F.when(F.col("_long"), F.lit("too_many_fields"))
    for name, kind in columns.items():
        if kind != "string":
            number = F.col(name).rlike(_WRITTEN[kind]) & F.col(name).try_cast(kind).isNotNull()
            reason = reason.when(F.col(name).isNotNull() & ~number, F.lit(f"bad_{name}"))
    return text.select("file_no", "record_no", reason.alias("reason"),
                       *[F.col(name).try_cast(kind).alias(name) for name, kind in columns.items()])
