"""Catalogue preparation jobs: raw export to label-coded item records.

The chain: read the export with its missing-value tokens as nulls, drop incomplete rows (before any column is
removed), drop the unused attribute columns, label-encode the eight feature
columns and number the kept rows 1..N in file order. The encoded catalogue is
written as JSON lines with and without ids, in the layout the recommender
reads back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.operators.encoding import (
    drop_incomplete, encode, extended_dictionary, label_dictionary, null_tokens, number_rows)
from atelier.operators.numbering import dense_positions
from atelier.operators.sampling import sample_ratings
from atelier.operators.similarity import item_id_from_text, similar_items
from atelier.session import new_run_dir, reliable_checkpoint, written_once
from atelier.sources.csv_files import parse_files
from atelier.sources.item_records import ParsedItems, parse_item_lines, read_item_text
from atelier.sources.ratings import rating_text_lines, write_clustered, write_text
from atelier.sources.tables import read_table

# Every data column of the export: a null in any of them removes the row.
RAW_COLUMNS = ("sku", "gender", "ageGroup", "articleType", "baseColour", "season", "usage",
               "year", "brandName", "price", "articleAttributes", "displayCategories")
# The label-coded features, in the order of the encoded records.
FEATURES = ("gender", "articleType", "baseColour", "season", "usage", "year", "brandName", "price")
# Columns counted to judge redundancy (ageGroup against gender).
CATEGORICAL = ("gender", "ageGroup", "articleType", "baseColour", "season", "usage", "brandName")
DROPPED = ("ageGroup", "articleAttributes", "displayCategories")
DEFAULT_SEED = 20260601


def catalog_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export with every exact missing-value token replaced by null."""
    return null_tokens(read_table(spark, data_dir, "catalog_raw"), read_table(spark, data_dir, "missing_tokens"))


def catalog_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no null in any data column, all columns kept."""
    return drop_incomplete(catalog_null_tokens(spark, data_dir), RAW_COLUMNS)


def catalog_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature column, each distinct kept value with its 0-based sorted code."""
    return label_dictionary(catalog_drop_incomplete(spark, data_dir), FEATURES)


def _encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = catalog_drop_incomplete(spark, data_dir).drop(*DROPPED)
    return encode(kept, label_dictionary(kept, FEATURES), FEATURES, keep=("line_no",))


def catalog_label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept row's eight feature codes, keyed by its line number."""
    return _encoded(spark, data_dir)


def catalog_assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """ItemIDs 1..N over the kept rows in ascending line number."""
    kept = catalog_drop_incomplete(spark, data_dir).select("line_no")
    return number_rows(kept, "line_no", "ItemID").select("line_no", "ItemID")


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows per value of each categorical column (one unpivot, one aggregate)."""
    kept = catalog_drop_incomplete(spark, data_dir)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL]))
    return (kept.select(cells.alias("c")).select("c.*")
            .groupBy("column", "value").agg(F.count("*").alias("n")))


def catalog_gender_age_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows per (gender, ageGroup) pair, values as stored."""
    kept = catalog_drop_incomplete(spark, data_dir)
    return kept.groupBy("gender", "ageGroup").agg(F.count("*").alias("n"))


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ItemID`` and the eight codes of every kept row, materialised once because
    every caller both writes and returns it."""
    enc = _encoded(spark, data_dir)
    ids = number_rows(enc.select("line_no"), "line_no", "ItemID")
    return reliable_checkpoint(enc.join(ids, "line_no").select("ItemID", *FEATURES))


def catalog_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` prepared records in file order.

    Only the first n kept rows are numbered (one bounded top-n); their codes
    come from the full dictionaries.
    """
    kept = catalog_drop_incomplete(spark, data_dir).drop(*DROPPED)
    head = kept.orderBy("line_no").limit(n)
    head = head.withColumn("ItemID", F.row_number().over(Window.orderBy("line_no")).cast("long"))
    enc = encode(head, label_dictionary(kept, FEATURES), FEATURES, keep=("ItemID",))
    return enc.select("ItemID", *FEATURES)


def encoded_lines(records: DataFrame, with_id: bool = True) -> DataFrame:
    """Compact JSON objects in the fixed key order, with or without ``ItemID``."""
    keys = [*FEATURES, "ItemID"] if with_id else list(FEATURES)
    return records.select("ItemID", F.to_json(F.struct(*[F.col(k) for k in keys])).alias("line"))


def write_encoded(records: DataFrame, out_dir: str) -> str:
    """Write ``<out>/with_ids`` and ``<out>/without_ids`` text folders; returns the first."""
    encoded_lines(records, True).select(F.col("line").alias("value")).write.text(f"{out_dir}/with_ids")
    encoded_lines(records, False).select(F.col("line").alias("value")).write.text(
        f"{out_dir}/without_ids")
    return f"{out_dir}/with_ids"


def catalog_prepare(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepared records, also written as JSON lines with and without ids."""
    out = out_dir or new_run_dir(spark, "catalog_prepare")
    recs = prepared(spark, data_dir)
    write_encoded(recs, out)
    return recs


def catalog_encoded_export(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """The prepared catalogue as ``ItemID, line`` JSON lines, written as text."""
    out = out_dir or new_run_dir(spark, "catalog_encoded_export")
    recs = prepared(spark, data_dir)
    write_encoded(recs, out)
    return encoded_lines(recs, True)


def _written_items(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    path = write_encoded(prepared(spark, data_dir), out)
    return parse_item_lines(read_item_text(spark, path)).items


def catalog_csv_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The product rows of all delivered CSV files. Records that can't be read are
    written to ``<out>/rejects`` with the reason."""
    out = out_dir or new_run_dir(spark, "catalog_csv_load")
    parsed = reliable_checkpoint(parse_files(
        read_table(spark, data_dir, "catalog_csv"), read_table(spark, data_dir, "missing_tokens")))
    written_once(parsed.filter("reason is not null").select("file_no", "record_no", "reason"), f"{out}/rejects",
                 lambda df, path: df.write.parquet(path))
    return parsed.filter("reason is null").drop("reason")


def catalog_append_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Newly delivered products as encoded records that continue the stored catalogue.

    ``<out>`` holds the catalogue's JSON lines (``stored``), those of the new products
    (``appended``) and the extended label ``dictionary``. Each part is written once:
    a run with the same ``out_dir`` after a stop completes what is missing.
    """
    out = out_dir or new_run_dir(spark, "catalog_append_products")
    save = lambda df, path: df.write.parquet(path)
    text = lambda df, path: encoded_lines(df).select(F.col("line").alias("value")).write.text(path)
    kept = catalog_drop_incomplete(spark, data_dir).drop(*DROPPED)
    codes = spark.read.parquet(written_once(label_dictionary(kept, FEATURES), f"{out}/codes", save))
    ids = number_rows(kept.select("line_no"), "line_no", "ItemID")
    stored = encode(kept, codes, FEATURES, keep=("line_no",)).join(ids, "line_no").select("ItemID", *FEATURES)
    written_once(stored, f"{out}/stored", text)
    new = reliable_checkpoint(drop_incomplete(catalog_csv_load(spark, data_dir, f"{out}/csv"), RAW_COLUMNS).drop(*DROPPED))
    extended = spark.read.parquet(written_once(extended_dictionary(codes, new, FEATURES), f"{out}/dictionary", save))
    numbered = dense_positions(new, ["file_no", "record_no"], "ItemID").withColumn(
        "ItemID", F.col("ItemID") + 1 + ids.count())
    records = encode(numbered, extended, FEATURES, keep=("ItemID",)).select("ItemID", *FEATURES)
    appended = spark.read.parquet(written_once(records, f"{out}/records", save))
    written_once(appended, f"{out}/appended", text)
    return appended


def compared_codes(prepared: DataFrame, items: DataFrame) -> DataFrame:
    """``ItemID``, ``column``, the code ``prepared`` and the value ``read``, either null if
    there is none. ``items`` are ``item_id`` and ``features``."""
    cells = lambda pairs: F.explode(F.array(*[F.struct(F.lit(c).alias("column"), value(c).alias("value")) for c, value in pairs]))
    ours = prepared.select("ItemID", cells([(c, lambda c: F.col(c).cast("double")) for c in FEATURES]).alias("c")).select(
        "ItemID", "c.column", F.col("c.value").alias("prepared"))
    theirs = items.select(F.col("item_id").alias("ItemID"), cells(
        [(c, lambda c: F.try_element_at("features", F.lit(c))) for c in FEATURES]).alias("c")).select(
        "ItemID", "c.column", F.col("c.value").alias("read")).filter("read is not null")
    return ours.join(theirs, ["ItemID", "column"], "full")


def catalog_encoded_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the encoded catalogue, read it back and count, for each column, the codes that came back.

    Every deviation is written to ``<out>/deviations`` and every line that can't be
    read to ``<out>/unreadable``.
    """
    out = out_dir or new_run_dir(spark, "catalog_encoded_roundtrip")
    records = prepared(spark, data_dir)
    back = parse_item_lines(read_item_text(spark, write_encoded(records, out)))
    return roundtrip_report(records, back, out)


def roundtrip_report(records: DataFrame, back: ParsedItems, out: str) -> DataFrame:
    """Compare prepared ``records`` with those read ``back``; deviations go to ``out``."""
    cells = reliable_checkpoint(compared_codes(records, back.items))
    cells.filter("not (prepared <=> read)").write.parquet(f"{out}/deviations")
    back.rejects.write.parquet(f"{out}/unreadable")
    count = lambda condition: F.count(F.when(F.expr(condition), 1))
    columns = records.sparkSession.createDataFrame([(c,) for c in FEATURES], "column string")
    counts = cells.groupBy("column").agg(
        F.count("prepared").alias("n_prepared"), count("prepared = read").alias("n_equal"),
        count("prepared != read").alias("n_different"), count("read is null").alias("n_missing"),
        count("prepared is null").alias("n_extra"), F.sum("read").cast("long").alias("code_sum"))
    return columns.join(F.broadcast(counts), "column", "left").na.fill(0)    # one row for each column


def catalog_similar_items(spark: SparkSession, data_dir: str, query: str = "11", k: int = 5,
                          out_dir: str | None = None) -> DataFrame:
    """Prepare, write and read back the catalogue, then the five most similar
    items to ``query`` by raw cosine, ids as text."""
    out = out_dir or new_run_dir(spark, "catalog_similar_items")
    items = _written_items(spark, data_dir, out)
    best = similar_items(items, item_id_from_text(query), k, "none")
    return best.select(F.col("query_id").cast("string").alias("query_id"), "rank",
                       F.col("item_id").cast("string").alias("item_id"), "similarity")


def catalog_ratings_generate(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                             n_users: int = 399, min_items: int = 100, max_items: int = 200,
                             out_dir: str | None = None) -> DataFrame:
    """Prepare and write the catalogue, read its ItemIDs back and generate ratings
    over them; the ratings are written clustered by user and as text."""
    out = out_dir or new_run_dir(spark, "catalog_ratings_generate")
    items = _written_items(spark, data_dir, f"{out}/catalog")
    ratings = sample_ratings(spark, items.select("item_id"), seed, n_users, min_items, max_items)
    write_clustered(ratings, f"{out}/ratings")
    stored = spark.read.parquet(f"{out}/ratings")
    write_text(rating_text_lines(stored), f"{out}/ratings_text")
    return stored


def _token_free(column: str) -> str:
    return (f"CASE WHEN {column} IN (SELECT token FROM missing_tokens) "
            f"THEN NULL ELSE {column} END AS {column}")


_STRING_RAW = ("gender", "ageGroup", "articleType", "baseColour", "season", "usage", "brandName",
               "articleAttributes", "displayCategories")

# SQL (DuckDB) stating what each preparation query returns, over views named like the tables.
CATALOG_NULL_TOKENS_SQL = (
    "SELECT line_no, sku, "
    + ", ".join(_token_free(c) if c in _STRING_RAW else c for c in RAW_COLUMNS[1:])
    + " FROM catalog_raw")

CATALOG_DROP_INCOMPLETE_SQL = (
    f"SELECT * FROM ({CATALOG_NULL_TOKENS_SQL}) "
    "WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in RAW_COLUMNS))

CATALOG_LABEL_DICTIONARY_SQL = (
    f"WITH kept AS ({CATALOG_DROP_INCOMPLETE_SQL}), vals AS ("
    + " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS \"column\", "
        + ("NULL::VARCHAR AS text, " + f"{c}::DOUBLE AS number" if c in ("year", "price")
           else f"{c} AS text, NULL::DOUBLE AS number")
        + " FROM kept" for c in FEATURES)
    + ") SELECT \"column\", text, number, (row_number() OVER (PARTITION BY \"column\" "
    "ORDER BY text, number) - 1)::BIGINT AS code FROM vals")

CATALOG_LABEL_ENCODE_SQL = (
    f"WITH kept AS ({CATALOG_DROP_INCOMPLETE_SQL}), d AS ({CATALOG_LABEL_DICTIONARY_SQL}) "
    "SELECT kept.line_no, "
    + ", ".join(
        f"(SELECT code FROM d WHERE d.\"column\" = '{c}' AND "
        + (f"d.number = kept.{c}::DOUBLE" if c in ("year", "price") else f"d.text = kept.{c}")
        + f") AS {c}" for c in FEATURES)
    + " FROM kept")

CATALOG_ASSIGN_IDS_SQL = (
    f"SELECT line_no, row_number() OVER (ORDER BY line_no)::BIGINT AS \"ItemID\" "
    f"FROM ({CATALOG_DROP_INCOMPLETE_SQL})")

CATALOG_PREPARE_SQL = (
    f"SELECT row_number() OVER (ORDER BY line_no)::BIGINT AS \"ItemID\", "
    + ", ".join(FEATURES) + f" FROM ({CATALOG_LABEL_ENCODE_SQL})")

CATALOG_PREVIEW_SQL = f"SELECT * FROM ({CATALOG_PREPARE_SQL}) WHERE \"ItemID\" <= 5"

CATALOG_VALUE_COUNTS_SQL = (
    f"WITH kept AS ({CATALOG_DROP_INCOMPLETE_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value, count(*)::BIGINT AS n FROM kept GROUP BY {c}"
        for c in CATEGORICAL))

CATALOG_GENDER_AGE_CROSSTAB_SQL = (
    f"SELECT gender, \"ageGroup\", count(*)::BIGINT AS n FROM ({CATALOG_DROP_INCOMPLETE_SQL}) "
    "GROUP BY gender, \"ageGroup\"")
