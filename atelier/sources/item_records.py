"""Parse encoded item records (one JSON object per line) into feature maps.

Each line is parsed once into Spark's VARIANT type, so the JSON type of every
value is known without Python: ``ItemID`` must be a JSON integer or a string of
ASCII digits, and every other key is a feature whose value must be a JSON
number. Lines that fail are kept aside with one reason; the job never fails on
a bad line. When several acceptable lines share an item id, the lowest line
number wins, chosen with a partial aggregate so a repeated id never lands all
its lines in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from atelier.operators.joins import broadcast_if_small, part_count
from atelier.session import stored

ID_KEY = "ItemID"
LINES_PER_TASK = 20_000

# Reasons for setting a line aside, in priority order: the first that applies wins.
REJECT_REASONS = ("malformed", "no_id", "bad_id", "no_features", "bad_value", "duplicate_id")

_NUMBER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"
_INTEGER_TYPE = r"^(BIGINT|INT|SMALLINT|TINYINT)$"
_JSON_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


@dataclass
class ParsedItems:
    """Accepted items as one row per item and the lines set aside.

    The classified lines and the accepted items are each stored in the
    shared folder on first use: every job reads the parsed catalogue
    several times (validation, vectors, candidates), and the JSON of a line is
    then parsed exactly once.
    """

    lines: DataFrame
    _classified: DataFrame | None = field(default=None, repr=False)
    _items: DataFrame | None = field(default=None, repr=False)

    @property
    def classified(self) -> DataFrame:
        if self._classified is None:
            self._classified = stored(classify_lines(self.lines))
        return self._classified

    @property
    def acceptable(self) -> DataFrame:
        """Every line that passes all checks but the duplicate one."""
        return self.classified.where(F.col("reason").isNull()).select("line_no", "item_id", "features")

    @property
    def items(self) -> DataFrame:
        """``item_id, features, line_no``: the lowest acceptable line per item id."""
        if self._items is None:
            acceptable = self.acceptable.where("line_no is not null")
            repeated = acceptable.select("item_id", "line_no").groupBy("item_id").agg(
                F.min("line_no").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
            # only repeated ids are looked up: the features of the others aren't moved
            self._items = stored(acceptable.join(broadcast_if_small(stored(repeated)), "item_id", "left")
                                 .where("_first is null or line_no = _first").select("item_id", "features", "line_no"))
        return self._items

    @property
    def rejects(self) -> DataFrame:
        """``line_no, line, reason`` for every line that is not counted."""
        hard = self.classified.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")
        dup = (self.classified.where(F.col("reason").isNull())
               .join(self.items.select("line_no"), "line_no", "left_anti")
               .select("line_no", "line", F.lit("duplicate_id").alias("reason")))
        return hard.unionByName(dup)

    def cells(self) -> DataFrame:
        """One row per (item, feature): the long layout of the accepted items."""
        return self.items.select(
            "item_id", F.explode("features").alias("feature", "value"))


def classify_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """``line_no, line, item_id, reason, features`` for every line (reason null when
    acceptable), and the columns to ``keep``."""
    trimmed = F.regexp_replace(F.col("line"), _JSON_BLANKS, "")
    parsed = lines.select(
        *keep, "line_no", "line", trimmed.alias("_trim"),
        F.expr("try_parse_json(line)").alias("_v"),
        # the parser ignores what follows a value; where a brace closes before the
        # end, brackets of both kinds tell if the line is one value and nothing else
        F.when(F.instr(trimmed, "}") == F.length(trimmed), True).otherwise(
            F.expr("try_parse_json(concat('[', line, ']'))").isNotNull()
            & F.expr("try_parse_json(concat('{\"v\":', line, '}'))").isNotNull()).alias("_single"))
    is_object = (
        F.col("_v").isNotNull() & F.col("_single")
        & F.expr("schema_of_variant(_v)").startswith("OBJECT")
        & F.col("_trim").startswith("{") & F.col("_trim").endswith("}"))
    obj = parsed.select(
        *keep, "line_no", "line", is_object.alias("_obj"),
        F.when(is_object, F.expr("try_variant_get(_v, '$', 'map<string,variant>')")).alias("_m"))
    id_value = F.try_element_at(F.col("_m"), F.lit(ID_KEY))
    id_type = F.expr(f"schema_of_variant(try_element_at(_m, '{ID_KEY}'))")
    id_text = F.expr(f"try_variant_get(try_element_at(_m, '{ID_KEY}'), '$', 'string')")
    item_id = (
        F.when(id_type.rlike(_INTEGER_TYPE),
               F.expr(f"try_variant_get(try_element_at(_m, '{ID_KEY}'), '$', 'bigint')"))
        .when((id_type == "STRING") & id_text.rlike(r"^[0-9]+\z"),
              F.expr(f"try_cast(try_variant_get(try_element_at(_m, '{ID_KEY}'), '$', 'string') as bigint)")))
    features = F.map_filter(F.col("_m"), lambda k, v: k != F.lit(ID_KEY))
    typed = obj.select(
        *keep, "line_no", "line", "_obj",
        id_value.isNotNull().alias("_has_id"),
        item_id.alias("item_id"),
        features.alias("_f"))
    bad_value = F.exists(
        F.map_values(F.col("_f")),
        lambda v: ~F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPE), F.lit(False)))
    reason = (
        F.when(~F.col("_obj"), F.lit("malformed"))
        .when(~F.col("_has_id"), F.lit("no_id"))
        .when(F.col("item_id").isNull(), F.lit("bad_id"))
        .when(F.size("_f") == 0, F.lit("no_features"))
        .when(bad_value, F.lit("bad_value")))
    return typed.select(
        *keep, "line_no", "line", "item_id", reason.alias("reason"),
        F.when(reason.isNull(), F.transform_values(
            F.col("_f"), lambda k, v: F.try_variant_get(v, "$", "double"))).alias("features"))


def parse_item_lines(lines: DataFrame) -> ParsedItems:
    """Classify item record lines (``line_no long, line string``); the parsed
    views are built lazily (see :class:`ParsedItems`)."""
    return ParsedItems(lines=lines)


def item_id_conflicts(parsed: ParsedItems) -> DataFrame:
    """Item ids held by two or more acceptable lines, and whether those lines agree.

    Lines agree when they hold the same set of (feature, value) pairs; the
    feature map of a line is keyed in sorted order, so equal sets give equal
    maps, and comparing the smallest and largest rendering of the map per id
    decides agreement with partial aggregates only.
    """
    acc = parsed.acceptable.select(
        "item_id", "line_no", F.to_json(F.map_entries("features")).alias("_j"))
    return (acc.groupBy("item_id")
            .agg(F.count("*").alias("n_lines"), F.min("line_no").alias("kept_line_no"),
                 F.min("_j").alias("_lo"), F.max("_j").alias("_hi"))
            .where(F.col("n_lines") >= 2)
            .select("item_id", "n_lines", "kept_line_no",
                    (F.col("_lo") == F.col("_hi")).alias("identical")))


def read_item_lines(spark, path: str) -> DataFrame:
    """Read item record lines from a parquet table with ``line_no`` and ``line``."""
    lines = spark.read.parquet(path).select("line_no", "line")
    return lines.repartition(part_count(lines, LINES_PER_TASK))    # a file of few bytes holds many lines to parse


def read_item_text(spark, path: str) -> DataFrame:
    """Read item records from a folder of JSON-lines text files.

    Line numbers are unique and increase within each file; they only serve to
    choose among repeated item ids, which the files this library writes never
    hold.
    """
    raw = spark.read.text(path).select(
        F.col("value").alias("line"), F.monotonically_increasing_id().alias("line_no"))
    return raw.select("line_no", "line")


def accepted_items(spark, data_dir: str) -> ParsedItems:
    from atelier.sources.tables import table_path
    return parse_item_lines(read_item_lines(spark, table_path(data_dir, "item_records")))

