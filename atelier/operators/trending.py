"""Daily lists of the items that most shoppers are rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from atelier.operators.joins import part_count

DAY_SECONDS = 86_400
EVENTS_PER_TASK = 250_000     # each counts for several days


def trending(events: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """The ``k`` items that the most different shoppers rated in the ``days`` up to each day.

    ``events``: ``user_id``, ``item_id``, ``rating`` and ``event_time``, each event once;
    those without a time are left out. Days are UTC; a day without events has no list.
    Equally popular items come in order of ``item_id``. Returns ``day``, ``rank``,
    ``item_id``, ``n_shoppers``, ``n_ratings`` and ``mean_rating``.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / DAY_SECONDS).cast("int"))
    timed = events.filter("event_time is not null").withColumn("day", day)
    # all days of a shopper's ratings of an item lie in one part, which counts them without moving them again
    daily = timed.repartition(part_count(timed, EVENTS_PER_TASK), "item_id", "user_id").groupBy("day", "item_id", "user_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total"))
    # a shopper counts once for an item, however many of the days they rated it on
    by_shopper = (daily.withColumn("day", F.explode(F.sequence("day", F.date_add("day", days - 1))))
                  .join(F.broadcast(timed.select("day").distinct()), "day", "left_semi")    # a row for each day
                  .groupBy("day", "item_id", "user_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    by_item = by_shopper.groupBy("day", "item_id").agg(
        F.count("*").alias("n_shoppers"), F.sum("n").alias("n_ratings"), F.sum("total").alias("total"))
    order = Window.partitionBy("day").orderBy(F.desc("n_shoppers"), "item_id")
    return by_item.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "day", F.col("rank").cast("long").alias("rank"), "item_id", "n_shoppers", "n_ratings",
        (F.col("total") / F.col("n_ratings")).alias("mean_rating"))
