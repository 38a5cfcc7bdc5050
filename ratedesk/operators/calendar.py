"""Which of many overlapping offers is in force on each day, as date intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratedesk.session import staged


def in_force(offers: DataFrame, group: list[str], rank: list[str], value: list[str], few: int = 64) -> DataFrame:
    """Per group, the fewest intervals ``valid_from`` to ``valid_to`` with one value each.

    Offers hold from ``effective_date`` to ``expiry_date``, both inclusive. Of
    those valid on a day, the one with the largest ``rank`` counts. Days without
    an offer lie in no interval, and equal values (nulls equal) that follow each
    other are one interval.

    A group of up to ``few`` offers is settled from one list. In larger ones a
    validity period is cut into blocks of 1, 2, 4, ... days that start at
    multiples of their length, about two per length. The best offer of each block
    is one map-side combined aggregate, and a day's offer is the best among the
    few blocks that hold it. So a group of any size spreads over many tasks; only
    the days on which something starts or ends are put in order.
    """
    best = F.struct(*rank, F.struct(*value).alias("value")).alias("best")
    start, end = F.unix_date("effective_date").alias("_a"), (F.unix_date("expiry_date") + 1).alias("_e")
    offers = staged(offers.select(*group, start, end, best).filter("_a < _e"), "offers")
    # Groups are counted by a hash: two that share one are at worst cut into blocks needlessly.
    hashed = offers.withColumn("_group", F.xxhash64(*group))
    large = staged(hashed.groupBy("_group").count().filter(F.col("count") > few).select("_group"), "large-groups")
    small = _listed(hashed.join(large, "_group", "left_anti").drop("_group"), group)
    return _runs(small, group).union(_runs(_cut(hashed.join(large, "_group", "left_semi").drop("_group"), group), group))


def _listed(offers: DataFrame, group: list[str]) -> DataFrame:
    """The best offer of each day on which one starts or ends, from one list per group."""
    lists = offers.groupBy(*group).agg(F.collect_list(F.struct("_a", "_e", "best")).alias("_offers"))
    days = lists.select(*group, "_offers", F.explode(F.expr("array_distinct(flatten(transform(_offers, o -> array(o._a, o._e))))")).alias("_day"))
    return days.select(*group, "_day", F.expr("array_max(filter(_offers, o -> o._a <= _day and _day < o._e).best)").alias("best"))


def _cut(offers: DataFrame, group: list[str]) -> DataFrame:
    """The same from the blocks of days that the validity periods consist of."""
    periods = staged(offers.groupBy(*group, "_a", "_e").agg(F.max("best").alias("best")), "periods")
    longest = periods.agg(F.max(F.expr("_e - _a"))).first()[0] or 1
    levels = F.sequence(F.lit(0), F.lit(longest.bit_length()))
    first, end = "shiftright(_a + shiftleft(1, _level) - 1, _level)", "shiftright(_e, _level)"
    ends = F.expr(f"array(if({first} & 1 = 1, {first}, null), if({end} & 1 = 1, {end} - 1, null))")
    blocks = periods.withColumn("_level", F.explode(levels)).filter(F.expr(f"{first} < {end}"))
    blocks = blocks.select(*group, "best", "_level", F.explode(ends).alias("_block")).filter("_block is not null")
    blocks = blocks.groupBy(*group, "_level", "_block").agg(F.max("best").alias("best"))

    days = periods.select(*group, F.explode(F.array("_a", "_e")).alias("_day")).distinct()
    held = days.withColumn("_level", F.explode(levels)).withColumn("_block", F.expr("shiftright(_day, _level)"))
    return held.join(blocks, [*group, "_level", "_block"], "left").groupBy(*group, "_day").agg(F.max("best").alias("best"))


def _runs(chosen: DataFrame, group: list[str]) -> DataFrame:
    """Intervals of equal value from the best offer of each day on which it may change."""
    in_order = Window.partitionBy(*group).orderBy("_day")
    steps = chosen.select(*group, "_day", F.col("best.value").alias("value"), F.lag("best.value").over(in_order).alias("_before"))
    steps = steps.filter(~F.col("value").eqNullSafe(F.col("_before")))
    until = F.date_from_unix_date(F.lead("_day").over(in_order) - 1).alias("valid_to")
    runs = steps.select(*group, F.date_from_unix_date("_day").alias("valid_from"), until, "value")
    return runs.filter("value is not null").select(*group, "valid_from", "valid_to", "value.*")
