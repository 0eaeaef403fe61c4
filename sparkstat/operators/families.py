"""Families of strings that differ only by single misread characters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkstat.operators.components import components
from sparkstat.session import materialize


def spelling_families(items: DataFrame, group: str, id_col: str, value: str) -> DataFrame:
    """Add each string's ``family``, the smallest id in it, and ``corrected``, its most frequent spelling.

    Strings of one group are linked if they are equally long and differ in at most one character;
    a family is all that is linked directly or through others. Two such strings are the same
    without the character at the differing position, so they meet under that shorter string and
    no pairs are compared. A meeting place holds at most one distinct string per character, even
    in a group with most of the rows. Ties between spellings go to the first in code point order.
    Rows without a string or a group are left out.
    """
    spellings = materialize(items.where(F.col(value).isNotNull()).groupBy(group, value).agg(
        F.min(id_col).alias("_node"), F.count(F.lit(1)).alias("_n")))
    length = F.char_length(value)
    gaps = spellings.where(length > 0).select(group, value, "_node", F.explode(F.sequence(F.lit(1), length)).alias("_gap"))
    before, after = F.substr(value, F.lit(1), F.col("_gap") - 1), F.substr(value, F.col("_gap") + 1)
    meeting = Window.partitionBy(group, "_gap", "_before", "_after")
    links = gaps.select(group, "_node", "_gap", before.alias("_before"), after.alias("_after")).select(
        "_node", F.min("_node").over(meeting).alias("_first")).where("_node != _first")
    linked = components(links, "_node", "_first")
    member = spellings.join(linked, F.col("_node") == F.col("node"), "left").select(
        group, value, "_n", F.coalesce("component", "_node").alias("family"))
    usual = member.groupBy("family").agg(F.min(F.struct(-F.col("_n"), value))[value].alias("corrected"))
    return items.join(member.join(usual, "family"), [group, value]).select(group, id_col, value, "family", "corrected")
