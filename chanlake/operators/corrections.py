"""What corrected deliveries changed against the ones they replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions import is_number_literal
from chanlake.operators.ranking import latest_per_key
from chanlake.operators.silver import channel_key_text
from chanlake.schemas import BRONZE_TYPES, NOTES

CELLS = [*BRONZE_TYPES, (NOTES, "string")]


def replacements(files: DataFrame) -> DataFrame:
    """Each delivery (``file_id``) with the one directly before it of the same day and name."""
    order = Window.partitionBy("snapshot_date", "file_name").orderBy("arrived_at", "file_id")
    return files.select("file_id", "snapshot_date", "file_name", F.lag("file_id").over(order).alias(
        "replaced_file_id")).where("replaced_file_id is not null")


def _number(text: Column, kind: str = "double") -> Column:
    return F.when(is_number_literal(F.trim(text)), text.try_cast(kind))


def _same(old: Column, new: Column, kind: str) -> Column:
    """Whether two cells are equal: as text, or as numbers in a column of numbers. Doubles
    tell small numbers apart, and decimals long ones."""
    if kind == "string":
        return old.eqNullSafe(new)
    return old.eqNullSafe(new) | F.coalesce(
        (_number(old) == _number(new))
        & _number(old, "decimal(38,6)").eqNullSafe(_number(new, "decimal(38,6)")), F.lit(False))


def _channels(records: DataFrame, name: str) -> DataFrame:
    """One record per delivery and channel, its cells in the struct ``name``: the one of
    lowest rank, missing and unreadable ranks first, then the earliest in the file."""
    named = records.select("file_id", channel_key_text().alias("channel"), "record_index",
                           F.struct(*[c for c, _ in CELLS]).alias(name)).where("channel <> ''")
    return latest_per_key(named, ["file_id", "channel"], [
        _number(F.col(name)["rank"]).asc_nulls_first(), F.col("record_index")]).drop("record_index")


def correction_report(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """A row for each channel that a correction added or removed, and for each cell it changed.

    ``pairs`` comes from ``replacements`` and ``records`` are the cleaned records of the
    deliveries in it. Numbers compare by value, so '2006.0' equals '2006'.
    """
    new = _channels(records, "new").join(pairs.select("file_id"), "file_id")
    old = _channels(records, "old").withColumnRenamed("file_id", "replaced_file_id").join(
        pairs.select("file_id", "replaced_file_id"), "replaced_file_id").drop("replaced_file_id")
    both = new.join(old, ["file_id", "channel"], "full")
    row = lambda change, *cells: F.struct(F.lit(change).alias("change"), *[
        c.cast("string").alias(n) for c, n in zip(cells or [F.lit(None)] * 3,
                                                  ("column_name", "old_value", "new_value"))])
    changed = F.filter(F.array(*[
        F.when(~_same(F.col("old")[c], F.col("new")[c], kind),
               row("changed", F.lit(c), F.col("old")[c], F.col("new")[c])) for c, kind in CELLS]),
        lambda cell: cell.isNotNull())
    changes = (F.when(F.col("old").isNull(), F.array(row("added")))
               .when(F.col("new").isNull(), F.array(row("removed"))).otherwise(changed))
    return both.select("file_id", "channel", F.inline(changes)).join(pairs, "file_id").select(
        "file_id", "replaced_file_id", "snapshot_date", "file_name", "channel", "change",
        "column_name", "old_value", "new_value")
