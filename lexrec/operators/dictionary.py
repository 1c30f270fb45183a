"""The dictionary: parsing ``KEY,VALUE`` lines, rejects, conflicts and joins.

A line is upper-cased, split at commas and its trailing empty fields dropped.
It is a valid entry when two or more fields remain, which is the case exactly
when a non-empty field follows the first comma. ``pk`` and ``att`` are fields 1
and 2 stripped of U+0000..U+0020; later fields are ignored. Keys listed on
several lines stay, each with its own value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexrec.functions.text import strip_control


def _number(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c == "line_no"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its parse: ``line_no, line, valid, pk, att``.

    Lines read from a file have no ``line_no``, nor do the results then.
    """
    fields = F.split(F.upper(F.col("line")), ",")
    valid = F.exists(F.slice(fields, 2, F.size(fields)), lambda f: f != F.lit(""))
    return lines.select(
        *_number(lines),
        "line",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        strip_control(F.get(fields, 0)).alias("pk"),
        strip_control(F.get(fields, 1)).alias("att"),
    )


def entries(lines: DataFrame) -> DataFrame:
    """Valid dictionary entries: ``line_no, pk, att``."""
    return parse_lines(lines).where("valid").select(*_number(lines), "pk", "att")


def rejects(lines: DataFrame) -> DataFrame:
    """Lines that cannot be parsed into a key and a value: ``line_no, line`` as stored."""
    return parse_lines(lines).where(~F.col("valid")).select(*_number(lines), "line")


def conflicts(entries_df: DataFrame) -> DataFrame:
    """Keys on two or more valid lines: ``pk, n_lines, n_values``."""
    return (
        entries_df.groupBy("pk")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("att").alias("n_values"))
        .where(F.col("n_lines") >= 2)
    )


def join_top(top: DataFrame, entries_df: DataFrame, mode: str) -> DataFrame:
    """Attach dictionary values to a top-k table ``pk, hits`` by join mode.

    * ``none``:  ``pk, hits``.
    * ``inner``: one row per top word and dictionary line with that key. The
      top-k side holds at most k rows, so it is the side broadcast.
    * ``outer``: full outer join. A top word without a line gets ``att =
      'null'``; a dictionary line whose key is not a top word gets
      ``hits = -1``, even if the word occurs in the corpus.
    """
    if mode == "none":
        return top.select("pk", "hits")
    if mode == "inner":
        return F.broadcast(top).join(entries_df, "pk").select("pk", "hits", "att")
    if mode == "outer":
        joined = top.join(entries_df.select("pk", "att"), "pk", "full")
        return joined.select(
            "pk",
            F.coalesce(F.col("hits"), F.lit(-1).cast("long")).alias("hits"),
            F.coalesce(F.col("att"), F.lit("null")).alias("att"),
        )
    raise ValueError(f"unknown join mode {mode!r}; use 'inner', 'outer' or 'none'")
