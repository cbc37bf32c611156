"""Counts in a form that may leave a secure environment."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE = 3
LEAST_SHOWN = 6


def rounded(count: Column, draw: Column, base: int = BASE) -> Column:
    """``count`` rounded to a multiple of ``base`` at random: to each neighbouring multiple the
    more often the nearer it is, so that the mean is right. ``draw`` is a random integer."""
    over = F.pmod(count, F.lit(base))
    return count - over + F.when(F.pmod(draw, F.lit(base)) < over, F.lit(base)).otherwise(F.lit(0))


def release_table(reports: Mapping[str, tuple[DataFrame, str]], base: int = BASE,
                  least_shown: int = LEAST_SHOWN, seed: int = 0) -> DataFrame:
    """The rows of all reports with their counts as ``n``, rounded at random and NULL below
    ``least_shown``, which ``suppressed`` marks.

    ``reports`` gives each report's rows, which hold its keys and one count, and the count's
    column. The draw is a hash of ``seed``, the report's name and the row's keys: reruns give
    every row the same number, so repeating them does not reveal the count.
    """
    parts = []
    for name, (rows, count) in reports.items():
        keys = [c for c in rows.columns if c != count]
        # A NULL key leaves a hash as it is, so nulls are written out.
        shown = [F.coalesce(F.col(k).cast("string"), F.lit("\0")) for k in keys]
        draw = F.xxhash64(F.lit(seed), F.lit(name), *shown)
        hidden = F.col(count) < least_shown
        parts.append(rows.select(
            F.lit(name).alias("report"), *keys, hidden.cast("int").alias("suppressed"),
            F.when(~hidden, rounded(F.col(count).cast("bigint"), draw, base)).alias("n")))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part, allowMissingColumns=True)
    return result
