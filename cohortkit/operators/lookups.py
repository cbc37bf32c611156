"""Intake checks for hand-coded lookups before other jobs use them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import text_key


def validate_lookup(lookup: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an occupation lookup into valid rows and quarantined rows with a reason.

    A row is valid when its text is present and not blank, ``service_related`` is 0 or
    1, ``ex_service`` is 0, 1 or NULL, and no other row has the same text ignoring case
    and trailing blanks (both rows of a collision are quarantined). Collisions are
    counted with an aggregation joined back on the text key.
    """
    cols = lookup.columns
    keyed = lookup.withColumn("_key", text_key("occ_text_raw"))
    counts = keyed.groupBy("_key").agg(F.count("*").alias("_n"))
    checked = keyed.join(counts, keyed["_key"].eqNullSafe(counts["_key"]), "left") \
                   .drop(counts["_key"])
    text = F.col("occ_text_raw")
    reason = (F.when(text.isNull(), F.lit("missing text"))
               .when(F.trim(text) == "", F.lit("blank text"))
               .when(~F.coalesce(F.col("service_related").isin(0, 1), F.lit(False)),
                     F.lit("service_related not 0 or 1"))
               .when(F.col("ex_service").isNotNull() & ~F.col("ex_service").isin(0, 1),
                     F.lit("ex_service not 0, 1 or null"))
               .when(F.col("_n") > 1, F.lit("text collides with another row")))
    judged = checked.withColumn("reason", reason)
    valid = judged.filter(F.col("reason").isNull()).select(*cols)
    quarantine = judged.filter(F.col("reason").isNotNull()).select(*cols, "reason")
    return valid, quarantine
