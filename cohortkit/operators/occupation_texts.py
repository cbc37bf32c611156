"""How free-text occupations meet the hand-coded lookup: what strict comparison would lose, and
which entries a missing text was probably meant to be."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit import presets as P
from cohortkit.functions import text_key


def text_match_sensitivity(evidence: DataFrame, lookup: DataFrame, others: DataFrame,
                           tags: Mapping[str, str] = P.REGISTRATION_SOURCE_TAGS) -> DataFrame:
    """Per source of ``evidence`` (rows of ``text_evidence``): the people it finds, those whose
    text equals a service-related lookup entry in every character, and those who would be
    found by nothing if only such texts counted.

    ``others`` holds the ``person_id`` of everyone whom other records find; repeats are fine.
    """
    texts = (lookup.filter(F.col("service_related") == 1)
             .select(F.col("occ_text_raw").alias("occ_code"), F.lit(1).alias("exact")).distinct())
    rows = (evidence.select("person_id", "source", "occ_code").join(texts, "occ_code", "left")
            .select("person_id", "source", F.coalesce("exact", F.lit(0)).alias("exact"))
            .unionByName(others.select("person_id", F.lit(None).cast("string").alias("source"),
                                       F.lit(1).alias("exact"))))
    of = {s: F.when(F.col("source") == s, F.col("exact")) for s in tags.values()}
    people = rows.groupBy("person_id").agg(F.max("exact").alias("kept"),
                                           *[F.max(exact).alias(s) for s, exact in of.items()])
    counts = people.agg(*[F.count_if(cond).alias(f"{name}_{s}") for s in of for name, cond in (
        ("people", F.col(s).isNotNull()), ("exact", F.col(s) == 1),
        ("lost", F.col(s).isNotNull() & (F.col("kept") == 0)))])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(s).alias("source"), *[F.col(f"{name}_{s}").alias(f"n_{name}")
                                             for name in ("people", "exact", "lost")]) for s in of])))


def text_suggestions(texts: DataFrame, lookup: DataFrame, per_ten: int = 3) -> DataFrame:
    """The lookup entries closest to each occupation text that the lookup lacks, by the number
    of characters to insert, delete or replace.

    At most ``per_ten`` of ten characters of the longer text may differ. Ties all stay; letter
    case and trailing blanks don't matter. Texts are reduced to distinct forms with their number
    of people. Each form meets, as one array, the entries whose length is close enough, so
    forms are never multiplied by the lookup.
    """
    entry = lookup.select(text_key("occ_text_raw").alias("form"),
                          F.col("occ_text_raw").alias("suggestion"), "service_related")
    size = F.char_length("form")
    forms = (texts.select(text_key("occupation_text").alias("form"), "person_id")
             .filter(F.trim("form") != "").join(entry.select("form"), "form", "left_anti")
             .groupBy("form").agg(F.count_distinct("person_id").alias("n_people")))
    shortest = F.ceil(size * (10 - per_ten) / 10).cast("int")
    longest = F.floor(size * 10 / (10 - per_ten)).cast("int")
    by_size = (entry.filter(size > 0)
               .select(F.struct("form", "suggestion", "service_related").alias("entry"),
                       F.explode(F.sequence(shortest, longest)).alias("size"))
               .groupBy("size").agg(F.collect_list("entry").alias("entries")))
    compared = forms.join(by_size, size == F.col("size")).select("form", "n_people", F.transform(
        "entries", lambda e: F.struct(
            F.levenshtein("form", e["form"]).alias("distance"), e["suggestion"].alias("suggestion"),
            e["service_related"].alias("service_related"),
            F.greatest(size, F.char_length(e["form"])).alias("longer"))).alias("found"))
    near = compared.select("form", "n_people", F.filter(
        "found", lambda e: e["distance"] * 10 <= e["longer"] * per_ten).alias("near"))
    least = F.array_min(F.transform("near", lambda e: e["distance"]))
    closest = near.select("form", "n_people", F.explode(F.filter(
        "near", lambda e: e["distance"] == least)).alias("e"))
    return closest.select(F.col("form").alias("occupation_text"), "e.suggestion", "e.distance",
                          "e.service_related", "n_people")
