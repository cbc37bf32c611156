"""Linking a supplied roster of service members to person keys.

The roster carries up to three agency ids per row (health id, welfare id, welfare
number). It is deduplicated, profiled, checked for ids that point at several
partners, linked to persons through the concordance and the welfare number table,
and the trustworthy links are kept with a quality label.

Null ids never join: rows are joined once per id that they hold, and what was found is
gathered again by row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add, and_, mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions import flag
from cohortkit.sources.sinks import checkpointed

ID_COLUMNS = ("health_id", "welfare_id", "welfare_nbr")
ROSTER_COLUMNS = ID_COLUMNS + ("branch", "intake_year")
# Short names of the id columns in partner-count column names.
SHORT = {"health_id": "health", "welfare_id": "welfare", "welfare_nbr": "nbr"}
PARTNER_COLUMNS = ("welfare_to_health", "welfare_to_nbr", "health_to_welfare", "health_to_nbr",
                   "nbr_to_health", "nbr_to_welfare")
RESOLVE_COLUMNS = (ROSTER_COLUMNS + PARTNER_COLUMNS
                   + ("bad_id_flag", "person_health", "person_welfare", "person_nbr",
                      "n_agency_ids", "n_failures_to_link", "n_linked_ids",
                      "n_distinct_persons"))
COMPLETENESS_PATTERNS = (
    ("Rows identified only by welfare_nbr", (False, False, True)),
    ("Rows identified only by welfare_id", (False, True, False)),
    ("Rows identified only by health_id", (True, False, False)),
    ("Rows identified by welfare_nbr and welfare_id", (False, True, True)),
    ("Rows identified by welfare_nbr and health_id", (True, False, True)),
    ("Rows identified by welfare_id and health_id", (True, True, False)),
    ("Rows identified by all three", (True, True, True)),
)


def dedupe_roster(roster: DataFrame) -> DataFrame:
    """Distinct roster rows over all columns, NULLs comparing equal."""
    return roster.select(*ROSTER_COLUMNS).distinct()


def duplicate_audit(roster: DataFrame) -> DataFrame:
    """Two rows: the number of roster rows and the number of distinct rows."""
    groups = roster.groupBy(*ROSTER_COLUMNS).count()
    totals = groups.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("rows"),
                        F.count("*").alias("distinct_rows"))
    return totals.select(F.inline(F.array(
        F.struct(F.lit("Count of rows").alias("kind"), F.col("rows").alias("n")),
        F.struct(F.lit("Count of distinct rows").alias("kind"),
                 F.col("distinct_rows").alias("n")))))


def duplicate_rows(roster: DataFrame, ids: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Every row whose id combination occurs more than once (NULL matching NULL), with
    the combination's row count ``n``.

    Counted by aggregation and joined back on null-safe equality, so a very common
    combination is reduced map-side rather than buffered in one window.
    """
    counts = (roster.groupBy(*ids).agg(F.count("*").alias("n")).filter(F.col("n") > 1)
              .select(*[F.col(c).alias(f"_k_{c}") for c in ids], "n"))
    cond = [roster[c].eqNullSafe(counts[f"_k_{c}"]) for c in ids]
    return roster.join(counts, cond, "inner").select(*roster.columns, "n")


def id_completeness(dedup: DataFrame) -> DataFrame:
    """Rows per pattern of present ids; all seven non-empty patterns, zeros included."""
    present = [F.col(c).isNotNull() for c in ID_COLUMNS]

    def matches(pattern: tuple[bool, bool, bool]) -> Column:
        cond = None
        for p, has in zip(present, pattern):
            term = p if has else ~p
            cond = term if cond is None else cond & term
        return cond

    counts = dedup.agg(*[F.count(F.when(matches(pat), 1)).alias(f"p{i}")
                         for i, (_, pat) in enumerate(COMPLETENESS_PATTERNS)])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(label).alias("group_label"), F.col(f"p{i}").alias("n"))
        for i, (label, _) in enumerate(COMPLETENESS_PATTERNS)])))


def _by_id(rows: DataFrame) -> DataFrame:
    """One row per id that a roster row holds: the whole row as ``row``, the id's column and
    its value."""
    ids = F.array(*[F.struct(F.lit(c).alias("id_column"), F.col(c).alias("id_value"))
                    for c in ID_COLUMNS])
    return rows.select(F.struct(*rows.columns).alias("row"),
                       F.inline(F.filter(ids, lambda i: i["id_value"].isNotNull())))


def _others(column: str) -> list[str]:
    return [c for c in ID_COLUMNS if c != column]


def _partner_counts(held: DataFrame) -> DataFrame:
    """Per id: how many values of the first and of the second other id column it occurs with."""
    def other(i: int) -> Column:
        return F.coalesce(*[F.when(F.col("id_column") == c, F.col(f"row.{_others(c)[i]}"))
                            for c in ID_COLUMNS])
    return held.groupBy("id_column", "id_value").agg(
        F.count_distinct(other(0)).alias("n_first"), F.count_distinct(other(1)).alias("n_second"))


def id_conflicts(dedup: DataFrame) -> DataFrame:
    """Ids paired with more than one value of another id column."""
    return _partner_counts(_by_id(dedup)).filter((F.col("n_first") > 1) | (F.col("n_second") > 1))


def _left_join_in_parts(df: DataFrame, right: DataFrame, key: str,
                        added: Sequence[str]) -> DataFrame:
    """Left join on ``key`` written as matched plus unmatched parts.

    Adaptive execution can split a key held by very many ``right`` rows in an inner
    join, but never on the right side of a left join. So matched rows come from an
    inner join, rows without a match from an anti join against the distinct keys of
    ``right`` (pre-aggregated, so a hot key shrinks to one row per partition), and rows
    with a NULL key pass straight through. ``df`` is checkpointed first, so the three
    parts read it from the checkpoint instead of repeating its lineage.
    """
    df = checkpointed(df)
    right = right.filter(F.col(key).isNotNull())
    nulls = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in added]
    present = df.filter(F.col(key).isNotNull())
    matched = present.join(right, key, "inner").select(*df.columns, *added)
    unmatched = (present.join(right.select(key).distinct(), key, "left_anti")
                 .select(*df.columns, *nulls))
    missing = df.filter(F.col(key).isNull()).select(*df.columns, *nulls)
    return matched.unionByName(unmatched).unionByName(missing)


def conflict_flags(dedup: DataFrame) -> DataFrame:
    """Each deduplicated row with the six partner counts of its ids (0 for a NULL id)
    and ``bad_id_flag`` = 1 when any count is 2 or more."""
    held = _by_id(dedup.select(*ROSTER_COLUMNS))
    found = held.join(_partner_counts(held), ["id_column", "id_value"]).drop("id_value")
    # Every row once more, so that those without any id stay.
    every = dedup.select(F.struct(*ROSTER_COLUMNS).alias("row"))
    counts = {f"{SHORT[c]}_to_{SHORT[other]}": F.max(F.when(F.col("id_column") == c, F.col(n)))
              for c in ID_COLUMNS for other, n in zip(_others(c), ("n_first", "n_second"))}
    flagged = found.unionByName(every, allowMissingColumns=True).groupBy("row").agg(
        *[F.coalesce(counts[c], F.lit(0)).cast("int").alias(c) for c in PARTNER_COLUMNS])
    return flagged.select("row.*", *PARTNER_COLUMNS, flag(
        F.greatest(*[F.col(c) for c in PARTNER_COLUMNS]) >= 2).alias("bad_id_flag"))


def resolve_links(flagged: DataFrame, concordance: DataFrame,
                  welfare_numbers: DataFrame) -> DataFrame:
    """Link each roster row to persons through each of its ids and count the outcome.

    ``person_health`` and ``person_welfare`` come from the concordance and
    ``person_nbr`` from the welfare number table; several matches give one row per
    combination. ``n_agency_ids`` counts present ids, ``n_failures_to_link`` those
    without a person, ``n_linked_ids`` those with one, and ``n_distinct_persons`` the
    distinct persons found. An id held by very many crosswalk rows is split across
    tasks (see :func:`_left_join_in_parts`).
    """
    routes = [("health_id", "person_health", concordance),
              ("welfare_id", "person_welfare", concordance),
              ("welfare_nbr", "person_nbr", welfare_numbers)]
    out = flagged
    for key, person, table in routes:
        right = (table.filter(F.col(key).isNotNull())
                      .select(key, F.col("person_id").alias(person)))
        out = _left_join_in_parts(out, right, key, [person])
    present = [F.col(k).isNotNull() for k, _, _ in routes]
    linked = [F.col(k).isNotNull() & F.col(p).isNotNull() for k, p, _ in routes]

    def count(conds):
        total = None
        for c in conds:
            term = F.when(c, F.lit(1)).otherwise(F.lit(0))
            total = term if total is None else total + term
        return total.cast("int")

    persons = F.array_compact(F.array(*[F.col(p) for _, p, _ in routes]))
    return out.select(
        *flagged.columns, *[p for _, p, _ in routes],
        count(present).alias("n_agency_ids"),
        (count(present) - count(linked)).alias("n_failures_to_link"),
        count(linked).alias("n_linked_ids"),
        F.size(F.array_distinct(persons)).cast("int").alias("n_distinct_persons"))


def link_quality_summary(resolved: DataFrame) -> DataFrame:
    keys = ["bad_id_flag", "n_agency_ids", "n_failures_to_link", "n_linked_ids",
            "n_distinct_persons"]
    return resolved.groupBy(*keys).agg(F.count("*").alias("n"))


def accepted_rows(flagged: DataFrame, concordance: DataFrame,
                  welfare_numbers: DataFrame) -> DataFrame:
    """The rows of :func:`resolve_links` that name exactly one person and are unflagged or
    linked on all three ids, with that person as ``person_id``.

    Only a person found through every id of a row that links at all can be its only one, so
    persons are counted per row and id, and ids held by very many persons never meet in all
    their combinations. A person held several times gives as many rows as there.
    """
    def held(table: DataFrame, *columns: str) -> DataFrame:
        ids = [F.struct(F.lit(c).alias("id_column"), F.col(c).alias("id_value")) for c in columns]
        return table.select("person_id", F.inline(F.array(*ids)))

    crosswalk = held(concordance, "health_id", "welfare_id").unionByName(
        held(welfare_numbers, "welfare_nbr")).filter(
            F.col("id_value").isNotNull() & F.col("person_id").isNotNull())
    found = (_by_id(flagged).join(crosswalk, ["id_column", "id_value"]).groupBy("row", "person_id")
             .agg(*[F.count(F.when(F.col("id_column") == c, 1)).alias(c) for c in ID_COLUMNS]))
    links = found.groupBy("row").agg(*[(F.max(c) > 0).alias(f"by_{c}") for c in ID_COLUMNS])
    agreed = found.join(links, "row").filter(reduce(
        and_, [(F.col(c) > 0) == F.col(f"by_{c}") for c in ID_COLUMNS]))
    present = reduce(add, [flag(F.col(f"row.{c}").isNotNull()) for c in ID_COLUMNS])
    linked = reduce(add, [flag(F.col(f"by_{c}")) for c in ID_COLUMNS])
    copies = reduce(mul, [F.greatest(F.col(c), F.lit(1)) for c in ID_COLUMNS]).cast("int")
    kept = agreed.filter((F.col("row.bad_id_flag") == 0) | (linked == len(ID_COLUMNS)))
    return kept.select(
        "row.*", *[F.when(F.col(f"by_{c}"), F.col("person_id")).alias(f"person_{SHORT[c]}")
                   for c in ID_COLUMNS],
        present.alias("n_agency_ids"), (present - linked).alias("n_failures_to_link"),
        linked.alias("n_linked_ids"), F.lit(1).alias("n_distinct_persons"), "person_id",
        F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")).drop("_copy")


def accept_links(flagged: DataFrame, concordance: DataFrame,
                 welfare_numbers: DataFrame) -> DataFrame:
    """Accepted rows (see :func:`accepted_rows`) with a text label of the link quality.
    Kept rows are not deduplicated."""
    label = F.concat(
        F.col("n_agency_ids").cast("string"), F.lit(" agency ids - "),
        F.when(F.col("n_failures_to_link") == 0, F.lit("all linked - "))
         .otherwise(F.lit("one or more failures to link - ")),
        F.lit("all person ids agree"),
        F.when(F.col("bad_id_flag") == 1, F.lit(" - id duplicated elsewhere")).otherwise(F.lit("")))
    return accepted_rows(flagged, concordance, welfare_numbers).select(
        "person_id", label.alias("match_quality"))


def attach_person(roster: DataFrame, concordance: DataFrame, key: str = "health_id") -> DataFrame:
    """Replace the roster's ``key`` with the person key; rows that do not link are
    dropped and a key held by two people gives two rows."""
    right = concordance.filter(F.col(key).isNotNull()).select(key, "person_id")
    kept = roster.filter(F.col(key).isNotNull())
    rest = [c for c in roster.columns if c != key]
    return kept.join(right, key, "inner").select("person_id", *rest)


def _agreement(keys: DataFrame, key_cols: Sequence[str], left_hits: DataFrame,
               right_hits: DataFrame, labels: tuple[str, str, str, str, str],
               count_col: str) -> DataFrame:
    """Label each key by how the persons reached through two routes compare.

    ``left_hits`` and ``right_hits`` hold ``key_cols`` plus ``person_id``, one row per
    person a key reaches by that route. For a key with person sets A (left) and B
    (right): 'both null' when both are empty, 'only right' / 'only left' when one is,
    'match' when A and B share a person and 'different' when some pair differs, which
    holds exactly when A and B together hold two or more persons. Only aggregations
    are used, so a key with many persons on both sides never expands into all its
    pairs. Returns the number of distinct non-NULL ``count_col`` values per label.
    """
    both_null, only_right, only_left, match, different = labels
    marker = keys.select(*key_cols, F.lit(None).cast("bigint").alias("person_id"),
                         F.lit(0).alias("in_a"), F.lit(0).alias("in_b"))
    rows = (marker
            .unionByName(left_hits.select(*key_cols, "person_id", F.lit(1).alias("in_a"),
                                          F.lit(0).alias("in_b")))
            .unionByName(right_hits.select(*key_cols, "person_id", F.lit(0).alias("in_a"),
                                           F.lit(1).alias("in_b"))))
    per_person = rows.groupBy(*key_cols, "person_id").agg(F.max("in_a").alias("in_a"),
                                                          F.max("in_b").alias("in_b"))
    per_key = per_person.groupBy(*key_cols).agg(
        F.max("in_a").alias("has_a"), F.max("in_b").alias("has_b"),
        F.max(F.col("in_a") * F.col("in_b")).alias("shared"),
        F.count("person_id").alias("n_persons"))
    has_a, has_b = F.col("has_a") == 1, F.col("has_b") == 1
    found = F.filter(F.array(
        F.when(~has_a & ~has_b, F.lit(both_null)),
        F.when(~has_a & has_b, F.lit(only_right)),
        F.when(has_a & ~has_b, F.lit(only_left)),
        F.when(has_a & has_b & (F.col("shared") == 1), F.lit(match)),
        F.when(has_a & has_b & (F.col("n_persons") >= 2), F.lit(different))),
        lambda x: x.isNotNull())
    labelled = per_key.select(count_col, F.explode(found).alias("group_label"))
    return labelled.groupBy("group_label").agg(F.count_distinct(count_col).alias("n"))


def crosswalk_agreement(roster: DataFrame, concordance: DataFrame,
                        welfare_numbers: DataFrame) -> DataFrame:
    """Whether the concordance and the welfare number table agree on the person behind
    each distinct roster welfare id (the NULL id included, counted as 0)."""
    keys = roster.select("welfare_id").distinct()
    present = keys.filter(F.col("welfare_id").isNotNull())
    left = present.join(concordance.select("welfare_id", "person_id"), "welfare_id", "inner")
    right = present.join(welfare_numbers.select("welfare_id", "person_id"), "welfare_id", "inner")
    return _agreement(keys, ["welfare_id"], left, right,
                      ("Both null", "Only welfare_numbers table", "Only concordance table",
                       "Match", "Different"), "welfare_id")


def welfare_route_agreement(dedup: DataFrame, welfare_numbers: DataFrame) -> DataFrame:
    """Whether a roster row's welfare id and welfare number lead to the same person in
    the welfare number table; counts distinct non-NULL roster welfare ids per label."""
    cols = ["welfare_id", "welfare_nbr"]
    keys = dedup.select(*cols).distinct()
    left = (keys.filter(F.col("welfare_id").isNotNull())
                .join(welfare_numbers.select("welfare_id", "person_id"), "welfare_id", "inner"))
    right = (keys.filter(F.col("welfare_nbr").isNotNull())
                 .join(welfare_numbers.select("welfare_nbr", "person_id"), "welfare_nbr", "inner"))
    return _agreement(keys, cols, left, right,
                      ("Both null", "Only welfare_nbr matches", "Only welfare_id matches",
                       "Match", "Different"), "welfare_id")
