"""Outcome, text suggestion and release rules against plain Python. All rows are made up."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from cohortkit.operators import occupation_texts as X
from cohortkit.operators import outcomes as O
from cohortkit.operators import release as R
from cohortkit.plans import analysis, cohort
from cohortkit.sources import read_table
from oracle import data_root

d = dt.date.fromisoformat


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def suggested(texts, lookup):
    """Every form against every entry."""
    key = lambda text: text.rstrip(" ").upper()
    people, coded, rows = {}, {key(raw) for raw, _ in lookup}, set()
    for person, text in texts:
        if text is not None and key(text).strip(" ") and key(text) not in coded:
            people.setdefault(key(text), set()).add(person)
    for form, who in people.items():
        near = [(edits(form, key(raw)), raw, service) for raw, service in lookup]
        near = [n for n in near if 10 * n[0] <= 3 * max(len(form), len(key(n[1])))]
        rows |= {(form, raw, n, service, len(who)) for n, raw, service in near if n == min(near)[0]}
    return rows


def test_suggestions_equal_a_full_comparison(spark):
    rng = random.Random(8)
    word = lambda n: "".join(rng.choices("abé ", k=n))
    lookup = [("SOLDIER", 1), ("SAILOR", 1), ("TAILOR", 0), ("é", 0)]
    lookup += [(w.upper(), 0) for w in {"x" + word(rng.randrange(1, 12)).strip() for _ in range(40)}]
    texts = [(1, "Solider "), (2, "solider"), (2, "SOLIDER"), (3, "Sailor"), (4, "xailor"), (5, None),
             (6, "  "), (7, ""), (8, "a" * 3_000)]
    texts += [(i, "x" + word(rng.randrange(1, 14))) for i in range(300)]
    found = X.text_suggestions(
        spark.createDataFrame(texts, "person_id int, occupation_text string"),
        spark.createDataFrame(lookup, "occ_text_raw string, service_related int"))
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == suggested(texts, lookup) and len(rows) == len(set(rows))
    assert ("SOLIDER", "SOLDIER", 2, 1, 2) in rows
    assert {r[1] for r in rows if r[0] == "XAILOR"} == {"SAILOR", "TAILOR"}


def test_suggestions_on_the_tables(spark):
    for size in ("sf0.001", "odd"):
        root = data_root(size)
        roles = cohort.registration_roles(spark, root).select("person_id", "occupation_text")
        stays = read_table(spark, root, "occupation_records").filter("source = 'hospital'")
        texts = roles.unionByName(stays.select("person_id", "occupation_text")).collect()
        lookup = read_table(spark, root, "occupation_lookup").select(
            "occ_text_raw", "service_related").collect()
        texts = [t for t in texts if len(t[1] or "") < 100]  # no entry is near a longer one
        assert max(len(raw) for raw, _ in lookup) < 60
        found = {tuple(r) for r in cohort.occupation_text_suggestions(spark, root).collect()}
        assert found == suggested(map(tuple, texts), list(map(tuple, lookup)))


def test_days_count_once_within_each_year(spark):
    people = spark.createDataFrame([(1, 2019, 1), (1, 2021, 0), (2, 2019, None)],
                                   "person_id bigint, year int, status int")
    payroll = spark.createDataFrame(
        [(1, 7, d("2019-03-31"), 100, dt.datetime(2019, 4, 1)), (1, 7, d("2019-03-31"), 90, dt.datetime(2019, 5, 1)),
         (1, 7, d("2019-03-31"), 80, dt.datetime(2019, 5, 1)), (1, 8, d("2019-03-31"), 5, dt.datetime(2019, 4, 1)),
         (1, 8, d("2019-04-30"), 6, dt.datetime(2019, 5, 1)), (1, 7, d("2020-04-30"), 50, dt.datetime(2020, 5, 1))],
        "person_id bigint, employer_id bigint, period_date date, gross_amt int, received_ts timestamp")
    payroll = payroll.withColumn("gross_amt", F.col("gross_amt").cast("decimal(18,2)"))
    benefits = spark.createDataFrame(
        [(1, 1, "603", d("2018-12-20"), d("2019-01-10")), (1, 1, "603", d("2019-01-05"), d("2019-01-12")),
         (1, 1, "181 ", d("2019-01-01"), d("2019-12-31")), (1, 2, "202", d("2019-01-01"), d("2019-12-31")),
         (1, 1, "603", d("2020-12-31"), d("9999-12-31")), (1, 1, "603", d("2019-05-01"), None)],
        "person_id bigint, tier int, serv_code string, start_date date, end_date date")
    records = spark.createDataFrame(
        [(1, "hospital", d("2019-03-04"), d("2019-03-06")), (1, "hospital", d("2019-03-08"), d("2019-03-07")),
         (1, "injury_claim", d("2021-12-31"), None), (1, "injury_claim", d("2021-12-31"), None),
         (1, "injury_claim", d("2021-01-01"), None), (1, "journey", d("2021-01-02"), None)],
        "person_id bigint, source string, start_date date, end_date date")
    found = {(r.person_id, r.year): tuple(r)[2:] for r in O.outcome_indicators(
        people, payroll, benefits, records).collect()}
    assert found == {(1, 2019): (1, 96, 2, 12, 3, 0), (1, 2021): (0, 0, 0, 365, 0, 2),
                     (2, 2019): (None, 0, 0, 0, 0, 0)}


def test_released_counts_are_protected_and_repeatable(spark):
    rows = spark.range(30_000).selectExpr("id AS key", "CAST(NULL AS string) AS other", "id % 12 AS n")
    release = lambda df: {r.key: (r.suppressed, r.n) for r in R.release_table({"a": (df, "n")}).collect()}
    first = release(rows)
    assert release(rows.repartition(7)) == first
    for key, (suppressed, n) in first.items():
        true = key % 12
        assert (suppressed, n is None) == (int(true < 6), true < 6)
        assert n is None or (n % 3 == 0 and abs(n - true) <= 2 and (true % 3 or n == true))
    nearer = [abs(n - key % 12) == 1 for key, (_, n) in first.items() if n is not None and key % 3]
    assert abs(sum(nearer) / len(nearer) - 2 / 3) < 0.02


def test_builds_replace_their_tables(spark, scratch):
    root = data_root("sf0.001")
    for build in (lambda: analysis.build_outcome_indicators(spark, root, scratch),
                  lambda: analysis.build_report_release(
                      spark, scratch, spark.createDataFrame([(1, "a", "b", 7)], "res_pop_2021 int, col1 string, val1 string, n bigint"),
                      analysis.group_comparison_report(spark, root))):
        first = sorted(map(str, build().collect()))
        assert sorted(map(str, build().collect())) == first
    assert sorted(os.listdir(scratch)) == ["outcome_indicators", "report_release"]
    assert "share" not in spark.read.parquet(scratch + "/report_release").columns
    released = spark.read.parquet(scratch + "/report_release")
    assert released.filter(F.col("suppressed") == 1).filter(F.col("n").isNotNull()).count() == 0
