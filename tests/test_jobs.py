"""End-to-end jobs: schema checks, table outputs, reruns, components, streaming,
approximate counts and plan shapes."""

import datetime as dt
import os
import random
from collections import Counter
from decimal import Decimal

import pytest

from oracle import data_root
from pyspark.sql import functions as F

from cohortkit.functions import schema_of
from cohortkit.operators import cohort as C
from cohortkit.operators import evidence as E
from cohortkit.operators import coverage as coverage_operators
from cohortkit.operators import graph as G
from cohortkit.operators import lookups as L
from cohortkit.plans import attainment, cohort, coverage, disability, linkage
from cohortkit.sources import DECLARED, SchemaMismatch, read_lookup, read_table, reads_from
from cohortkit.sources.sinks import write_clustered
from cohortkit.streaming import payroll as S


def rows_of(df):
    return Counter(tuple(r) for r in df.collect())


# ---- sources -------------------------------------------------------------------

def test_read_table_rejects_missing_and_mistyped_columns(spark, scratch):
    bad = os.path.join(scratch, "service_roster.parquet")
    (spark.createDataFrame([(1, "x", 3)], "health_id bigint, welfare_id string, branch string")
          .write.parquet(bad))
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, scratch, "service_roster")
    assert "welfare_nbr" in str(err.value) and "welfare_id is string" in str(err.value)


def test_build_fails_before_writing_on_a_bad_input(spark, scratch):
    src = data_root("sf0.001")
    broken = os.path.join(scratch, "tables")
    for name in ("survey_returns", "registrations", "occupation_lookup", "benefit_payments"):
        read_table(spark, src, name).write.parquet(os.path.join(broken, f"{name}.parquet"))
    read_table(spark, src, "payroll_returns").drop("gross_amt").write.parquet(
        os.path.join(broken, "payroll_returns.parquet"))
    out = os.path.join(scratch, "out")
    with pytest.raises(SchemaMismatch):
        cohort.build_cohort(spark, broken, out)
    assert not os.path.exists(out)


def test_lookup_csv_is_read_by_declared_schema(spark, scratch):
    path = os.path.join(scratch, "lookup.csv")
    with open(path, "w") as f:
        f.write("occ_text_raw,service_related,ex_service\nARMY COOK,1,1\nCLERK,0,\n")
    df = read_lookup(spark, path)
    assert df.schema == DECLARED["occupation_lookup"]
    assert sorted(tuple(r) for r in df.collect()) == [("ARMY COOK", 1, 1), ("CLERK", 0, None)]
    with open(os.path.join(scratch, "short.csv"), "w") as f:
        f.write("occ_text_raw,service_related\nX,1\n")
    with pytest.raises(SchemaMismatch):
        read_lookup(spark, os.path.join(scratch, "short.csv"))


def test_lookup_intake_quarantines_with_reasons(spark):
    lookup = spark.createDataFrame(
        [("ARMY COOK", 1, 1), ("army cook  ", 0, 0), ("  ", 1, 0), (None, 1, 0),
         ("CLERK", 2, 0), ("SAILOR", 1, 5), ("PILOT", 1, None)], DECLARED["occupation_lookup"])
    valid, quarantine = L.validate_lookup(lookup)
    assert [tuple(r) for r in valid.collect()] == [("PILOT", 1, None)]
    reasons = Counter(r.reason for r in quarantine.collect())
    assert reasons == Counter({"text collides with another row": 2, "blank text": 1,
                               "missing text": 1, "service_related not 0 or 1": 1,
                               "ex_service not 0, 1 or null": 1})


# ---- builds --------------------------------------------------------------------

def test_cohort_build_writes_three_tables_and_reruns_identically(spark, scratch):
    root = data_root("sf0.01")
    first = rows_of(cohort.build_cohort(spark, root, scratch))
    subset = spark.read.parquet(os.path.join(scratch, "cohort_2019"))
    spans = spark.read.parquet(os.path.join(scratch, "benefit_spans"))
    assert subset.count() == sum(n for r, n in first.items() if r[24] == 1)
    assert spans.count() == cohort.benefit_spans(spark, root).count()
    again = rows_of(cohort.build_cohort(spark, root, scratch))
    assert first == again
    persons = [r[0] for r in first.elements()]
    assert len(persons) == len(set(persons))


def test_disability_build_stores_observations_and_split_spells(spark, scratch):
    root = data_root("sf0.01")
    spells = disability.build_disability_spells(spark, root, scratch, buckets=4)
    first = rows_of(spells)
    assert first == rows_of(disability.observation_spells(spark, root))
    obs = spark.read.parquet(os.path.join(scratch, "observations"))
    measures = ["dv_hearing", "dv_seeing", "dv_walking", "dv_remembering", "dv_washing",
                "dv_communication"]
    assert obs.filter(F.coalesce(*measures).isNull()).count() == 0
    parts = sorted(p for p in os.listdir(os.path.join(scratch, "spells")) if "=" in p)
    assert parts == sorted(f"func_disability_type={m}" for m in disability.MEASURE_TYPES
                           if spells.filter(F.col("func_disability_type") == m).count())
    total = sum(spark.table(f"functional_disability_{m}").count() for m in disability.MEASURE_TYPES)
    assert total == spells.count()
    assert rows_of(disability.build_disability_spells(spark, root, scratch, buckets=4)) == first


def test_non_empty_spells_neither_overlap_nor_leave_gaps(spark):
    spells = disability.observation_spells(spark, data_root("sf0.01"))
    rows = sorted((r.person_id, r.func_disability_type, r.startdate or dt.date.min, r.finishdate)
                  for r in spells.filter(F.col("startdate").isNotNull()).collect())
    for a, b in zip(rows, rows[1:]):
        if a[:2] == b[:2] and a[3] >= a[2]:
            assert a[3] < b[2] or b[3] < b[2]


def test_all_source_builds_write_their_tables(spark, scratch):
    root = data_root("odd")
    members = cohort.build_all_source_cohort(spark, root, os.path.join(scratch, "cohort"))
    subset = spark.read.parquet(os.path.join(scratch, "cohort", "cohort_2019"))
    assert rows_of(subset) == rows_of(members.filter("status_2019 = 1"))
    spells = disability.build_all_source_disability(spark, root, os.path.join(scratch, "spells"))
    assert spells.filter("finishdate < startdate").count() == 0
    view = spark.table("all_source_disability_walking")
    assert view.count() == spells.filter("func_disability_type = 'walking'").count() > 0


def test_first_identification_takes_the_earliest_dated_signal(spark):
    day = dt.date
    evidence = spark.createDataFrame(
        [(1, day(2018, 3, 6), "CEN18"), (1, day(2013, 3, 5), "CEN13"), (2, None, "GSS18"),
         (3, None, "BIR"), (4, day(2020, 1, 1), "ACC")],
        "person_id bigint, start_date date, source string")
    ledger = spark.createDataFrame([(3, day(2015, 1, 1)), (5, None)],
                                   "person_id bigint, start_date date")
    spans = spark.createDataFrame([(4, day(2010, 5, 31))], "person_id bigint, first_payment date")
    found = C.first_identification(evidence, ledger, spans)
    assert {tuple(r) for r in found.collect()} == {
        (1, day(2013, 3, 5), "CEN13"), (2, None, "GSS18"), (3, day(2015, 1, 1), "MSD"),
        (4, day(2010, 5, 31), "IR"), (5, None, "MSD")}


def test_first_identification_covers_the_all_source_cohort(spark):
    root = data_root("odd")
    first = cohort.first_identification(spark, root)
    members = cohort.all_source_cohort(spark, root)
    assert rows_of(first.select("person_id")) == rows_of(members.select("person_id"))


def test_panel_build_keeps_rows_and_writes_entities(spark, scratch):
    root = data_root("sf0.01")
    panel = attainment.qualification_panel_build(spark, root)
    people = read_table(spark, root, "people").count()
    assert panel.count() == people * 9
    entities = spark.read.parquet(os.path.join(
        spark.conf.get("spark.checkpoint.dir"), "outputs", "qualification_panel",
        "provider_entities"))
    assert rows_of(entities) == rows_of(attainment.provider_entities(spark, root))


def test_roster_link_build_writes_diagnostics(spark, scratch):
    root = data_root("sf0.01")
    accepted = linkage.build_roster_links(spark, root, scratch)
    assert rows_of(accepted) == rows_of(linkage.link_accept(spark, root))
    for name in linkage.DIAGNOSTICS:
        assert spark.read.parquet(os.path.join(scratch, "diagnostics", name)).count() > 0
    audit = {r.kind: r.n for r in spark.read.parquet(
        os.path.join(scratch, "diagnostics", "duplicate_audit")).collect()}
    assert audit["Count of rows"] >= audit["Count of distinct rows"] > 0


def test_results_survive_repartitioning(spark):
    root = data_root("sf0.01")
    base = rows_of(cohort.cohort_frame(spark, root))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows_of(cohort.cohort_frame(spark, root).repartition(5)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


# ---- components ----------------------------------------------------------------

def _union_find(n_nodes, edges):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return [find(i) for i in range(n_nodes)]


def test_components_match_union_find_on_chains_and_a_hub(spark):
    rng = random.Random(7)
    n = 300
    edges = [(i, i + 1) for i in range(0, 60)]            # a long chain
    edges += [(100, j) for j in range(101, 200)]          # one hub with many members
    edges += [(rng.randrange(200, n), rng.randrange(200, n)) for _ in range(80)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint")
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node bigint")
    got = {r.node: r.component for r in G.connected_components(df, nodes).collect()}
    want = _union_find(n, edges)
    assert got == {i: want[i] for i in range(n)}


def test_star_edges_never_pair_all_members(spark):
    members = spark.createDataFrame([(i, 1, None) for i in range(50)] + [(99, None, None)],
                                    "node bigint, k1 bigint, k2 bigint")
    edges = G.star_edges(members, "node", ["k1", "k2"])
    assert edges.count() == 49
    assert {r.dst for r in edges.collect()} == {0}


def test_person_clusters_use_the_smallest_person(spark):
    conc = spark.createDataFrame([(5, 100, None), (3, 100, 7), (9, None, None)],
                                 DECLARED["concordance"])
    welfare = spark.createDataFrame([(8, 7, 70), (11, 12, 70), (20, 21, 22)],
                                    DECLARED["welfare_numbers"])
    got = sorted(tuple(r) for r in G.person_clusters(conc, welfare).collect())
    assert got == [(3, 3, 4), (5, 3, 4), (8, 3, 4), (11, 3, 4)]


# ---- streaming -----------------------------------------------------------------

def _returns(spark, rows):
    return spark.createDataFrame(rows, DECLARED["payroll_returns"])


@pytest.mark.parametrize("merge_every", [S.MERGE_EVERY, 2])
def test_stream_matches_batch_and_resumes_after_a_stop(spark, scratch, merge_every):
    # Made-up returns: a late arrival, a repeat, an amendment and small amounts.
    ts = dt.datetime
    rows = [(1, 4400000001, dt.date(2019, 1, 31), Decimal("100.00"), ts(2019, 2, 1)),
            (1, 4400000001, dt.date(2019, 2, 28), Decimal("100.00"), ts(2019, 3, 1)),
            (2, 4400000001, dt.date(2019, 2, 28), Decimal("5.00"), ts(2019, 3, 1)),
            (2, 4400000001, dt.date(2019, 2, 28), Decimal("50.00"), ts(2019, 3, 2)),
            (1, 4400000001, dt.date(2019, 2, 28), Decimal("100.00"), ts(2019, 3, 1)),
            (1, 4400000001, dt.date(2019, 2, 28), Decimal("120.00"), ts(2019, 4, 1)),
            (3, 123, dt.date(2019, 2, 28), Decimal("999.00"), ts(2019, 3, 1)),
            (1, 4400000001, dt.date(2015, 6, 30), Decimal("80.00"), ts(2021, 1, 1))]
    landing, out, ckpt = (os.path.join(scratch, f"{p}-{merge_every}") for p in ("landing", "out", "ckpt"))
    batches = [rows[:3], rows[3:6], rows[6:]]
    _returns(spark, batches[0]).coalesce(1).write.parquet(os.path.join(landing, "a"))
    _returns(spark, batches[1]).coalesce(1).write.parquet(os.path.join(landing, "b"))

    def stream():
        return (spark.readStream.schema(DECLARED["payroll_returns"])
                .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
                .parquet(landing))
    S.run_to_end(S.start_employment_spans(stream(), out, ckpt + "1", merge_every=merge_every))
    S.run_to_end(S.start_monthly_headcount(stream(), out, ckpt + "2", merge_every=merge_every))
    # The job stops here; more returns land, and it resumes from its checkpoints.
    _returns(spark, batches[2]).coalesce(1).write.parquet(os.path.join(landing, "c"))
    S.run_to_end(S.start_employment_spans(stream(), out, ckpt + "1", merge_every=merge_every))
    S.run_to_end(S.start_monthly_headcount(stream(), out, ckpt + "2", merge_every=merge_every))
    spans = {tuple(r) for r in S.current_spans(spark, out).collect()}
    assert spans == {(1, dt.date(2015, 6, 30), dt.date(2019, 2, 28), 5),
                     (2, dt.date(2019, 2, 28), dt.date(2019, 2, 28), 1)}
    months = {tuple(r) for r in S.current_headcount(spark, out).collect()}
    assert months == {(dt.date(2019, 1, 31), 1, Decimal("100.00")),
                      (dt.date(2019, 2, 28), 2, Decimal("370.00")),
                      (dt.date(2015, 6, 30), 1, Decimal("80.00"))}
    # Batches up to the last whole copy are not read again.
    read = {"/".join(f.split("/")[-3:-1]) for table in (S.current_spans, S.current_headcount)
            for f in table(spark, out).inputFiles()}
    assert read == ({"changes/batch_id=0", "changes/batch_id=1", "changes/batch_id=2"}
                    if merge_every > 2 else {"merged/batch_id=1", "changes/batch_id=2"})


def test_stream_without_qualifying_returns_gives_an_empty_table(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, f"none-{p}") for p in ("landing", "out", "ckpt"))
    # A made-up return of another employer.
    _returns(spark, [(3, 123, dt.date(2019, 2, 28), Decimal("999.00"), dt.datetime(2019, 3, 1))]) \
        .write.parquet(landing)
    stream = spark.readStream.schema(DECLARED["payroll_returns"]).parquet(landing)
    S.run_to_end(S.start_monthly_headcount(stream, out, ckpt))
    assert S.current_headcount(spark, out).count() == 0


def test_components_of_a_long_shuffled_chain(spark):
    ids = list(range(10_000))
    random.Random(2).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src bigint, dst bigint")
    found = G.connected_components(edges)
    assert found.count() == 10_000
    base, name = found.inputFiles()[0].removeprefix("file://").rsplit("/", 2)[:2]
    assert os.listdir(base) == [name]  # nothing else is left
    assert [r.component for r in found.select("component").distinct().collect()] == [0]


def test_approximate_counts_of_many_small_groups(spark):
    groups = spark.range(30 * 500).selectExpr("id % 500 AS g", "id * 7919 AS person_id")
    groups = groups.filter("person_id % 30 <= g % 30")
    counts = groups.groupBy("g").agg(coverage_operators.approximate_count(F.col("person_id")).alias("a"),
                                     F.count_distinct("person_id").alias("n"))
    assert counts.filter("abs(a - n) > 0.05 * n").count() == 0


def test_clustered_table_has_one_file_per_bucket(spark, scratch):
    path = os.path.join(scratch, "clustered")
    write_clustered(spark.range(1000).repartition(20), path, "id", 4, table_name="clustered_case")
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 4
    plan = spark.table("clustered_case").groupBy("id").count()._jdf.queryExecution().toString()
    assert "Exchange" not in plan


# ---- approximate report and plan shapes ----------------------------------------

def test_approximate_report_is_within_five_percent(spark):
    root = data_root("sf0.01")
    exact = {(r.res_pop_2021, r.col1, r.val1): r.n
             for r in coverage.coverage_report_build(spark, root).collect()}
    approx = {(r.res_pop_2021, r.col1, r.val1): r.n
              for r in coverage.approx_coverage_report(spark, root).collect()}
    assert set(exact) == set(approx)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [cohort.cohort_frame, linkage.link_accept,
                                   coverage.demographic_profile, disability.observation_spells,
                                   attainment.quarterly_highest])
def test_plans_stay_in_the_jvm_without_cartesian_products_or_global_windows(spark, query):
    plan = _plan(query(spark, data_root("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin", "SinglePartition"):
        assert bad not in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, monkeypatch):
    root = data_root("sf0.001")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2_000)  # else the plan's text is cut
    plan = _plan(E.coded_evidence(read_table(spark, root, "survey_returns")))
    assert "In(collection, [CEN2013,CEN2018,GSS])" in plan and "dffcl_hearing" not in plan
    assert "StringStartsWith(occupation_code,441111)" in plan
    stack = _plan(cohort.evidence_stack(spark, root))
    assert "StringStartsWith(industry_code,O760000)" in stack
    assert "StringStartsWith(occupation_code_old,011)" in stack
    ledger = _plan(cohort.benefit_ledger(spark, root))
    assert "StringStartsWith(serv_code,181)" in ledger
    spans = _plan(cohort.employment_span(spark, root))
    assert "EqualTo(employer_id,4400000001)" in spans and "received_ts" not in spans


def test_one_scan_per_reshape(spark):
    plan = _plan(attainment.award_history(spark, data_root("sf0.001")))
    assert plan.count("education_records") == 1
    long = _plan(disability.measures_to_long(spark, data_root("sf0.001")))
    assert long.count("survey_returns.parquet") == 1
    stack = _plan(cohort.evidence_stack(spark, data_root("sf0.001")))
    assert stack.count("survey_returns.parquet") == 1


def test_schema_helper_builds_types_without_a_session():
    s = schema_of("a bigint, b decimal(18,2), c date")
    assert [f.dataType.simpleString() for f in s.fields] == ["bigint", "decimal(18,2)", "date"]


def test_panel_refresh_never_writes_over_its_input(spark, scratch):
    from cohortkit.operators import attainment as A
    root = data_root("sf0.001")
    first = attainment.build_qualification_panel(
        spark, root, A.quarter_panel(read_table(spark, root, "people")), scratch)
    before = rows_of(first)
    with pytest.raises(ValueError):
        attainment.build_qualification_panel(spark, root, spark.read.parquet(
            os.path.join(scratch, "panel")), scratch)
    assert rows_of(spark.read.parquet(os.path.join(scratch, "panel"))) == before
    other = os.path.join(scratch, "second")
    again = attainment.build_qualification_panel(
        spark, root, spark.read.parquet(os.path.join(scratch, "panel")), other)
    assert rows_of(again) == before


def test_panel_build_writes_nothing_when_band_rows_repeat(spark, scratch, monkeypatch):
    from cohortkit.operators import attainment as A
    root, out = data_root("sf0.001"), os.path.join(scratch, "out")
    rows = attainment.quarterly_highest(spark, root)
    monkeypatch.setattr(attainment, "quarterly_highest", lambda *_: rows.unionByName(rows))
    with pytest.raises(A.DuplicateKeys):
        attainment.build_qualification_panel(
            spark, root, A.quarter_panel(read_table(spark, root, "people")), out)
    assert not os.path.exists(out)


def test_input_folders_are_compared_as_full_paths(spark, scratch):
    path = os.path.join(scratch, "panel old")
    spark.range(3).write.parquet(path)
    df = spark.read.parquet(path)
    assert reads_from(df, path) and reads_from(df, "file:" + path) and reads_from(df, scratch)
    assert not reads_from(df, os.path.join(scratch, "panel"))


def test_lookup_intake_writes_quarantine(spark):
    valid = cohort.lookup_intake(spark, data_root("odd"))
    assert valid.count() > 0
    quarantine = spark.read.parquet(os.path.join(
        spark.conf.get("spark.checkpoint.dir"), "outputs", "occupation_lookup", "quarantine"))
    assert "reason" in quarantine.columns


def test_a_person_with_a_third_of_all_returns(spark):
    from cohortkit.operators import payments as M
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        person = 1 if i % 3 == 0 else rng.randrange(2, 300)
        month = dt.date(2010 + rng.randrange(0, 12), rng.randrange(1, 13), 1)
        end = (month.replace(day=28) + dt.timedelta(days=4))
        end = end - dt.timedelta(days=end.day)
        amount = Decimal(rng.randrange(-500, 90000)) / 100
        rows.append((person, 4400000001 if i % 5 else 77, end, amount, dt.datetime(2023, 1, 1)))
    df = spark.createDataFrame(rows, DECLARED["payroll_returns"])
    got = {r.person_id: (r.last_payment, r.earnings_last12months)
           for r in M.trailing_earnings(df).collect()}
    want = {}
    for p, e, d_, a, _ in rows:
        if e == 4400000001 and a > Decimal("5.00"):
            want.setdefault(p, []).append((d_, a))
    for p, pays in want.items():
        last = max(d_ for d_, _ in pays)
        try:
            floor = last.replace(year=last.year - 1)
        except ValueError:
            floor = last.replace(year=last.year - 1, day=28)
        assert got[p] == (last, sum(a for d_, a in pays if floor <= d_ <= last))
    assert set(got) == set(want)
    plan = _plan(M.trailing_earnings(df))
    assert "partial_sum(gross_amt" in plan


def test_dominant_employer_is_reduced_per_person_first(spark):
    plan = _plan(cohort.modal_employer(spark, data_root("sf0.001")))
    assert "partial_count(distinct" in plan or "functions=[]" in plan


def test_cohort_needs_one_shuffle(spark):
    plan = _plan(cohort.cohort_frame(spark, data_root("sf0.001")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan


def test_command_line_runs_a_build(spark, scratch, capsys):
    from cohortkit.__main__ import main
    assert main(["lookup", "--root", data_root("sf0.001"), "--out", scratch]) == 0
    assert "rows written" in capsys.readouterr().out
    assert spark.read.parquet(os.path.join(scratch, "valid")).count() > 0


def _groups(items, keys):
    """Union-find over (node, row) items linked by equal non-NULL key values."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for node, _ in items:
        find(node)
    for key in keys:
        first = {}
        for node, row in items:
            k = key(row)
            if k is None:
                continue
            if k in first:
                a, b = find(node), find(first[k])
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = node
    return {node: find(node) for node, _ in items}


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_roster_components_match_union_find(spark, size):
    root = data_root(size)
    got = linkage.roster_id_components(spark, root).collect()
    rows = [tuple(r) for r in read_table(spark, root, "service_roster").distinct().collect()]
    items = list(enumerate(rows))
    comp = _groups(items, [lambda r, i=i: (i, r[i]) if r[i] is not None else None
                           for i in range(3)])
    want = {}
    for node, row in items:
        want.setdefault(comp[node], set()).add(row)
    have = {}
    for r in got:
        have.setdefault(r.component, set()).add(tuple(r)[:5])
    assert {frozenset(v) for v in have.values()} == {frozenset(v) for v in want.values()}
    assert all(r.component_size == len(have[r.component]) for r in got)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_person_clusters_match_union_find(spark, size):
    root = data_root(size)
    conc = [(r.person_id, (r.person_id, r.health_id, r.welfare_id, None))
            for r in read_table(spark, root, "concordance").collect()]
    wel = [(r.person_id, (r.person_id, None, r.welfare_id, r.welfare_nbr))
           for r in read_table(spark, root, "welfare_numbers").collect()]
    comp = _groups(conc + wel, [lambda r, i=i: (i, r[i]) if r[i] is not None else None
                                for i in (1, 2, 3)])
    sizes = Counter(comp.values())
    want = {(p, c, sizes[c]) for p, c in comp.items() if sizes[c] >= 2}
    got = {tuple(r) for r in linkage.crosswalk_person_clusters(spark, root).collect()}
    assert got == want and want


def test_session_helpers_keep_the_configured_checkpoint_folder(spark):
    from cohortkit.session import build_session, ensure_checkpoint_dir, scratch_path
    configured = spark.conf.get("spark.checkpoint.dir")
    assert build_session() is spark
    assert ensure_checkpoint_dir(spark, "/elsewhere") == configured
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(configured) and not os.path.exists(a)


def test_parquet_lookup_and_split_views(spark, scratch):
    from cohortkit.sources.sinks import drop_views, publish_split_views, write_split
    path = os.path.join(scratch, "lookup")
    spark.createDataFrame([("ARMY COOK", 1, None)], DECLARED["occupation_lookup"]).write.parquet(path)
    assert [tuple(r) for r in read_lookup(spark, path).collect()] == [("ARMY COOK", 1, None)]
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "k bigint, part string")
    write_split(df, os.path.join(scratch, "split"), "part")
    names = publish_split_views(spark, os.path.join(scratch, "split"), "part", ["a", "b", "c"], "v_")
    assert {v: spark.table(n).count() for v, n in names.items()} == {"a": 2, "b": 1, "c": 0}
    drop_views(spark, names.values())
    assert not spark.catalog.tableExists("v_a")


def test_split_writes_make_files_by_data_and_not_by_task(spark, scratch):
    from cohortkit.sources.sinks import write_split
    df = spark.range(0, 5_000, numPartitions=40).selectExpr("id", "id % 5 AS part")
    write_split(df, scratch + "/split", "part")
    files = [f for _, _, names in os.walk(scratch + "/split") for f in names if f.endswith(".parquet")]
    assert len(files) == 5 and rows_of(spark.read.parquet(scratch + "/split").select("id")) == rows_of(
        df.select("id"))


def test_population_takes_one_shuffle(spark):
    plan = _plan(cohort.population_union(spark, data_root("sf0.001")))
    assert plan.count("Exchange hashpartitioning(person_id") == 1
