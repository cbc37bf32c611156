"""Run one end-to-end job from the command line.

    python -m cohortkit cohort     --root /data/refresh --out /data/out/cohort
    python -m cohortkit all-source-cohort     --root /data/refresh --out /data/out/all-cohort
    python -m cohortkit all-source-disability --root /data/refresh --out /data/out/all-disability
    python -m cohortkit analysis   --root /data/refresh --out /data/out/analysis
    python -m cohortkit links      --root /data/refresh --out /data/out/links
    python -m cohortkit coverage   --root /data/refresh --out /data/out/coverage
    python -m cohortkit disability --root /data/refresh --out /data/out/disability
    python -m cohortkit panel      --root /data/refresh --out /data/out/panel
    python -m cohortkit lookup     --root /data/refresh --out /data/out/lookup

``--root`` holds the input tables as ``<name>.parquet``. Each job writes its tables
under ``--out``, replacing earlier versions, and prints the number of result rows.
The Spark master and resources come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import os

from cohortkit.operators import attainment as A
from cohortkit.plans import analysis, attainment, cohort, coverage, disability, linkage
from cohortkit.session import build_session
from cohortkit.sources import read_table


def _coverage(spark, root, out):
    links = linkage.build_roster_links(spark, root, os.path.join(out, "links"))
    members = cohort.build_cohort(spark, root, os.path.join(out, "cohort"))
    return coverage.build_coverage_report(spark, root, out, links, members)


def _panel(spark, root, out):
    panel = A.quarter_panel(read_table(spark, root, "people"))
    return attainment.build_qualification_panel(spark, root, panel, out)


JOBS = {
    "cohort": cohort.build_cohort,
    "all-source-cohort": cohort.build_all_source_cohort,
    "all-source-disability": disability.build_all_source_disability,
    "analysis": analysis.build_analysis_dataset,
    "links": linkage.build_roster_links,
    "coverage": _coverage,
    "disability": disability.build_disability_spells,
    "panel": _panel,
    "lookup": cohort.intake_lookup,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cohortkit", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder holding the input tables")
    parser.add_argument("--out", required=True, help="folder for the job's output tables")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"cohortkit-{args.job}")
    result = JOBS[args.job](spark, args.root, args.out)
    print(f"{args.job}: {result.count()} rows written under {args.out}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
