"""Shared plumbing of the plans: inputs and stable output folders."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from cohortkit.session import ensure_checkpoint_dir
from cohortkit.sources import Inputs


def inputs(spark: SparkSession, root: str) -> Inputs:
    return Inputs(spark, root)


def default_output(spark: SparkSession, job: str) -> str:
    """A stable output folder for ``job`` under the shared checkpoint folder.

    Used when a job is run as a query without an explicit destination; the same
    folder is reused by reruns so their outputs replace the earlier ones.
    """
    return os.path.join(ensure_checkpoint_dir(spark), "outputs", job)
