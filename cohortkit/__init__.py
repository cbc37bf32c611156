"""Person-level analytics on linked administrative records, built on Spark DataFrames.

The package finds a cohort of people with defence service from coded, free-text,
payroll and benefit evidence; links a supplied roster of service members to person
keys and reports how well the cohort covers it; harmonises disability assessments
into dated spells; and builds qualification histories and person-quarter panels.

Layout:

* ``sources``   - declared input schemas, validated reads and table writers
* ``functions`` - reusable column expressions (code cleaning, dates, recodes)
* ``operators`` - ``DataFrame -> DataFrame`` transformations, one module per domain
* ``plans``     - end-to-end jobs and per-query entry points taking ``(spark, root)``
* ``streaming`` - Structured Streaming jobs over payroll returns
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
