"""DataFrame -> DataFrame operators, one module per domain.

* ``evidence``   - occupation and industry evidence from surveys, registrations and other records
* ``payments``   - payroll spans, trailing earnings, activity flags, benefit ledger and summaries
* ``cohort``     - the one-row-per-person cohort with three-state flags and status at cutoffs
* ``disability`` - recodes to six 0/1/2 measures, observations, scores and spells
* ``attainment`` - qualification awards, highest-level spells, quarterly levels and panels
* ``linkage``    - roster deduplication, id checks, crosswalk linking and accepted links
* ``graph``      - connected components over shared ids
* ``coverage``   - residence, capture, source labels and the coverage report
* ``lookups``    - intake checks of hand-coded lookups
* ``analysis``   - the person-year dataset and comparisons of groups
"""
