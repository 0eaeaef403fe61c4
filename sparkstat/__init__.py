"""sparkstat: statistics, distances, clustering and model experiments as Spark DataFrame jobs.

The package is organised by role:

* ``functions``  - column expressions (finite checks, row-wise means, string distances, impurity).
* ``operators``  - DataFrame-to-DataFrame building blocks (aggregates, splits, models, transforms).
* ``sources``    - readers and writers for the tables the jobs consume and produce.
* ``plans``      - named jobs that read a folder of tables and return one result DataFrame.
* ``streaming``  - Structured Streaming jobs (incremental metrics, keyed upserts).
"""

__version__ = "0.1.0"
