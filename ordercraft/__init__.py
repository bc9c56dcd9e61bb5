"""ordercraft: cleaning, reconciliation, delivery analytics and a star-schema
warehouse for marketplace order data, written as Spark DataFrame jobs.

Sub-packages:

* ``functions`` - column expressions (text normalisation, time parsing,
  day arithmetic, money and percentages).
* ``sources``   - reading and writing tables: Parquet, CSV folders, ZIP
  archives and a path-based table store.
* ``operators`` - table-generic building blocks: sums by key, medians,
  surrogate keys, profiling, sketches and graph components.
* ``plans``     - the jobs themselves, from raw tables to cleaned tables,
  reports, the warehouse and trained models.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
