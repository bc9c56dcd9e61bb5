"""The jobs: raw tables in, cleaned tables, reports and the warehouse out.

Each module holds DataFrame-to-DataFrame functions and, at its end, ``*_job``
functions taking ``(spark, source_folder)`` that read the raw Parquet tables
of that folder and run the job end to end.
"""
