"""End-to-end jobs.  Each takes ``(spark, root)``, reads the input tables
below ``root`` and returns its result DataFrame; jobs with side outputs
write them under :func:`picsift.session.output_dir` first.

Where a job's result can be stated in SQL, a DuckDB query over the same
tables sits beside it as a ``*_SQL`` constant; the tests compare the two.
"""
