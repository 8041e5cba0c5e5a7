"""End-to-end jobs.

Each module groups the jobs over one kind of input. ``write_*`` functions are the
re-usable jobs, with input and output locations as parameters; the functions taking
``(spark, tables_dir)`` run a job over a folder of Parquet tables and return its result.
"""
