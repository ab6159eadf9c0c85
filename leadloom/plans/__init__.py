"""Predefined reports and jobs over a directory of CRM and intake tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame; see
:class:`~leadloom.sources.tables.Tables` for the directory layout. Plans that write output or run a stream use a
new directory under ``spark.checkpoint.dir`` and return the data they wrote.

If a plan can be expressed in SQL, the adjacent ``<PLAN>_SQL`` constant holds a DuckDB reference query, written
for clarity rather than scale. The tests compare each plan's output with its reference query.
"""
