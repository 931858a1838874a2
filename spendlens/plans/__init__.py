"""The reports and jobs, one module per subject.

Each module offers functions over DataFrames (to compose in other jobs) and
job functions ``name(spark, table_folder, **parameters)`` that read the input
tables with their declared schemas. ``*_sql.py`` beside a module holds DuckDB
SQL stating the same results, used by the tests as an independent check.
"""
