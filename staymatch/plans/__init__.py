"""End-to-end jobs and reports.

Most take ``(spark, data_dir)``, where ``data_dir`` contains the tables in ``schema.TABLE_SCHEMAS``. Jobs that write
output also take an ``out_dir``, where they overwrite only their own named outputs. If it is omitted, they write to
a new directory in the cluster's shared storage.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as reference implementations.
"""
