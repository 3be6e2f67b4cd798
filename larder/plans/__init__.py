"""Batch jobs.

Every job is called as ``job(spark, data_dir, work_dir=None, **settings)`` and returns a
DataFrame. It reads the tables in ``data_dir`` together with the output of earlier jobs in
``work_dir``, and writes only to ``work_dir``.

Each ``*_sql`` module is a reference implementation of the corresponding job module, in plain
DuckDB SQL that favours readability over performance. The tests compare the two.
"""
