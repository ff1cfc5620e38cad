"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write output also
take ``output_dir``, and jobs that apply a saved model take ``model_dir``, which defaults to the data directory.
Each ``NAME_sql`` module provides DuckDB SQL reference implementations of the jobs in ``NAME`` for the tests.
"""
