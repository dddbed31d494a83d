"""Batch jobs, grouped by domain.

Every module has two layers: DataFrame transformations, which hold the logic and its parameters,
and job entry points taking ``(spark, data_dir)``, which read the tables and write the results.
"""
