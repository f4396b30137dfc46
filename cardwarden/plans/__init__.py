"""Predefined jobs and queries over a folder of Parquet extracts.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame. It is a thin wrapper that calls the
library with the extracts and the dates in ``cardwarden.plans.setting``. Jobs write only to a new warehouse in
the shared scratch folder, so the extracts are never modified.

Each ``<name>_sql`` module computes the same results in plain DuckDB SQL, as an independent check.
"""
