"""Composite jobs: feature tables, training runs, dashboard views and stored-table upkeep.

Functions named ``*_job`` or documented as jobs take ``(spark, data_dir)``, read the stored
tables under ``data_dir`` and return the result DataFrame without collecting it.
"""
