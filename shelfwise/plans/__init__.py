"""Jobs: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the raw input tables as Parquet
(``review_json``, ``catalog_json``, ``catalog_dump``, ``seed_requests``,
``text_exports``).  Jobs stay lazy unless they must store results.
"""
