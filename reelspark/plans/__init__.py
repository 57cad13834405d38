"""End-to-end queries with the signature `(spark, archive_dir) -> DataFrame`.

Each query depends only on the archived raw inputs. Queries that write data run the real job against a temporary
warehouse and read the result back. The `*_sql` modules provide equivalent DuckDB reference queries for tests.
"""
