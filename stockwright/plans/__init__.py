"""Built-in queries: functions that take ``(spark, folder)`` and run an analysis over the tables in that folder.

Each query that can be expressed in SQL has a ``<QUERY>_SQL`` constant with a DuckDB reference implementation.
The reference SQL favors clarity over scalability, and the tests validate each query against it.
"""
