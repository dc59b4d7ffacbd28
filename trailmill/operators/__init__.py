"""DataFrame transformations for analysing the stored tables.

Most modules have a matching `<module>_sql.py` with a reference implementation in plain DuckDB SQL,
without grid indexing, slicing or salting. The tests check that both produce the same results.
"""
