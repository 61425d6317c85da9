"""Plain rows of the text tables, for brute-force comparisons."""

from __future__ import annotations

import duckdb


def rows(folder: str, sql: str) -> list[tuple]:
    """Rows of a query over a folder's text tables, by DuckDB."""
    con = duckdb.connect()
    for name in ("documents", "benchmark", "embeddings", "labels", "pages"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.execute(sql).fetchall()
