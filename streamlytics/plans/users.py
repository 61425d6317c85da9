"""Jobs over user records emitted by four parallel reader tasks (``task, id, name, emitted_at``).

Each task numbers its ids from "1", so ``(task, id)`` names a row, never ``id`` alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlytics.plans.tables import sql_over
from streamlytics.sinks.index import bulk_actions, bulk_bodies, deliver_bulk
from streamlytics.sources.topics import read_table

USERS = "user_records"
DEFAULT_NAME = "Lumis"
DEFAULT_EXCLUDED = "Jim"


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, USERS)


def users_named(spark: SparkSession, data_dir: str, name: str = DEFAULT_NAME) -> DataFrame:
    """Records whose name equals ``name`` exactly; null names never match."""
    return users(spark, data_dir).where(F.col("name") == F.lit(name)).select("task", "id", "name")


def upper_names_sql(spark: SparkSession, data_dir: str, view: str = "user_records_view") -> DataFrame:
    """Names upper-cased through a SQL view; a streaming input gives a stream back."""
    return sql_over(
        spark, users(spark, data_dir), view, f"SELECT task, id, upper(name) AS upper_name FROM {view}"
    )


def without_substring(df: DataFrame, substring: str = DEFAULT_EXCLUDED) -> DataFrame:
    """Drop rows whose name contains ``substring`` (case-sensitive); null names are kept."""
    return df.where(F.col("name").isNull() | ~F.col("name").contains(substring))


def user_indexing(spark: SparkSession, data_dir: str, substring: str = DEFAULT_EXCLUDED) -> DataFrame:
    """User records left after the name filter, as they are bulk-indexed."""
    return without_substring(users(spark, data_dir), substring).select("task", "id", "name")


def index_users(kept: DataFrame, target: str, index: str = "users", actions_per_request: int = 10) -> None:
    """Bulk-index users as JSON documents ``{id, name}`` without a document id, since ids repeat across tasks.

    ``target`` is the index service's bulk address or a folder that keeps the request bodies.
    """
    deliver_bulk(bulk_bodies(bulk_actions(kept, index, doc_cols=["id", "name"]), actions_per_request), target)


# Reference SQL (DuckDB) over the user records, used by the tests.
USERS_NAMED_SQL = "SELECT task, id, name FROM user_records WHERE name = 'Lumis'"
UPPER_NAMES_SQL = "SELECT task, id, upper(name) AS upper_name FROM user_records"
USER_INDEXING_SQL = "SELECT task, id, name FROM user_records WHERE name IS NULL OR NOT contains(name, 'Jim')"
