"""User-defined functions, for logic the built-in expressions cannot state.

Built-in Column expressions stay the first choice (they run inside generated
JVM code); these wrappers exist for user code. Scalar functions use Arrow
batches rather than one Python call per row.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import udtf


def register_scalar(spark: SparkSession, name: str, fn: Callable, return_type: str) -> Callable:
    """Register a vectorized (Arrow) scalar function under ``name`` for SQL and DataFrame use.

    ``fn`` takes and returns pandas Series.
    """
    vectorized = F.pandas_udf(fn, return_type)
    spark.udf.register(name, vectorized)
    return vectorized


def province_name_udf(ids: pd.Series) -> pd.Series:
    """Province name for ids 0 to 6, else null (the Python form of ``province_name``)."""
    from streamlytics.functions.lookup import PROVINCES

    return ids.map(lambda i: PROVINCES[int(i)] if pd.notna(i) and 0 <= int(i) < len(PROVINCES) else None)


@udtf(returnType="position int, word string")
class SplitWords:
    """Table function: zero or more ``(position, word)`` rows per input line.

    Splits at single spaces, dropping empty tokens. Usable in SQL as
    ``SELECT ... FROM lines, LATERAL split_words(line)`` once registered.
    """

    def eval(self, line: str | None):
        if line is None:
            return
        position = 0
        for word in line.split(" "):
            if word:
                position += 1
                yield position, word


def register_table_function(spark: SparkSession, name: str = "split_words") -> None:
    """Register :class:`SplitWords` for SQL under ``name``."""
    spark.udtf.register(name, SplitWords)
