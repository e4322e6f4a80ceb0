"""SQL over a DataFrame, batch or streaming, through a temporary view."""

from __future__ import annotations

from pyspark.sql import DataFrame


def query_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name`` and run ``sql`` over it.

    A streaming ``df`` gives a streaming result, so the same statement
    serves an archived table and a live topic.  The view belongs to the
    session and is replaced by the next call with the same name.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)
