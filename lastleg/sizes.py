"""Size checks that guard every table broadcast. They use plan statistics and do not trigger a Spark job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_REFERENCE_TABLE_BYTES = 8 * 1024 * 1024


def is_within_size_limit(df: DataFrame, limit_bytes: int) -> bool:
    """Return whether the DataFrame's estimated size is at most ``limit_bytes``.

    Assumes a plan of filters, aggregations and many-to-one joins. The optimizer estimates every join
    as a cross product, so the check also passes if the total input size is within the limit.
    """
    query_execution = df._jdf.queryExecution()
    leaves = query_execution.analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return (
        input_bytes <= limit_bytes
        or int(query_execution.optimizedPlan().stats().sizeInBytes()) <= limit_bytes
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return is_within_size_limit(df, sql_conf.autoBroadcastJoinThreshold())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the session's broadcast threshold."""
    return F.broadcast(df) if fits_broadcast(df) else df


def broadcast_reference_table(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a reference table if it is within ``MAX_REFERENCE_TABLE_BYTES``.

    Reference tables should not grow with business volume. The session's threshold is ignored because
    a shuffle on such low-cardinality keys would always be skewed.
    """
    return (
        F.broadcast(df) if is_within_size_limit(df, MAX_REFERENCE_TABLE_BYTES) else df
    )
