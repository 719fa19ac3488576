"""Join helpers that keep broadcasts behind an explicit size check."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

# Size up to which a table is shipped to every executor instead of shuffled.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# What a field takes besides its text.
FIELD_BYTES = 16


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for a broadcast join when its rows take at most ``max_bytes``.

    Texts are measured, other fields count FIELD_BYTES each, so project the columns the
    join needs first; they must be plain values. Beyond the bound the table is returned as
    is and Spark plans a shuffle join, whose skewed partitions adaptive execution splits.
    """
    size = F.lit(FIELD_BYTES * len(df.columns)).cast("bigint")
    for field in df.schema.fields:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size = size + F.coalesce(F.octet_length(df[field.name]), F.lit(0))
    if (df.agg(F.sum(size)).first()[0] or 0) <= max_bytes:
        return F.broadcast(df)
    return df
