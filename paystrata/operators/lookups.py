"""Skew-aware many-to-one joins against lookup tables of any size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, zeroifnull

from paystrata.operators.hot_keys import find_hot_keys
from paystrata.settings import get_setting, get_shuffle_partitions
from paystrata.storage.files import materialize

BROADCAST_BYTES = 64 << 20
BYTES_PER_FIELD = 16


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate an upper bound on a flat table's size: a fixed size per field plus string and binary lengths."""
    byte_lengths = [
        zeroifnull(octet_length(name))
        for name, data_type in df.dtypes
        if data_type in ("string", "binary")
    ]
    row_size = sum(byte_lengths, lit(BYTES_PER_FIELD * len(df.columns)).cast("bigint"))
    return df.agg(F.sum(row_size)).first()[0] or 0


def _broadcast_limit(spark: SparkSession) -> int:
    return int(get_setting(spark, "broadcastBytes", str(BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a flat table's estimated size is within ``spark.paystrata.broadcastBytes``."""
    return _estimate_size_bytes(df) <= _broadcast_limit(df.sparkSession)


class LookupTable:
    """A flat table with one row per ``key``, materialized under ``scratch``. Its size determines the join strategy.

    Tables up to ``spark.paystrata.broadcastBytes`` are broadcast. Larger ones use a shuffle hash join if the size
    per partition is within that limit, and a sort-merge join otherwise. Rows with hot keys bypass the shuffle
    through a broadcast of their lookup rows, whose size is bounded because the number of hot keys is bounded.
    """

    def __init__(self, table: DataFrame, key: str, scratch: str):
        spark = table.sparkSession
        self.table = materialize(table, scratch)
        self.key = key
        size = _estimate_size_bytes(self.table)
        limit = _broadcast_limit(spark)
        self.is_broadcast = size <= limit
        self._shuffle_join = (
            "shuffle_hash" if size <= limit * get_shuffle_partitions(spark) else "merge"
        )

    def attach_to(
        self, df: DataFrame, how: str = "inner", probe: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table. Hot keys are detected in the cheaper ``probe`` DataFrame if provided."""
        if self.is_broadcast:
            return df.join(broadcast(self.table), self.key, how)
        hot_keys = find_hot_keys(df if probe is None else probe, [self.key])
        lookup_df = self.table.hint(self._shuffle_join)
        if hot_keys is None:
            return df.join(lookup_df, self.key, how)
        hot_joined_df = df.filter(hot_keys.is_hot).join(
            broadcast(self.table.filter(hot_keys.is_hot)), self.key, how
        )
        return (
            df.filter(~hot_keys.is_hot)
            .join(lookup_df, self.key, how)
            .unionByName(hot_joined_df)
        )
