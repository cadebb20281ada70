"""Pre-filter rows by key hash to avoid shuffling full texts unnecessarily."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from paystrata.llm.columns import unique_column_name
from paystrata.operators.lookups import LookupTable


def split_by_key_hash(
    df: DataFrame, keys_df: DataFrame, key: str, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` without a shuffle into rows whose ``key`` may be in ``keys_df`` and rows that cannot match.

    Only the key hashes are broadcast. If their measured size is too large, all rows go to the first DataFrame.
    """
    hash_col = unique_column_name(df, "key_hash")
    lookup = LookupTable(
        keys_df.select(xxhash64(key).alias(hash_col)).distinct(), hash_col, scratch_dir
    )
    if not lookup.is_broadcast:
        return df, df.filter(lit(False))
    hashed = df.withColumn(hash_col, xxhash64(key))
    return lookup.attach_to(hashed, "left_semi").drop(hash_col), lookup.attach_to(
        hashed, "left_anti"
    ).drop(hash_col)
