"""Compare sets stored as one row per member, so that no set has to fit in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_fingerprint(member_col: str) -> Column:
    """Aggregate a set of distinct values into a 128-bit fingerprint without collecting them."""
    hashes = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(seed), member_col))) for seed in range(2)
    ]
    return F.unhex(F.concat(*(F.lpad(hex_hash, 16, "0") for hex_hash in hashes)))


def with_side_suffix(df: DataFrame, side: str, *common_cols: str) -> DataFrame:
    """Append ``_<side>`` to every column name except those in ``common_cols``."""
    return df.toDF(
        *(name if name in common_cols else f"{name}_{side}" for name in df.columns)
    )


def count_shared_members(
    pairs_df: DataFrame, members_df: DataFrame, member_col: str
) -> DataFrame:
    """Add the intersection size of each pair of sets as ``shared``, dropping disjoint pairs.

    ``pairs_df`` has ``set_a``, ``set_b`` and their sizes ``size_a`` and ``size_b``. ``members_df``
    has one row per ``set`` and ``member_col``. Only the smaller set's members are looked up.
    """
    return (
        pairs_df.withColumn("smaller", F.expr("if(size_a <= size_b, set_a, set_b)"))
        .withColumn("larger", F.expr("if(size_a <= size_b, set_b, set_a)"))
        .join(members_df.selectExpr("set AS smaller", member_col), "smaller")
        .join(
            members_df.selectExpr("set AS larger", member_col), ["larger", member_col]
        )
        .groupBy(*pairs_df.columns)
        .agg(F.count("*").alias("shared"))
    )
