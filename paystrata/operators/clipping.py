"""Sigma clipping: iteratively remove outliers from each group until none remain."""

import math
from collections import deque
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, floor, lit

from paystrata.operators.frames import union_all
from paystrata.operators.joins import join_null_safe
from paystrata.storage.files import materialize

# Integers up to this magnitude get their own bin. Beyond it, bin width grows in proportion to the value,
# so the 32-bit range needs at most 730,000 bins.
RESOLUTION = 16_384

RESULT_TYPES = {
    "rounds": "int",
    "total": "bigint",
    "kept": "bigint",
    "low": "int",
    "high": "int",
    "mean": "double",
    "stddev": "double",
}


def _make_clip_function(sigmas: int) -> Callable[[pa.Table], pa.Table]:
    """Return a function that clips one group's bins. It is a closure so that workers need not import it."""
    arrow_types = {"int": pa.int32(), "bigint": pa.int64(), "double": pa.float64()}
    fields = [
        (name, arrow_types[data_type]) for name, data_type in RESULT_TYPES.items()
    ]

    def clip(group: pa.Table) -> pa.Table:
        bins = deque(group.sort_by("least").to_pylist())
        count, total, sum_sq = (
            sum(int(b[name]) for b in bins) for name in ("count", "sum", "squares")
        )
        result = {
            "key": bins[0]["key"],
            "rounds": bins[0]["rounds"],
            "total": bins[0]["total"] or count,
        }
        while True:
            # Use integer arithmetic so that rounding never drops a value exactly on the clipping bound.
            scaled_variance = count * sum_sq - total * total
            margin = math.isqrt(sigmas * sigmas * scaled_variance)
            min_max = bins[0]["least"], bins[-1]["greatest"]
            low = max(min_max[0], -((margin - total) // count))
            high = min(min_max[1], (total + margin) // count)
            result |= {"low": low, "high": high}
            if (low, high) == min_max:
                result |= {
                    "kept": count,
                    "mean": total / count,
                    "stddev": math.sqrt(scaled_variance) / count,
                }
                break
            result["rounds"] += 1
            while bins[0]["greatest"] < low or bins[-1]["least"] > high:
                clipped = bins.popleft() if bins[0]["greatest"] < low else bins.pop()
                count = count - clipped["count"]
                total = total - int(clipped["sum"])
                sum_sq = sum_sq - int(clipped["squares"])
            if bins[0]["least"] < low or bins[-1]["greatest"] > high:
                break
        return pa.Table.from_pylist(
            [result], pa.schema([group.schema.field("key"), *fields])
        )

    return clip


def clip_outliers(
    df: DataFrame, key_col: str, value_col: str, scratch_dir: str, sigmas: int = 3
) -> DataFrame:
    """Drop values more than ``sigmas`` population standard deviations from their key's mean, until convergence.

    ``value_col`` must be a 32-bit integer column. Returns the number of ``rounds`` that removed values, the
    ``kept`` and ``removed`` counts, and the ``low``, ``high``, ``mean`` and ``stddev`` of the kept values.

    Spark aggregates each group into bins with exact moments. A single pass then runs every round whose
    bounds fall between bins. A bound inside a bin requires another pass, but only for that group.
    """
    value, count = col("value"), col("count")
    non_null = df.select(
        col(key_col).alias("key"), col(value_col).alias("value")
    ).filter(value.isNotNull())
    histogram = materialize(non_null.groupBy("key", "value").count(), scratch_dir)
    remaining = histogram.withColumns(
        {"rounds": lit(0), "total": lit(None).cast("bigint")}
    )
    exact_sum = value.cast("decimal(10, 0)") * count
    converged = []
    while True:
        bins = remaining.groupBy(
            "key", "rounds", "total", floor(asinh(value) * RESOLUTION).alias("bin")
        ).agg(
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
            F.sum(count).alias("count"),
            F.sum(exact_sum).alias("sum"),
            F.sum(exact_sum * value).alias("squares"),
        )
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in [bins.dtypes[0], *RESULT_TYPES.items()]
        )
        results = materialize(
            bins.groupBy("key").applyInArrow(_make_clip_function(sigmas), schema),
            scratch_dir,
        )
        converged.append(results.filter(col("kept").isNotNull()))
        unconverged = results.filter(col("kept").isNull())
        if unconverged.isEmpty():
            break
        remaining = join_null_safe(histogram, unconverged, ["key"]).filter(
            value.between(col("low"), col("high"))
        )
    removed = (col("total") - col("kept")).alias("removed")
    return union_all(converged).select(
        col("key").alias(key_col),
        "rounds",
        "kept",
        removed,
        "low",
        "high",
        "mean",
        "stddev",
    )
