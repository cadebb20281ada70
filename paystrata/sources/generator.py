"""Synthetic transactions for load tests and demos."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, get, lit, pmod, xxhash64

from paystrata.feeds import CUSTOMER_PREFIX, MONTHS, SPEND_RANGE, TRANSACTION_ID_RANGE

# Generated transactions sample uniformly from these values.
CUSTOMER_NUMBER_RANGE = (1, 4000)
CATEGORIES = (
    "Health_Wellness",
    "Groceries",
    "Electronics",
    "Bills",
    "Entertainment",
    "Apparel",
    "Food",
    "Others",
    "Travel",
)
PAYMENT_TYPES = ("Credit Card", "UPI", "Debit Card", "Net Banking")


def _build_transactions(df: DataFrame, row_number_col: str, seed: int) -> DataFrame:
    """Derive every field from a hash of the row number, so that task retries are deterministic."""

    def random_int(field: str, low: int, high: int) -> Column:
        return (
            pmod(xxhash64(lit(seed), lit(field), row_number_col), lit(high - low + 1))
            + low
        )

    def random_choice(field: str, choices: tuple[str, ...]) -> Column:
        return get(
            lit(list(choices)), random_int(field, 0, len(choices) - 1).cast("int")
        ).alias(field)

    customer_number = random_int("customer_id", *CUSTOMER_NUMBER_RANGE).cast("string")
    return df.select(
        concat(lit(CUSTOMER_PREFIX), customer_number).alias("customer_id"),
        random_choice("month", MONTHS),
        random_choice("category", CATEGORIES),
        random_choice("payment_type", PAYMENT_TYPES),
        random_int("spend", *SPEND_RANGE).cast("int").alias("spend"),
        random_int("transaction_id", *TRANSACTION_ID_RANGE).alias("transaction_id"),
    )


def generate_transactions(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate ``count`` transactions. IDs are sampled with replacement, so large samples contain duplicates."""
    return _build_transactions(spark.range(count), "id", seed)


def stream_transactions(
    spark: SparkSession, rows_per_second: int, seed: int = 0
) -> DataFrame:
    """Return an unbounded stream of the same rows as :func:`generate_transactions`, in the same order."""
    return _build_transactions(
        spark.readStream.load(format="rate", rowsPerSecond=rows_per_second),
        "value",
        seed,
    )
