"""Definitions of the fact and dimension feeds and their expected source values."""

from dataclasses import dataclass, field

# Valid values for transaction fields. Ranges are inclusive.
CUSTOMER_PREFIX = "CUS"
MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
SPEND_RANGE = (10, 15_000)
TRANSACTION_ID_RANGE = (1_000_000_000, 9_999_999_999)


@dataclass(frozen=True)
class Feed:
    """The schema of a feed in each warehouse layer.

    ``landing_types`` maps the expected CSV header, in order, to the bronze types. ``values`` lists the
    non-key silver columns, in the order used to break ties between rows with the same key and timestamp.
    """

    name: str
    landing_types: dict[str, str]
    key: str
    values: tuple[str, ...]
    bronze_renames: dict[str, str] = field(default_factory=dict)
    silver_renames: dict[str, str] = field(default_factory=dict)

    @property
    def header(self) -> list[str]:
        return list(self.landing_types)

    @property
    def bronze_columns(self) -> list[str]:
        return [self.bronze_renames.get(name, name) for name in self.header]

    @property
    def silver_columns(self) -> list[str]:
        return [self.silver_renames.get(name, name) for name in self.bronze_columns]

    @property
    def landing_input(self) -> str:
        return f"{self.name}_landing"

    @property
    def bronze_input(self) -> str:
        return f"{self.name}_bronze"

    def table(self, stage: str) -> str:
        """Return the name of this feed's warehouse table for ``stage``."""
        return f"{self.name}_transactions_{stage}"


FACT = Feed(
    name="fact",
    landing_types={
        "customer_id": "string",
        "month": "string",
        "category": "string",
        "payment_type": "string",
        "spend": "int",
        "transaction_id": "bigint",
    },
    key="transaction_id",
    values=("customer_id", "transaction_month", "category", "payment_type", "spend"),
    silver_renames={"month": "transaction_month"},
)

DIM = Feed(
    name="dim",
    landing_types={
        "customer_id": "string",
        "age_group": "string",
        "city": "string",
        "occupation": "string",
        "gender": "string",
        "marital status": "string",
        "avg_income": "int",
    },
    key="customer_id",
    values=(
        "age_group",
        "city",
        "occupation",
        "gender",
        "marital_status",
        "avg_income",
    ),
    bronze_renames={"marital status": "marital_status"},
)

FEEDS = (FACT, DIM)
