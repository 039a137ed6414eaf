"""Schemas, keys and length constraints for the three shop tables and their input feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_TEXT = StringType()
_AMOUNT = DecimalType(10, 2)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has an unexpected data type."""


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Ingestion metadata added to every incoming record.
ENVELOPE = _build_schema(arrival_id=_ID, batch_id=_ID, received_at=TimestampNTZType())


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. The first column is the primary key; `parent.key` is the foreign key."""

    name: str
    schema: StructType
    max_lengths: Mapping[str, int]
    parent: "Table | None" = None

    @property
    def key(self) -> str:
        return self.schema.names[0]

    @property
    def columns(self) -> list[str]:
        return list(self.schema.names)

    @property
    def text_schema(self) -> StructType:
        """The raw schema before validation, with all non-ID columns as strings."""
        return _build_schema(
            **{f.name: _ID if f.dataType == _ID else _TEXT for f in self.schema}
        )

    @property
    def incoming_schema(self) -> StructType:
        """The schema of incoming records: ingestion metadata followed by the raw columns."""
        return StructType([*ENVELOPE, *self.text_schema])


CUSTOMERS = Table(
    "customers",
    _build_schema(
        customer_id=_ID, customer_name=_TEXT, signup_date=DateType(), city=_TEXT
    ),
    max_lengths={"customer_name": 50, "city": 30},
)
ORDERS = Table(
    "orders",
    _build_schema(
        order_id=_ID,
        customer_id=_ID,
        order_date=DateType(),
        order_amount=_AMOUNT,
        payment_method=_TEXT,
    ),
    max_lengths={"payment_method": 20},
    parent=CUSTOMERS,
)
ORDER_ITEMS = Table(
    "order_items",
    _build_schema(
        order_item_id=_ID,
        order_id=_ID,
        product_category=_TEXT,
        quantity=IntegerType(),
        price=_AMOUNT,
    ),
    max_lengths={"product_category": 30},
    parent=ORDERS,
)

# In dependency order: parent tables before child tables.
TABLES = (CUSTOMERS, ORDERS, ORDER_ITEMS)

# CDC log for the orders table. Each event contains the full row after the change.
ORDER_CHANGES = StructType(
    [
        *_build_schema(change_id=_ID, changed_at=TimestampNTZType(), change_type=_TEXT),
        *ORDERS.schema,
    ]
)

# Win-back campaign assignments and outbound contacts (calls, gifts and letters).
CAMPAIGN_MEMBERS = _build_schema(
    customer_id=_ID, campaign=_TEXT, assigned_on=DateType(), is_control=BooleanType()
)
CAMPAIGN_CONTACTS = _build_schema(
    contact_id=_ID, customer_id=_ID, contacted_on=DateType(), cost=_AMOUNT
)
