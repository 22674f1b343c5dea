"""Table schema definitions: named fields with a type, a mode and a description."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pricetide.functions import text_forms

REQUIRED = "REQUIRED"
NULLABLE = "NULLABLE"
_NAME = re.compile(r"[a-z][a-z0-9_]*")


class FieldType(NamedTuple):
    """A Spark data type, its string parser, and a regex for CSV values that are guaranteed to parse."""

    spark_type: DataType
    parse: Callable[[Column], Column]
    plain_form: str


FIELD_TYPES = {
    "STRING": FieldType(StringType(), text_forms.parse_text, '[^",]++'),
    "INTEGER": FieldType(
        LongType(), text_forms.parse_integer, text_forms.SIMPLE_INTEGER_PATTERN
    ),
    "FLOAT": FieldType(
        DoubleType(), text_forms.parse_float, text_forms.SIMPLE_FLOAT_PATTERN
    ),
    "TIMESTAMP": FieldType(
        TimestampType(), text_forms.parse_timestamp, text_forms.SIMPLE_TIMESTAMP_PATTERN
    ),
}


class SpecError(ValueError):
    """Raised when a table or field spec is invalid."""


def _validate_name(kind: str, name: str | None) -> None:
    if not isinstance(name, str) or not _NAME.fullmatch(name):
        raise SpecError(f"illegal {kind} name {name!r}")


@dataclass(frozen=True)
class FieldSpec:
    """A column definition. A field without a mode is nullable."""

    name: str
    type: str
    mode: str | None = None
    description: str | None = None

    def __post_init__(self) -> None:
        _validate_name("field", self.name)
        if self.type not in FIELD_TYPES:
            raise SpecError(f"field {self.name} has the unknown type {self.type!r}")
        if self.mode not in (REQUIRED, NULLABLE, None):
            raise SpecError(f"field {self.name} has the unknown mode {self.mode!r}")

    @property
    def required(self) -> bool:
        return self.mode == REQUIRED

    def parse(self, text: Column) -> Column:
        """Parse a string column into the field's type. Missing or malformed values become null."""
        return FIELD_TYPES[self.type].parse(text)

    def struct_field(self) -> StructField:
        """Build the StructField. File-based tables do not preserve NOT NULL, so the metadata also stores the mode."""
        metadata = {"mode": self.mode or NULLABLE} | (
            {"comment": self.description} if self.description else {}
        )
        return StructField(
            self.name, FIELD_TYPES[self.type].spark_type, not self.required, metadata
        )


@dataclass(frozen=True)
class TableSpec:
    """A table definition: its dataset, its name and its fields in column order."""

    dataset: str
    name: str
    fields: tuple[FieldSpec, ...]

    def __post_init__(self) -> None:
        _validate_name("dataset", self.dataset)
        _validate_name("table", self.name)
        if not self.fields:
            raise SpecError("no fields")
        if len(set(self.columns)) < len(self.columns):
            raise SpecError("a field name is repeated")

    @classmethod
    def from_mappings(
        cls, dataset: str, name: str, fields: Iterable[Mapping | None] | None
    ) -> TableSpec:
        """Build a spec from `{name, type, mode, description}` entries, as in a JSON schema file."""
        keys = ("name", "type", "mode", "description")
        return cls(
            dataset,
            name,
            tuple(
                FieldSpec(*((field or {}).get(key) for key in keys))
                for field in fields or ()
            ),
        )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType([field.struct_field() for field in self.fields])


# IDs are strings, zero-padded to these widths; longer IDs are not truncated.
ID_WIDTHS = {"customer_id": 6, "product_id": 2, "order_id": 9}

# Schemas of the shop's three raw tables.
CUSTOMERS = TableSpec(
    "raw_data",
    "customers",
    (
        FieldSpec(
            "customer_id",
            "STRING",
            REQUIRED,
            "Account number, zero-padded to six digits.",
        ),
        FieldSpec("customer_name", "STRING", REQUIRED, "Name as given at sign-up."),
        FieldSpec(
            "customer_email", "STRING", NULLABLE, "Contact address, if there is one."
        ),
        FieldSpec("created_at", "TIMESTAMP", REQUIRED, "Time of sign-up."),
        FieldSpec(
            "seed",
            "INTEGER",
            REQUIRED,
            "How strongly the customer responds to campaigns.",
        ),
    ),
)
PRODUCTS = TableSpec(
    "raw_data",
    "products",
    (
        FieldSpec(
            "product_id",
            "STRING",
            REQUIRED,
            "Product number, zero-padded to two digits.",
        ),
        FieldSpec("product_name", "STRING", REQUIRED, "Name on the price list."),
        FieldSpec("product_price", "FLOAT", REQUIRED, "List price of one unit."),
    ),
)
ORDERS = TableSpec(
    "raw_data",
    "orders",
    (
        FieldSpec(
            "order_id", "STRING", REQUIRED, "Order number, zero-padded to nine digits."
        ),
        FieldSpec("customer_id", "STRING", REQUIRED, "Account that ordered."),
        FieldSpec("product_id", "STRING", REQUIRED, "Product of this line."),
        FieldSpec(
            "product_price", "FLOAT", REQUIRED, "Price paid per unit, unrounded."
        ),
        FieldSpec("order_quantity", "INTEGER", REQUIRED, "Units ordered."),
        FieldSpec("order_date", "TIMESTAMP", REQUIRED, "Time of the order."),
    ),
)
