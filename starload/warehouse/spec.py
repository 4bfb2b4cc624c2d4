"""Warehouse table schemas and the constraints enforced on load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit

LOADED_AT = "date_chargement"
MODIFIED_AT = "date_modification"
AUDIT_COLUMNS = (LOADED_AT, MODIFIED_AT)


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` counts code points, and ``default`` applies when a batch lacks the column."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: object = None

    def is_violated(self, source_type: str) -> Column:
        """Flag ``source_type`` values that are null but required, too long, or out of range. The flag is never null."""
        value = col(self.name)
        if self.max_length is not None:
            is_invalid = length(value) > self.max_length
        else:
            is_invalid = (
                lit(False)
                if source_type == self.type
                else value.try_cast(self.type).isNull()
            )
        return (
            value.isNull() | is_invalid
            if self.required
            else value.isNotNull() & is_invalid
        )


@dataclass(frozen=True)
class TableSpec:
    """Schema of a table with one integer key. Stored rows also have first-loaded and last-modified timestamps."""

    name: str
    key: Field
    attributes: tuple[Field, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return (self.key, *self.attributes)

    @property
    def attribute_names(self) -> list[str]:
        return [field.name for field in self.attributes]

    @property
    def types(self) -> dict[str, str]:
        """The data types of the key and attributes, in column order."""
        return {field.name: field.type for field in self.fields}

    @property
    def stored_types(self) -> dict[str, str]:
        """The data types of all stored columns, including the audit columns."""
        return self.types | dict.fromkeys(AUDIT_COLUMNS, "timestamp_ntz")

    @property
    def defaults(self) -> dict[str, object]:
        return {
            field.name: field.default
            for field in self.fields
            if field.default is not None
        }

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.stored_types.items()
        )

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def complete(self, df: DataFrame) -> DataFrame:
        """Add the fields missing from ``df``, filled with their defaults."""
        existing_columns = set(df.columns)
        missing_fields = [
            field for field in self.fields if field.name not in existing_columns
        ]
        return df.withColumns(
            {
                field.name: lit(field.default).cast(field.type)
                for field in missing_fields
            }
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast columns to match the stored schema. ``df`` must already satisfy the constraints."""
        return df.select(
            *(
                col(name).cast(data_type)
                for name, data_type in self.stored_types.items()
            )
        )
