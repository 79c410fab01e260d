"""Classes for declaring table schemas and constraints."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import DataType, StructField, StructType


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Nulls satisfy every constraint except ``required``.

    Attributes:
        required: the value must not be null.
        unique: the value must be unique across rows.
        max_length: the maximum string length in characters.
        minimum, maximum: inclusive numeric bounds.
        allowed: the permitted string values.
        parent: the table this foreign key references. Deletes cascade from the parent row.
        defaults_to_load_time: use the load timestamp when an insert omits the column.
    """

    name: str
    type: DataType
    required: bool = False
    unique: bool = False
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    allowed: tuple[str, ...] | None = None
    parent: Table | None = None
    defaults_to_load_time: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition. The first field is the primary key, which is generated if omitted.

    Set ``database_name`` when the table's name in the database differs from its file name.
    """

    name: str
    fields: tuple[Field, ...]
    database_name: str | None = None

    @property
    def sql_name(self) -> str:
        return self.database_name or self.name

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def parents(self) -> dict[str, Table]:
        """Map each foreign key column to the table it references."""
        return {field.name: field.parent for field in self.fields if field.parent}
