"""Table and star schema definitions.

A single definition drives the build, the constraint checks and the DDL for every target type.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    """A column and its constraints.

    ``max_length`` (in code points) and ``server_type`` describe the narrower type used in a relational
    database. For a foreign key, ``references`` names the referenced table.
    """

    name: str
    type: str
    required: bool = True
    default: str | bool | None = None
    allowed: tuple[str, ...] = ()
    max_length: int | None = None
    server_type: str | None = None
    references: str | None = None


@dataclass(frozen=True)
class Table:
    """A table whose first field is its primary key.

    A ``numbered`` table has a surrogate key assigned at load time. ``partition_by`` and ``sort_by``
    control the file layout, enabling partition pruning and data skipping on those columns.
    """

    name: str
    fields: tuple[Field, ...]
    numbered: bool = False
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @classmethod
    def of(cls, name: str, types: dict[str, str]) -> Table:
        """Create a table definition with nullable fields from column names and types."""
        return cls(
            name,
            tuple(
                Field(column, data_type, required=False)
                for column, data_type in types.items()
            ),
        )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.type for field in self.fields}


@dataclass(frozen=True)
class Star:
    """A fact table and its dimensions. Each foreign key has the same name as its dimension's primary key."""

    dimensions: tuple[Table, ...]
    fact: Table

    @property
    def tables(self) -> tuple[Table, ...]:
        """All tables in load order: dimensions first, then the fact table."""
        return (*self.dimensions, self.fact)

    @property
    def numbered_dimensions(self) -> list[Table]:
        return [table for table in self.dimensions if table.numbered]

    @property
    def input_fields(self) -> list[Field]:
        """The fields a denormalized input row must supply: all except the surrogate keys."""
        surrogate_keys = {table.key for table in self.numbered_dimensions}
        fields = {field.name: field for table in self.tables for field in table.fields}
        return [field for name, field in fields.items() if name not in surrogate_keys]


def quoted(name: str) -> str:
    """Quote a column name for Spark, so that dots, spaces and keywords are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(types: dict[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in types.items())


def cast_exprs(types: dict[str, str]) -> list[str]:
    """Return SQL expressions that cast each column to its given type."""
    return [
        f"CAST({quoted(name)} AS {data_type}) AS {quoted(name)}"
        for name, data_type in types.items()
    ]
