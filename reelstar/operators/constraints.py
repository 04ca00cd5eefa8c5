"""Table schemas and validation of the constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count_if, expr, length, lit, when

from reelstar.operators.frames import summary_rows

MAX_LENGTH = "max_length"
MAX_DIGITS = "max_digits"
NOT_NULL = "not_null"


@dataclass(frozen=True)
class Rule:
    """A constraint on the values of one column."""

    column: str
    name: str
    allowed: int | None = None

    @property
    def broken(self) -> Column:
        value = col(self.column)
        if self.name == MAX_LENGTH:
            return length(value) > self.allowed
        if self.name == MAX_DIGITS:
            max_value = min(10**self.allowed, 2**63) - 1
            return ~value.between(-max_value, max_value)
        return value.isNull()


@dataclass(frozen=True)
class Field:
    """A column definition. `size` limits a string's code points or an integer's digits."""

    name: str
    kind: str
    size: int | None = None
    default: str | None = None
    refers_to: str | None = None
    nullable: bool = False

    @property
    def sized_kind(self) -> str:
        if self.size is None:
            return self.kind
        return (
            f"varchar({self.size})"
            if self.kind == "string"
            else f"decimal({self.size},0)"
        )

    @property
    def declaration(self) -> str:
        """The column's DDL for a `CREATE TABLE` statement."""
        not_null = "" if self.nullable else " NOT NULL"
        default = f" DEFAULT {self.default}" if self.default else ""
        return f"{self.name} {self.sized_kind}{not_null}{default}"

    @property
    def rules(self) -> list[Rule]:
        rules = [] if self.nullable else [Rule(self.name, NOT_NULL)]
        if self.size is not None:
            rule_name = MAX_LENGTH if self.kind == "string" else MAX_DIGITS
            rules.append(Rule(self.name, rule_name, self.size))
        return rules


@dataclass(frozen=True)
class TableSpec:
    """A table definition whose first field is the surrogate key."""

    name: str
    comment: str
    fields: tuple[Field, ...]
    natural_key: str | None = None
    cluster_by: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.refers_to]

    @property
    def rules(self) -> list[Rule]:
        return [rule for field in self.fields for rule in field.rules]

    @property
    def key_fields(self) -> list[Field]:
        return [self.fields[0], *self.foreign_keys]

    def with_key_digits(self, digits: int) -> TableSpec:
        """Return a copy with the precision of the surrogate and foreign keys set to `digits`."""
        resized = (
            replace(f, size=digits) if f in self.key_fields else f for f in self.fields
        )
        return replace(self, fields=tuple(resized))


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the columns in `spec` by name, filling missing columns with their defaults.

    Values are cast to the declared type without applying its size limit, so none are truncated.
    """
    input_columns = {name.lower() for name in df.columns}

    def conform_column(field: Field) -> Column:
        source = (
            col(field.name)
            if field.name in input_columns
            else expr(field.default or "NULL")
        )
        return source.try_cast(field.kind).alias(field.name)

    return df.select(*map(conform_column, spec.fields))


def broken_rules(rules: Iterable[Rule]) -> Column:
    """Return a row's violations as comma-separated `column:rule` pairs, or an empty string."""
    return concat_ws(
        ",", *(when(rule.broken, f"{rule.column}:{rule.name}") for rule in rules)
    )


def count_violations(df: DataFrame, table: str, rules: Iterable[Rule]) -> DataFrame:
    """Return one row per rule with the number of rows that violate it."""
    return summary_rows(
        df,
        (
            {
                "table_name": table,
                "column_name": rule.column,
                "rule_name": rule.name,
                "allowed": lit(rule.allowed).cast("int"),
                "violations": count_if(rule.broken),
            }
            for rule in rules
        ),
    )
