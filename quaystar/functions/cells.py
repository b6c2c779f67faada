"""Validation and type casting of raw cells.

A cell is *missing* if it is null or one of the missing tokens, *valid* if it is not missing and
matches its column's type, and *malformed* otherwise. Spark's casts alone are too lenient for this
validation: they accept 'yes' as a boolean, '2024-1-5' as a date and '1e3' as a monetary amount.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from quaystar.functions.quoting import identifier, literal
from quaystar.model import MISSING_TOKENS, TEXT, Extract, CellKind


@dataclass(frozen=True)
class Cell:
    """Expressions to validate and cast string column `name` as `kind`. No predicate is ever null."""

    name: str
    kind: CellKind
    missing_tokens: tuple[str, ...] = MISSING_TOKENS

    @property
    def missing(self) -> Column:
        return expr(f"NOT ({self._is_none_of(self.missing_tokens)})")

    @property
    def valid(self) -> Column:
        if self.kind == TEXT:
            return expr(self._is_none_of(self.missing_tokens))
        return expr(f"{self._value} IS NOT NULL")

    @property
    def malformed(self) -> Column:
        return expr(
            f"{self._value} IS NULL AND {self._is_none_of(self.missing_tokens)}"
        )

    @property
    def value(self) -> Column:
        """The typed value, or null if the cell is missing or malformed."""
        return expr(self._value)

    @property
    def _value(self) -> str:
        column = identifier(self.name)
        pattern = self.kind.form
        if self.kind == TEXT:
            return (
                f"CASE WHEN {self._is_none_of(self.missing_tokens)} THEN {column} END"
            )
        # Only missing tokens that match the pattern, such as '-999', need an explicit check.
        is_present = self._is_none_of(
            [t for t in self.missing_tokens if re.fullmatch(pattern, t)]
        )
        anchored_pattern = literal(rf"\A(?:{pattern})\z")
        cast_sql = f"try_cast({self.kind.spelling.format(cell=column)} AS {self.kind.sql_type})"
        return f"CASE WHEN {is_present} AND rlike({column}, {anchored_pattern}) THEN {cast_sql} END"

    def _is_none_of(self, tokens: Sequence[str]) -> str:
        column = identifier(self.name)
        literals = ", ".join(map(literal, tokens))
        return f"{column} IS NOT NULL" + (
            f" AND {column} NOT IN ({literals})" if tokens else ""
        )


def get_cells(extract: Extract) -> list[Cell]:
    return [
        Cell(name, kind, extract.missing_tokens)
        for name, kind in extract.columns.items()
    ]


def get_typed_cells(extract: Extract) -> list[Cell]:
    """Return the numeric, date and boolean cells. Only these can be malformed."""
    return [cell for cell in get_cells(extract) if cell.kind != TEXT]
