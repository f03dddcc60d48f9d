"""Data quality checks that enforce the store's constraints before publishing."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from macroloom.model import CODE_LENGTH, KEY, REQUIRED_COLUMNS


class PublishValidationError(ValueError):
    """Raised when rows violate the target table's constraints."""


@dataclass(frozen=True)
class ValidationResult:
    """Counts of duplicate keys and of rows with a null in a required column."""

    repeated_keys: int
    incomplete_rows: int = 0

    @property
    def passed(self) -> bool:
        """Whether all checks passed."""
        return self.repeated_keys == 0 and self.incomplete_rows == 0

    def enforce(self) -> None:
        """Raise ``PublishValidationError`` if validation failed."""
        if not self.passed:
            raise PublishValidationError(
                f"{self.repeated_keys} repeated keys, "
                f"{self.incomplete_rows} rows with a null in a required column"
            )


def validate_rows(
    df: DataFrame, key: Sequence[str] = KEY, required: Sequence[str] = REQUIRED_COLUMNS
) -> ValidationResult:
    """Check key uniqueness and not-null constraints in a single pass."""
    has_null = reduce(or_, (isnull(name) for name in required), lit(False))
    key_counts = df.groupBy(*key).agg(
        count("*").alias("_rows"), count_if(has_null).alias("_incomplete")
    )
    totals = key_counts.agg(
        count_if(col("_rows") > 1), zeroifnull(F.sum("_incomplete"))
    )
    return ValidationResult(*totals.first())


def has_country_code() -> Column:
    """Return whether ``country_code`` has the expected length, which excludes zones and blanks."""
    return length("country_code").eqNullSafe(CODE_LENGTH)


def _failure_conditions() -> dict[str, Column]:
    return {name: isnull(name) for name in REQUIRED_COLUMNS} | {
        "country_code": ~has_country_code()
    }


def is_valid() -> Column:
    """Return whether a staged row passes all row-level checks."""
    return ~reduce(or_, _failure_conditions().values())


def failed_checks() -> Column:
    """Return the comma-separated names of the columns that fail validation in a staged row."""
    return concat_ws(
        ",", *(when(cond, name) for name, cond in _failure_conditions().items())
    )
