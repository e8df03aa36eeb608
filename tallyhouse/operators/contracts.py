"""Data contracts: the columns, types and not-null constraints that a table guarantees to consumers."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class ContractErrors:
    """All errors found when validating a DataFrame against a contract. Falsy if there are none."""

    missing_columns: tuple[str, ...] = ()
    extra_columns: tuple[str, ...] = ()
    wrong_types: tuple[str, ...] = ()
    null_rows: int = 0

    def __bool__(self) -> bool:
        return bool(
            self.missing_columns
            or self.extra_columns
            or self.wrong_types
            or self.null_rows
        )


class ContractViolation(ValueError):
    """Raised when a DataFrame violates a contract. `faults` holds all validation errors."""

    def __init__(self, errors: ContractErrors):
        super().__init__(errors)
        self.faults = errors


@dataclass(frozen=True)
class Contract:
    """A DDL schema, including collations, and the columns that must not be null.

    Names and types must match exactly, in any order. Nothing is cast, dropped or filled to fit the schema.
    """

    columns: str
    not_null: Sequence[str] = ()

    def faults(self, df: DataFrame) -> ContractErrors:
        """Validate the schema and count rows that violate `not_null` in a single scan of those columns."""
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(self.columns)
        }
        if undeclared := set(self.not_null) - set(expected_types):
            raise ValueError(
                f"not_null names undeclared columns: {', '.join(sorted(undeclared))}"
            )
        actual_types = dict(df.dtypes)
        unambiguous_columns = [
            name for name in self.not_null if df.columns.count(name) == 1
        ]
        null_checks = [
            F.isnull(name) for name in unambiguous_columns if df.schema[name].nullable
        ]
        return ContractErrors(
            missing_columns=tuple(
                name for name in expected_types if name not in actual_types
            ),
            extra_columns=tuple(
                (Counter(df.columns) - Counter(expected_types.keys())).elements()
            ),
            wrong_types=tuple(
                name
                for name, dtype in expected_types.items()
                if actual_types.get(name, dtype) != dtype
            ),
            null_rows=(
                df.where(F.greatest(F.lit(False), *null_checks)).count()
                if null_checks
                else 0
            ),
        )

    def enforce(self, df: DataFrame) -> DataFrame:
        """Return `df` with its columns in the declared order, or raise `ContractViolation` if validation fails."""
        if errors := self.faults(df):
            raise ContractViolation(errors)
        return df.select(*StructType.fromDDL(self.columns).names)
