"""Column constraints, which Parquet does not enforce natively."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Constraints:
    """Default values, NOT NULL constraints and allowed values for a table's columns."""

    defaults: Mapping[str, object] = field(default_factory=dict)
    required: Sequence[str] = ()
    allowed: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def enforce(self, df: DataFrame) -> DataFrame:
        """Apply defaults and add checks that fail the job on any constraint violation.

        The checks are evaluated lazily as part of the write, so they need no extra scan.
        """
        column_exprs = {}
        for name, default in self.defaults.items():
            source_cols = [name] if name in df.columns else []
            column_exprs[name] = F.coalesce(*source_cols, F.lit(default))
        for name, allowed_values in self.allowed.items():
            value = column_exprs.get(name, F.col(name))
            error_expr = F.raise_error(
                F.concat(F.lit(f"{name} does not allow the value "), value)
            )
            column_exprs[name] = F.when(
                ~value.isin(*allowed_values), error_expr
            ).otherwise(value)
        for name in self.required:
            error_expr = F.raise_error(f"{name} must not be null")
            column_exprs[name] = F.coalesce(column_exprs.get(name, name), error_expr)
        return df.withColumns(column_exprs) if column_exprs else df
