"""Apply field checks and temporal conversions to any DataFrame.

Checks operate on a variant column. For a DataFrame with typed columns, create one with
``to_variant_object(struct("*"))``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from nightaudit.functions import temporal
from nightaudit.functions.checks import Check
from nightaudit.schemas import TIMESTAMP_TYPE


def error(field_name: str, error_code: Column) -> Column:
    """Build an error struct for :func:`collect_errors`."""
    return F.named_struct(
        F.lit("field_name"), F.lit(field_name), F.lit("error_code"), error_code
    )


def collect_errors(*candidates: Column) -> Column:
    """Return an array of the :func:`error` structs with a non-null code, preserving order."""
    return F.filter(
        F.array(*candidates), lambda entry: F.isnotnull(entry["error_code"])
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression without re-evaluating it in downstream filters.

    Predicate pushdown through a projection inlines the expression once per reference. Spark does
    not do this for generator output. The column is computed before it is passed to the generator,
    because Spark 4.1 can prune the wrong column when a generator reads several struct fields.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def _struct(fields: Mapping[str, Column]) -> Column:
    return F.named_struct(
        *(arg for name in fields for arg in (F.lit(name), fields[name]))
    )


class ObjectValidator:
    """Validate an object against a set of checks, each for a distinct field.

    The result for an object is a struct of ``values``, with one typed field per check, and
    ``errors``, an array of ``field_name`` and ``error_code`` in check order. A successfully parsed
    value stays in ``values`` even if it fails a range or allowed-values check.
    """

    _WORK = "_checked"

    def __init__(self, *checks: Check) -> None:
        self.checks = checks

    def apply(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Validate the variant column ``input_col`` and add the result as ``output_col``."""
        df = df.withColumn(self._WORK, F.col(input_col))
        *steps, final_step = self._steps_on_object
        for step in steps:
            df = df.withColumn(self._WORK, step)
        return with_column_evaluated_once(df, output_col, final_step).drop(self._WORK)

    def apply_each(self, df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        """Validate each variant in the array ``input_col`` and add the results as ``output_col``."""
        df = df.withColumn(self._WORK, F.col(input_col))
        return df.withColumn(output_col, self._steps_on_array).drop(self._WORK)

    def report(self, df: DataFrame, input_col: str, keys: Sequence[str]) -> DataFrame:
        """Return ``field_name``, ``error_code`` and ``parsed_value`` for each input row and check.

        All checks must share a value type. A missing optional field produces no row.
        """
        values = F.col("checked.values")
        fields = F.array(
            *(
                _struct(
                    {"field_name": F.lit(check.field), "value": values[check.field]}
                )
                for check in self.checks
            )
        )
        error_code = F.try_element_at(F.map_from_entries("errors"), "field_name")
        return (
            self.apply(df, input_col, "checked")
            .select(*keys, "checked.errors", fields.alias("fields"))
            .select(*keys, "errors", F.inline_outer("fields"))
            .select(*keys, "field_name", error_code.alias("error_code"), "value")
            .filter("value is not null or error_code is not null")
            .withColumn("parsed_value", F.expr("if(error_code is null, value, null)"))
            .drop("value")
        )

    def _steps(self) -> list[Callable[[Column], Column]]:
        """Return the validation steps, split so each field is extracted and parsed only once."""
        return [self._pick_fields, self._read_values, self._find_errors]

    @cached_property
    def _steps_on_object(self) -> list[Column]:
        return [step(F.col(self._WORK)) for step in self._steps()]

    @cached_property
    def _steps_on_array(self) -> Column:
        objects = F.col(self._WORK)
        for step in self._steps():
            objects = F.transform(objects, step)
        return objects

    def _pick_fields(self, variant: Column) -> Column:
        fields = [StructField(check.field, VariantType()) for check in self.checks]
        return variant.try_cast(StructType(fields))

    def _read_values(self, raw: Column) -> Column:
        values = {check.field: check.read(raw[check.field]) for check in self.checks}
        return _struct({"raw": raw, "values": _struct(values)})

    def _find_errors(self, parsed: Column) -> Column:
        raw, values = parsed["raw"], parsed["values"]
        candidates = (
            error(check.field, check.error_code(raw[check.field], values[check.field]))
            for check in self.checks
        )
        return _struct({"values": values, "errors": collect_errors(*candidates)})


def convert_temporal_columns(
    df: DataFrame,
    *,
    dates: Mapping[str, str] | None = None,
    timestamps: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Convert columns to dates or timezone-naive timestamps, given column-to-format mappings.

    Dates become midnight timestamps, and timestamps are truncated to dates. Nulls are preserved.
    Unparseable strings become null, or fail the job if ``strict`` is set.
    """

    def convert(name: str, fmt: str, sql_type: str) -> Column:
        value = F.col(name)
        if not isinstance(df.schema[name].dataType, StringType):
            return value.cast(sql_type)
        parsed = temporal.parse_timestamp(value, fmt).cast(sql_type)
        if not strict:
            return parsed
        error_message = F.concat(F.lit(f"{name} is not in the form {fmt}: "), value)
        return F.when(
            value.isNotNull(), F.coalesce(parsed, F.raise_error(error_message))
        )

    return df.withColumns(
        {name: convert(name, fmt, "date") for name, fmt in (dates or {}).items()}
        | {
            name: convert(name, fmt, TIMESTAMP_TYPE)
            for name, fmt in (timestamps or {}).items()
        }
    )
