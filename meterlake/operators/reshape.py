"""Reshaping helpers: select, unpivot, pivot and conform columns to a schema."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from meterlake.schema import METERS, POLL_FIELDS


def select_series(readings_df: DataFrame, *columns: str, **renames: str) -> DataFrame:
    """Select the poll key, timestamp and given columns; ``new="old"`` keywords add aliased columns."""
    aliases = (F.col(column).alias(name) for name, column in renames.items())
    return readings_df.select(*POLL_FIELDS, *columns, *aliases)


def distinct_polls(readings_df: DataFrame, *columns: str) -> DataFrame:
    """Like ``select_series``, but deduplicated. Duplicates are combined before the shuffle."""
    return select_series(readings_df, *columns).distinct()


def stack_labelled(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    label_col: str,
    column_mappings: Mapping[str | int, Mapping[str, str]],
) -> DataFrame:
    """Unpivot groups of columns into one row per input row and label, in a single scan.

    ``column_mappings`` maps each value of ``label_col`` to its ``{output column: input column}``.
    Unlike ``DataFrame.unpivot``, this preserves the input's partitioning.
    """
    structs = [
        F.struct(
            F.lit(label).alias(label_col),
            *(F.col(old).alias(new) for new, old in columns.items()),
        )
        for label, columns in column_mappings.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def melt(
    df: DataFrame,
    id_cols: Sequence[Column | str],
    value_cols: Sequence[str],
    label_col: str = "measurement",
) -> DataFrame:
    """Unpivot columns into one row per non-null ``value``, labelled with the source column's name."""
    pairs = ", ".join(f"'{name}', `{name}`" for name in value_cols)
    stack_expr = F.expr(f"stack({len(value_cols)}, {pairs})").alias(label_col, "value")
    return df.select(*id_cols, stack_expr).filter(F.col("value").isNotNull())


def unpivot_by_meter(
    df: DataFrame, id_cols: Sequence[Column | str], **patterns: str
) -> DataFrame:
    """Unpivot to one row per input row and ``meter``; ``kw="total_power_{}"`` selects its power as ``kw``."""
    column_mappings = {
        meter: {name: pattern.format(meter) for name, pattern in patterns.items()}
        for meter in METERS
    }
    stacked_df = stack_labelled(df, id_cols, "meter", column_mappings)
    return stacked_df.withColumn("meter", F.col("meter").cast("long"))


def spread(measurements: Sequence[str]) -> list[Column]:
    """Build aggregates that pivot ``melt`` output to one column per measurement, taking the maximum."""
    return [
        F.expr(f"max(value) filter (where measurement = '{name}') as `{name}`")
        for name in measurements
    ]


def max_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build a ``max`` aggregate for each column, aliased to the original column name."""
    return [F.expr(f"max(`{name}`) as `{name}`") for name in columns]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match a schema, filling missing nullable ones with null.

    Unknown columns, missing required columns and nulls in required columns raise an error.
    """
    input_cols = set(df.columns)
    if unknown := sorted(input_cols - set(schema.names)):
        raise ValueError(f"columns that the table does not have: {unknown}")
    if missing := [
        f.name for f in schema if not f.nullable and f.name not in input_cols
    ]:
        raise ValueError(f"required columns are missing: {missing}")

    def build_cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name in input_cols else "null"
        if not field.nullable:
            value = f"coalesce({value}, raise_error('{field.name} must not be null'))"
        return f"cast({value} as {field.dataType.simpleString()}) as `{field.name}`"

    return df.selectExpr(*map(build_cast_expr, schema))
