"""Dynamic fields, stored in each row as parallel arrays of names and values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.functions.text import quoted


def collect_field_names(df: DataFrame, names_col: Column | str) -> list[str]:
    """Collect the sorted, distinct, non-null field names from an array column, for building a schema."""
    return sorted(
        name
        for (name,) in df.select(F.explode(names_col)).dropna().distinct().collect()
    )


def pivot_fields(
    df: DataFrame,
    base_exprs: Sequence[str],
    names_col: str,
    values_col: str,
    column_map: Mapping[str, str],
) -> DataFrame:
    """Select the SQL ``base_exprs`` plus one column per entry in ``column_map`` (field name to column name).

    ``names_col`` and ``values_col`` hold parallel arrays. If a name repeats within a row, its first value is used.
    Missing or empty fields become null. Call this as the last step before a write, so that sparse fields are
    never shuffled as columns.
    """
    if not column_map:
        return df.selectExpr(*base_exprs)

    def look_up_values(fields: Column) -> Column:
        return F.transform(
            F.lit(list(column_map)),
            lambda name: F.get(
                fields["values"],
                F.array_position(fields["names"], name).cast("int") - 1,
            ),
        )

    # Passing the two arrays as a lambda argument evaluates them once per row instead of once per field name.
    values = F.transform(
        F.array(
            F.struct(F.col(names_col).alias("names"), F.col(values_col).alias("values"))
        ),
        look_up_values,
    )[0]
    cleaned_values = F.transform(values, lambda value: F.when(value != "", value))
    field_exprs = [
        f"_cells[{i}] AS {quoted(column)}"
        for i, column in enumerate(column_map.values())
    ]
    return df.withColumn("_cells", cleaned_values).selectExpr(*base_exprs, *field_exprs)
