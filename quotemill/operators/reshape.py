"""Reshape tables between wide and long formats, and compute percentages of a total."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when


def select_and_rename(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Select only the columns in ``aliases``, renaming each to its alias."""
    return df.select(*(col(name).alias(alias) for name, alias in aliases.items()))


def percent_of_total(value_col: str, group_cols: Sequence[str]) -> Column:
    """Return ``value_col`` as a percentage of its group's sum, or null if that is zero. Use only for bounded groups."""
    return try_divide(
        col(value_col) * 100.0, F.sum(value_col).over(Window.partitionBy(*group_cols))
    )


def pivot_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    labels: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Pivot to one row per group, summing ``value_col`` for each of ``labels``. Labels with no rows are null."""
    return df.groupBy(*group_cols).agg(
        *(
            F.sum(when(col(label_col) == label, col(value_col))).alias(label)
            for label in labels
        )
    )


def unpivot_fields(
    wide_df: DataFrame, id_cols: Sequence[str], label_col: str, fields: Sequence[str]
) -> DataFrame:
    """Unpivot a wide table whose non-ID columns are named ``<label>:<field>``, such as ``BRK.B:Close``.

    Returns one row per input row and label, with a double column per field. Labels keep their case and
    punctuation. Field names are matched case-insensitively, and fields missing for a label are null.
    """
    cols_by_label: dict[str, dict[str, Column]] = {}
    # Rename by position: labels may differ only in case or contain dots, which breaks column resolution.
    safe_names = [
        name if name in id_cols else f"_{index}"
        for index, name in enumerate(wide_df.columns)
    ]
    for original_name, safe_name in zip(wide_df.columns, safe_names):
        if original_name in id_cols:
            continue
        label, separator, field = original_name.rpartition(":")
        if not separator:
            raise ValueError(
                f"column {original_name!r} is not named <{label_col}>:<field>"
            )
        cols_by_label.setdefault(label, {})[field.lower()] = col(safe_name)
    if not cols_by_label:
        raise ValueError(f"the table has no <{label_col}>:<field> columns")
    label_structs = (
        struct(
            lit(label).alias(label_col),
            *(
                field_cols.get(field, lit(None)).cast("double").alias(field)
                for field in fields
            ),
        )
        for label, field_cols in cols_by_label.items()
    )
    return wide_df.toDF(*safe_names).select(*id_cols, inline(array(*label_structs)))
