"""Null tokens: cell texts that raw files use to mean "no value".

A string cell equal to one of these texts, exactly and case-sensitively,
is treated as null everywhere in the project, whatever format the table
came in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The 18 texts read as null, in the order the CSV scan lists them.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)


def is_missing(c: Column) -> Column:
    """True when the cell is null or a null token."""
    return c.isNull() | c.isin(*NULL_TOKENS)


def without_token(c: Column) -> Column:
    """The cell, or null when it is a null token."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def null_token_cells(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn every string cell equal to a null token into null.

    Only string columns are touched; all other cells, and the column order,
    stay as they are.
    """
    from lendwise.functions import sqltext  # that module lists the tokens of this one

    targets = set(string_columns(df) if columns is None else columns)
    names = {name: sqltext.quote_name(name) for name in df.columns}
    return df.selectExpr(*(f"{sqltext.without_token(q)} AS {q}" if name in targets else q for name, q in names.items()))
