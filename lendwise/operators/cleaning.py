"""Cleaning raw borrower, loan and lookup records.

Each cleaner is one lazy projection-and-filter over its table, so Spark
runs it in a single pass inside generated code, with filters reaching the
scan where they can. Column names are normalised first (strip, lower-case,
spaces to underscores), so headers such as ``Customer ID`` work. Columns
that a cleaner does not know pass through unchanged at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendwise.functions.ids import is_bytes_literal, literal_letters_and_digits
from lendwise.functions.numbers import first_number, parse_decimal
from lendwise.functions.tokens import null_token_cells

UNKNOWN = "Unknown"

# Raw borrower columns and their published names.
CUSTOMER_RENAMES = {
    "emp_length": "employment_length",
    "avg_cur_bal": "average_current_balance",
    "tot_cur_bal": "total_current_balance",
    "addr_state": "state",
    "emp_title": "employee_title",
    "annual_inc": "annual_income",
    "annual_inc_joint": "annual_joint_income",
}
# Raw loan columns and their published names.
LOAN_RENAMES = {"term": "loan_term", "int_rate": "interest_rate", "pymnt_plan": "payment_plan"}
# Raw state lookup columns and their published names.
STATE_RENAMES = {"subregion": "sub_region"}
LOAN_DROPPED = ("notes", "issue_d")

CUSTOMER_COLUMNS = [
    "customer_id",
    "employee_title",
    "employment_length",
    "home_ownership",
    "verification_status",
    "annual_income",
    "annual_joint_income",
    "state",
    "average_current_balance",
    "total_current_balance",
]
LOAN_COLUMNS = [
    "loan_id",
    "customer_id",
    "loan_status",
    "loan_amount",
    "loan_term",
    "interest_rate",
    "payment_plan",
    "purpose",
    "issue_year",
    "source_file",
    "landed_at",
]


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip, lower-case and replace each space by ``_``; raise on a clash."""
    names = [c.strip().lower().replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide once normalised: {names}")
    return df.toDF(*names)


def _as_double(df: DataFrame, name: str):
    field = df.schema[name]
    if isinstance(field.dataType, StringType):
        return parse_decimal(F.col(name))
    return F.col(name).cast("double")


def _ordered(df: DataFrame, leading: list[str]) -> DataFrame:
    rest = [c for c in df.columns if c not in leading]
    return df.select(*[c for c in leading if c in df.columns], *rest)


def usable_customer_id(c) -> "F.Column":
    """True when a raw borrower id can be repaired: a bytes literal, which
    neither null nor a null token is."""
    return is_bytes_literal(c)


def _repaired(c):
    # Rows reaching this point hold a bytes literal (the filter checked),
    # so only the letters and digits remain to be taken.
    return F.nullif(literal_letters_and_digits(c), F.lit(""))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Repair ids, drop unusable ones, null tokens, fill employment length,
    rename columns and parse income.

    Rows whose id is null, a null token or not a bytes literal are dropped;
    a literal that keeps no letter or digit stays with a null id. Repeated
    rows stay. Text is otherwise kept exactly.
    """
    df = normalize_column_names(raw)
    df = df.where(usable_customer_id(F.col("customer_id")))
    df = null_token_cells(df)
    df = df.withColumn("customer_id", _repaired(F.col("customer_id")))
    if "emp_length" in df.columns:
        df = df.withColumn("emp_length", F.coalesce(F.col("emp_length"), F.lit(UNKNOWN)))
    if "annual_inc" in df.columns:
        df = df.withColumn("annual_inc", _as_double(df, "annual_inc"))
    df = df.withColumnsRenamed({k: v for k, v in CUSTOMER_RENAMES.items() if k in df.columns})
    return _ordered(df, CUSTOMER_COLUMNS)


def unusable_loan_reason(loan_id, customer_id):
    """Why cleaning drops a raw loan row, or null when it keeps it."""
    return F.when(loan_id.isNull(), F.lit("missing_loan_id")).when(
        ~usable_customer_id(customer_id), F.lit("bad_customer_id")
    )


def clean_loans(raw: DataFrame) -> DataFrame:
    """Repair borrower ids, drop rows without keys, null tokens, parse term
    and rate, rename and drop columns.

    Rows with a null loan id or an unusable borrower id are dropped;
    repeated rows and repeated loan ids stay.
    """
    df = normalize_column_names(raw)
    df = df.where(F.col("loan_id").isNotNull() & usable_customer_id(F.col("customer_id")))
    df = null_token_cells(df)
    df = df.withColumn("customer_id", _repaired(F.col("customer_id")))
    if "term" in df.columns:
        term = F.col("term") if isinstance(df.schema["term"].dataType, StringType) else F.col("term").cast("string")
        df = df.withColumn("term", first_number(term))
    if "int_rate" in df.columns:
        df = df.withColumn("int_rate", _as_double(df, "int_rate"))
    df = df.drop(*[c for c in LOAN_DROPPED if c in df.columns])
    df = df.withColumnsRenamed({k: v for k, v in LOAN_RENAMES.items() if k in df.columns})
    return _ordered(df, LOAN_COLUMNS)


def clean_loan_with_region(raw: DataFrame) -> DataFrame:
    """Null tokens only; every row stays."""
    return null_token_cells(normalize_column_names(raw))


def clean_state_region(raw: DataFrame) -> DataFrame:
    """Null tokens and the ``sub_region`` rename; every row stays, including
    a repeated header line."""
    df = null_token_cells(normalize_column_names(raw))
    return df.withColumnsRenamed({k: v for k, v in STATE_RENAMES.items() if k in df.columns})


def clean_lookup(raw: DataFrame) -> DataFrame:
    """Null tokens only, for the purpose and yearly-count lookups."""
    return null_token_cells(normalize_column_names(raw))


def label_unknown(df: DataFrame, columns=("interest_rate", "loan_term")) -> DataFrame:
    """A display projection: the given columns as text, ``Unknown`` where
    null. The numeric columns themselves stay nullable doubles."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)) for c in present})


CLEANERS = {
    "customers": clean_customers,
    "loan_data": clean_loans,
    "loan_with_region": clean_loan_with_region,
    "state_with_region": clean_state_region,
    "loan_purposes": clean_lookup,
    "loan_count_yearwise": clean_lookup,
}


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Cleaned versions of whichever raw datasets are given."""
    return {name: CLEANERS[name](df) for name, df in raw.items()}
