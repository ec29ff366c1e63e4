"""Building wide expression lists as Spark SQL text.

Jobs over every column of a table build hundreds of expressions. Written as
SQL text they reach Spark in one call per list (``selectExpr``) instead of
one call per function application, which keeps plan construction fast.
"""

from __future__ import annotations

from lendwise.functions.tokens import NULL_TOKENS


def quote_name(name: str) -> str:
    """A column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """A string as a Spark SQL literal (backslashes and quotes escaped)."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


TOKENS_LIST = ", ".join(quote_text(t) for t in NULL_TOKENS)


def without_token(expr: str) -> str:
    return f"CASE WHEN {expr} IN ({TOKENS_LIST}) THEN NULL ELSE {expr} END"
