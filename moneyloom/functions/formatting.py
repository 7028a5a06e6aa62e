"""Rounding, sign classes, display labels and slugs as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Currency signs used in display labels.
CURRENCY_SIGNS = {"GBP": "£", "EUR": "€", "USD": "$"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(c: Column | str) -> Column:
    """Round a double to two places the way rint(x * 100) / 100 does.

    Halves go to even on the scaled value, so 0.125 gives 0.12 and 1.015
    gives 1.01; adding zero turns -0.0 into 0.0.
    """
    return F.rint(_col(c).cast("double") * 100.0) / 100.0 + F.lit(0.0)


def cents(c: Column | str) -> Column:
    """Exact decimal money rounded half-to-even to the cent, returned as double."""
    return F.bround(_col(c), 2).cast("double")


def sign_class(c: Column | str) -> Column:
    """'positive' above zero, 'non_positive' for zero, negatives and null."""
    return F.when(_col(c) > 0, F.lit("positive")).otherwise(F.lit("non_positive"))


def money_label(c: Column | str, sign: Column | str = "£") -> Column:
    """'£1,234.50'; a negative reads '£-1,234.50'; null stays null."""
    c = _col(c)
    sign_col = F.lit(sign) if isinstance(sign, str) else sign
    return F.when(c.isNotNull(), F.concat(sign_col, F.format_string("%,.2f", c.cast("double"))))


def currency_sign(currency: Column | str) -> Column:
    """Display sign for an ISO currency code, the code itself when unknown."""
    currency = _col(currency)
    expr = None
    for code, sign in CURRENCY_SIGNS.items():
        cond = currency == F.lit(code)
        expr = F.when(cond, F.lit(sign)) if expr is None else expr.when(cond, F.lit(sign))
    return expr.otherwise(F.concat(currency, F.lit(" ")))


def percent_label(c: Column | str) -> Column:
    """'12.34%'; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.format_string("%.2f%%", c.cast("double")))


def platform_slug(c: Column | str) -> Column:
    """Lower case with every space replaced by an underscore; nothing else changes."""
    return F.translate(F.lower(_col(c)), " ", "_")


def normalized_name(name: str) -> str:
    """Column-name normalisation: lower case, every space replaced by '_'."""
    return name.lower().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalized_name`; two columns that would share a name are an error."""
    by_name: dict[str, list[str]] = {}
    for column in df.columns:
        by_name.setdefault(normalized_name(column), []).append(column)
    clashes = [f"{' and '.join(map(repr, columns))} become {name!r}" for name, columns in by_name.items() if len(columns) > 1]
    if clashes:
        raise ValueError("column names clash: " + "; ".join(clashes))
    return df.toDF(*by_name)
