"""Bookkeeping rules on account codes and document types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ksiega.schemas import DOCUMENT_CATEGORIES, OTHER_CATEGORY

# Second segments of analytical accounts that roll up to their first segment:
# customer, supplier, social insurance, tax office.
ANALYTICAL_SEGMENTS = ["KLIENT", "DOSTAWCA", "ZUS", "US"]
# Second segments of numeric sub-accounts that are accounts of their own.
NUMERIC_SUBACCOUNTS = ["0", "1", "2"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def document_category(c: str | Column) -> Column:
    """Map an exact document type to its category; anything else is 'other'."""
    t = _col(c)
    expr = None
    for code, category in DOCUMENT_CATEGORIES.items():
        expr = (F.when(t == code, category) if expr is None
                else expr.when(t == code, category))
    return expr.otherwise(OTHER_CATEGORY)


def account_parent(c: str | Column) -> Column:
    """Parent account of a code, or NULL when the code has an unexpected shape.

    '210-DOSTAWCA-9' and '220-ZUS' roll up to their first segment; '222-1' and
    plain codes (no second segment, blank included) stay whole; other shapes
    such as '401-07' have no parent.
    """
    code = _col(c)
    # The added '-' gives a plain code a blank second segment.
    second = F.substring_index(F.substring_index(F.concat(code, F.lit("-")), "-", 2), "-", -1)
    return (F.when(second.isin(ANALYTICAL_SEGMENTS), F.substring_index(code, "-", 1))
            .when(second.isin(NUMERIC_SUBACCOUNTS + [""]), code))


def account_group(c: str | Column) -> Column:
    """First character of the account code ('' for a blank code)."""
    return F.substring(_col(c), 1, 1)


def vat_category(debit: str | Column, credit: str | Column) -> Column:
    """VAT category of a VAT line; the first matching rule wins."""
    d, cr = _col(debit), _col(credit)
    return (F.when(cr == "222-0", "output_exp_0_pct")
            .when(d == "222-1", "output")
            .when(d == "223-1", "input"))
