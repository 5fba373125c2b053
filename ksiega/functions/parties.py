"""Counterparty identity: normalised tax IDs, NIP checksums and folded names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weights of the Polish NIP checksum, applied to the first nine digits.
NIP_WEIGHTS = [6, 5, 7, 2, 3, 4, 5, 6, 7]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tax_id(c: str | Column) -> Column:
    """Comparable tax ID: ASCII letters and digits only, upper case, no leading 'PL'.

    NULL text counts as blank, giving ''.
    """
    kept = F.upper(F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^A-Za-z0-9]", ""))
    return F.regexp_replace(kept, "^PL", "")


def tax_id_kind(tid: str | Column) -> Column:
    """'blank', 'pl_nip' (ten digits), 'eu_vat' (two letters then digits) or 'other'."""
    t = _col(tid)
    return (F.when(t == "", "blank")
            .when(t.rlike(r"^[0-9]{10}$"), "pl_nip")
            .when(t.rlike(r"^[A-Z]{2}[0-9]+$"), "eu_vat")
            .otherwise("other"))


def nip_checksum_ok(tid: str | Column) -> Column:
    """True when a ten-digit NIP passes its checksum; NULL for other shapes."""
    t = _col(tid)
    digit = [F.substring(t, i + 1, 1).try_cast("int") for i in range(10)]
    weighted = sum(d * w for d, w in zip(digit[:9], NIP_WEIGHTS))
    return F.when(t.rlike(r"^[0-9]{10}$"), (weighted % 11) == digit[9])


def fold_name(c: str | Column) -> Column:
    """Name for matching: trimmed, inner white space collapsed, lower case."""
    collapsed = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))


def tidy_name(c: str | Column) -> Column:
    """Display name: trimmed with inner white space collapsed, case kept."""
    collapsed = F.regexp_replace(_col(c), r"(?U)\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")
