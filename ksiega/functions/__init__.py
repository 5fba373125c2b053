"""Column expressions: parsers and bookkeeping rules, all built-in Spark functions."""

from ksiega.functions.accounts import (
    account_group, account_parent, document_category, vat_category,
)
from ksiega.functions.parsing import clean_tax_id, parse_decimal, parse_timestamp
from ksiega.functions.parties import fold_name, nip_checksum_ok, tax_id, tax_id_kind

__all__ = [
    "account_group", "account_parent", "clean_tax_id", "document_category", "fold_name",
    "nip_checksum_ok", "parse_decimal", "parse_timestamp", "tax_id", "tax_id_kind",
    "vat_category",
]
