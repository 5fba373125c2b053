"""Names for stored tables, so that SQL can query them.

Each name is an external catalog table that points at the folder of the stored
table's latest contents. A session whose catalog starts empty gets all names back
from the store by ``name_stored_tables``.
"""

from __future__ import annotations

from ksiega.sources.store import TableStore

# Stored tables and the names they are queried by.
TABLE_NAMES = {
    "raw_ledger": "raw.raw_ledger",
    "chart_of_accounts": "chart_of_accounts",
    "mart_pl_by_period": "mart_pl_by_period",
    "mart_accounts_payable": "mart_accounts_payable",
    "mart_vat_summary": "mart_vat_summary",
}


def name_stored_table(store: TableStore, table: str, name: str) -> None:
    """Let ``name`` stand for the stored table's current contents.

    Queries see either the folder before or the one after. A table of that name
    which holds data of its own is left alone, and the call fails.
    """
    spark = store.spark
    latest = store.latest_folder(table)
    database = name.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not a name for a stored table")
        if spark.table(name).schema == latest.schema:
            quoted = latest.path.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{quoted}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # forgets the name; the stored folders stay
    spark.catalog.createTable(name, path=latest.path, source="parquet", schema=latest.schema)


def name_stored_tables(store: TableStore) -> list[str]:
    """Name every reporting table the store holds; returns the names."""
    stored = {table: name for table, name in TABLE_NAMES.items() if store.exists(table)}
    for table, name in stored.items():
        name_stored_table(store, table, name)
    return list(stored.values())
