"""A load that fails while reading leaves a record of its error."""

from __future__ import annotations

import pytest

from ksiega.plans.loading import run_load_ledger
from ksiega.sources.audit import LoadAudit


def test_damaged_file_is_recorded_and_raised(spark, tmp_path):
    # Deliberately damaged for the test: text where a Parquet file should be.
    (tmp_path / "ledger_export.parquet").write_text("this is no Parquet file")

    def recorded():
        return LoadAudit(spark).file_records().where("file_name = 'ledger_export' and status = 'error'").count()

    before = recorded()
    with pytest.raises(Exception, match="ledger_export"):
        run_load_ledger(spark, str(tmp_path))
    assert recorded() == before + 1
