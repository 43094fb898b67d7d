from __future__ import annotations

import pytest

from patronage.__main__ import main
from tests.fixtures import write_tables


def test_batch_job_from_the_command_line(spark, scratch, capsys):
    tables = write_tables(spark, f"{scratch}/tables")
    assert main(["subscription_batch", tables, "--output", f"{scratch}/out"]) == 0
    printed = capsys.readouterr().out
    assert "customer_journeys" in printed and "downgrades" in printed
    assert spark.read.parquet(f"{scratch}/out/customer_journeys").count() == 22


def test_output_is_refused_for_stateful_jobs(spark, scratch):
    with pytest.raises(SystemExit):
        main(["current_plan_upsert", scratch, "--output", f"{scratch}/out"])
