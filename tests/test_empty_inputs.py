"""Jobs over landed tables that have their schema but no rows."""

import os

import pyarrow.parquet as pq
import pytest

from retailflow.plans import forecasting, gold, quality, reports

TABLES = ("pos_transactions", "pos_csv_lines", "txn_loads", "forecast_history")


@pytest.fixture(scope="module")
def empty_dir(sf001, tmp_path_factory):
    d = str(tmp_path_factory.mktemp("empty-landing"))
    for t in TABLES:
        table = pq.read_table(os.path.join(sf001, f"{t}.parquet"))
        pq.write_table(table.slice(0, 0), os.path.join(d, f"{t}.parquet"))
    return d


@pytest.mark.parametrize("job", [reports.executive_kpis, quality.repair_audit, quality.describe_numeric, gold.gold_row_counts],
                         ids=lambda j: j.__name__)
def test_summary_job_still_reports(spark, empty_dir, job):
    assert job(spark, empty_dir).count() >= 1


def test_forecasters_need_training_days(spark, empty_dir):
    with pytest.raises(ValueError, match="too few complete feature days"):
        forecasting.model_comparison(spark, empty_dir).count()
