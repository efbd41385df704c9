"""Clean and quarantined tables of the audits hold every distinct row between them, and none twice."""

import os

import pytest

from tillroll.plans import ledger, retail, subs, web
from tillroll.sources.sinks import read_written

TABLES = {"basket_lines": (retail, "basket_lines_clean", "basket_lines_quarantine"), "clickstream": (web, "clean_events", "clickstream_quarantine"),
          "plan_changes": (subs, "plan_changes_clean", "plan_changes_quarantine"), "customer_nodes": (ledger, "customer_nodes_clean", "customer_nodes_quarantine")}


@pytest.mark.parametrize("name", sorted(TABLES))
def test_no_row_is_clean_and_quarantined(spark, data_dir, tmp_path, name):
    plans, clean_name, quarantine_name = TABLES[name]
    folder, out = os.path.join(data_dir, "odd"), str(tmp_path)
    plans.load_audit(spark, folder, out)
    clean, quarantine = read_written(spark, out, clean_name), read_written(spark, out, quarantine_name)
    raw = spark.read.parquet(os.path.join(folder, f"{name}.parquet")).select(*clean.columns).distinct()
    assert clean.intersect(quarantine.select(*clean.columns)).count() == 0
    assert clean.count() + quarantine.count() == raw.count()
    assert clean.count() > 0
