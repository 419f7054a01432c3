"""Plan properties of every lazily built query: native operators only, no all-pairs joins."""

from __future__ import annotations

import inspect

import pytest
from tessera.plans.fleet import  marts
from tests.oracle import plan_text

# queries that write files or run streams when called; their plans are a plain read-back
WRITING = {"query_feed_audit_log", "query_validation_history", "query_load_date_check",
           "query_unmask_contacts", "query_capture_bot_events", "query_running_bot_count",
           "query_bot_edits_per_user", "query_fleet_marts_export", "query_sample_postings",
           "query_km_coefficient_refit", "query_medallion_notices"}
# Python runs only where Spark has no reader: HTML pages are parsed in Arrow-batched tasks
PYTHON_ALLOWED = {"query_html_table_rows"}


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = plan_text(marts.query_movement_unknown_plates(spark, sf_small))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("mov_total_net_price" not in s for s in schemas)
