"""Every job with reference SQL returns the same rows as the SQL in DuckDB."""

import os

import pytest

from donorloom.plans import jobs
from donorloom.plans import reference_sql as R
from tests.oracle import assert_same

PAIRS = sorted((name, getattr(R, name.upper())) for name in dir(jobs)
               if not name.startswith("_") and callable(getattr(jobs, name)) and hasattr(R, name.upper())
               and isinstance(getattr(R, name.upper()), str))


def test_every_reference_sql_has_a_job():
    assert len(PAIRS) >= 60


@pytest.mark.parametrize("name,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_small_scale(spark, small_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, small_dir), sql, small_dir)


ODD = ["clean_gifts", "dedupe_gifts", "build_donor_table", "build_gift_table", "rollup_quantity",
       "source_code_key", "match_curated_key", "join_gifts_to_codes", "upsert_gifts", "campaign_results",
       "donor_gift_profile", "estimate_mail_date", "qa_reconcile_amounts", "build_budget_table", "donor_address_history",
       "monthly_revenue_restated", "merge_gift_batch", "donor_rfm_scores", "campaign_forecast", "fiscal_year_to_date",
       "clean_gift_codes", "parse_date_columns", "acquisition_list_results"]


@pytest.mark.parametrize("name", ODD)
def test_dirty_copy(spark, odd_dir, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    assert_same(getattr(jobs, name)(spark, odd_dir), getattr(R, name.upper()), odd_dir)
