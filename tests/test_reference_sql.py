"""Every query with reference SQL returns exactly the reference's rows."""

import pytest

from compare import assert_same_rows, duckdb_rows
from stored_tables import data_dir
from gamepulse import batch_jobs, business_jobs
from gamepulse.plans.sql import names, reference_sql
from gamepulse.streaming import jobs

# Queries whose batch job carries a more specific name than the query.
JOB_NAMES = {
    "lookup_join": "lookup_join_platform_names",
    "minute_aggregate": "minute_product_revenue",
    "transform_chain": "transform_chain_inits",
    "joined_rule_chain": "joined_rule_chain_purchases",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_query_matches_reference(spark, name, folder):
    root = data_dir(folder)
    job = JOB_NAMES.get(name, name)
    df = next(getattr(m, job) for m in (batch_jobs, business_jobs, jobs) if hasattr(m, job))(spark, root)
    ref = duckdb_rows(root, reference_sql(name))
    assert_same_rows(df.collect(), ref, f"{name}@{folder}")
