"""Every job that has reference SQL returns the same rows as that SQL."""

import pytest

from cabcast.plans import jobs
from cabcast.plans.reference import reference_names, reference_sql
from reference_compare import duck, duck_types, rows_of_duck, rows_of_spark, spark_types

# Queries whose job is not a plain function of (spark, folder) in the library.
SKIP = {"union_trip_months"}


@pytest.fixture(scope="module")
def con(data_dir):
    return duck(data_dir)


@pytest.mark.parametrize("name", [n for n in reference_names() if n not in SKIP])
def test_job_matches_reference_sql(spark, data_dir, con, name):
    df = getattr(jobs, name)(spark, data_dir)
    sql = reference_sql(name)
    assert spark_types(df) == duck_types(con, sql)
    assert rows_of_spark(df) == rows_of_duck(con, sql)
