"""Every query that has reference SQL returns exactly the rows the SQL states, on the regular
sample and on the sample with nulls, repeated rows and repeated keys."""

import pytest

from refinery import jobs
from refinery.plans.sql import reference_names, reference_sql
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("name", reference_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference(spark, name, scale):
    source = data_dir(scale)
    df = getattr(jobs, name)(spark, source)
    assert_same_rows(df, reference_sql(name), source)
