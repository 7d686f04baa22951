"""Every job with reference SQL returns the rows and columns its SQL states,
on sf0.01 and on the small tables with nulls, repeated rows and repeated keys
('odd', when the data folder has it)."""

from __future__ import annotations

import os

import pytest

from tagspark.plans import find_job
from tagspark.plans.oracle import oracle_queries

from .compare import diff, duck_rows

ORDERED = {"tag_family_rules", "bulk_load_member_cells"}


def _check(spark, data, name):
    cols, expected = duck_rows(data, oracle_queries()[name])
    df = find_job(name)(spark, data)
    assert df.columns == cols
    problem = diff(expected, df.collect(), ordered=name in ORDERED)
    assert problem is None, problem


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables in the data folder")
    _check(spark, odd, name)
