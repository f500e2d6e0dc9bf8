import os

import pytest

from hueline.plans import queries
from hueline.plans.oracles import ORACLE_SQL

from oracle_check import compare


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_query_matches_sql(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    same_columns, only_spark, only_duckdb = compare(getattr(queries, name)(spark, folder), folder, ORACLE_SQL[name])
    assert same_columns
    assert not only_spark and not only_duckdb, (list(only_spark.items())[:3], list(only_duckdb.items())[:3])
