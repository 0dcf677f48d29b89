"""Profiling jobs against their reference SQL."""

from __future__ import annotations

import pytest

from tallyspark.plans import profiling as P
from tallyspark.plans import profiling_sql as Q
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (P.null_counts, Q.NULL_COUNTS_SQL),
    (P.duplicates, Q.DUPLICATES_SQL),
    (P.card_describe, Q.CARD_DESCRIBE_SQL),
    (P.density_by_label, Q.DENSITY_BY_LABEL_SQL),
    (P.table_info, Q.TABLE_INFO_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, request, which, fn, sql):
    base = request.getfixturevalue(which)
    assert_same_rows(spark_rows(fn(spark, base)), duck_rows(base, sql))


def test_profiled_tables_match_schema_list(spark, small):
    from tallyspark.sources.tables import read
    for t, cols in Q.TABLE_COLUMNS.items():
        assert read(spark, small, t).columns == cols
