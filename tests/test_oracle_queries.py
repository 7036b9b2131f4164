"""Every job with an SQL statement of its result returns the same rows as DuckDB does on
the same raw tables, on a regular folder and on the folder of odd rows."""

from __future__ import annotations

import pytest

from arrivalake.plans import queries as Q
from arrivalake.plans.oracle import statements
from tests.compare import assert_same

STATEMENTS = statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf_mid", "odd"])
def test_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    assert_same(getattr(Q, name)(spark, root), root, STATEMENTS[name])
