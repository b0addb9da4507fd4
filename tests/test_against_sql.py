"""Check each query that has reference SQL against the result of running that SQL in DuckDB."""

import pytest

from rulebatch.catalog import get_all_queries
from rulebatch.specs import has_sql


@pytest.mark.parametrize("name", list(filter(has_sql, get_all_queries())))
@pytest.mark.parametrize("extracts", ["sample", "odd", "empty"])
def test_query_matches_sql(request, comparisons, extracts, name):
    comparisons[request.node.name].result()
