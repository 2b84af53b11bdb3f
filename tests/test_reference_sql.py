"""Each query that has reference SQL beside it must return exactly the rows DuckDB computes.

Run on the regular tables and on the small copy with nulls, repeated rows and repeated keys.
"""

import importlib

import pytest

from tests.oracle import assert_same

MODULES = ["readmission", "disease", "revenue", "appointments", "facilities", "views", "quality", "privacy", "text",
           "features", "prep", "cleaning", "operations", "synthetic", "journeys"]


def _cases():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(f"carelake.operators.{name}")
        except ModuleNotFoundError:
            continue
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, "run_" + attr[:-4].lower()):
                out.append((name, attr[:-4].lower()))
    return out


@pytest.mark.parametrize("module,query", _cases())
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, module, query, which):
    root = request.getfixturevalue(which)
    mod = importlib.import_module(f"carelake.operators.{module}")
    df = getattr(mod, "run_" + query)(spark, root)
    assert_same(df, root, getattr(mod, query.upper() + "_SQL"))
