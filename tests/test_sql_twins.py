"""Every named query that has a SQL twin returns the twin's rows, on the regular tables
and on the small copy with nulls, repeated rows and repeated keys. Set CHECK_SF01=1 to
also compare on the largest tables."""

from __future__ import annotations

import importlib
import os

import pytest

from loanlens.plans.registry import NamedQuery
from tests.oracle import assert_same, duck

MODULES = ["loanlens.plans.final_status", "loanlens.plans.performance", "loanlens.plans.cards",
           "loanlens.plans.originations", "loanlens.plans.templates", "loanlens.plans.scoping",
           "loanlens.plans.catalog", "loanlens.plans.saved_work", "loanlens.plans.cohorts",
           "loanlens.sources.loan_status", "loanlens.sources.origination_ingest",
           "loanlens.sources.performance_layout"]


def _pairs():
    out = []
    for name in MODULES:
        try:
            mod = importlib.import_module(name)
        except ModuleNotFoundError:
            continue
        for attr, obj in vars(mod).items():
            if isinstance(obj, NamedQuery):
                sql = getattr(mod, attr.upper() + "_SQL", None)
                if sql:
                    out.append(pytest.param(obj, sql, id=attr))
    return out


@pytest.fixture(scope="module", params=["sf_mid", "odd_dir"] + (["sf_big"] if os.environ.get("CHECK_SF01") else []))
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def con(root):
    return duck(root)


@pytest.mark.parametrize("query,sql", _pairs())
def test_query_matches_sql(spark, root, con, query, sql):
    assert_same(query(spark, root), con, sql)
