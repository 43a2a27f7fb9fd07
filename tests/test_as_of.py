"""Reports with a reporting-date parameter, pinned to dates inside the data."""

from __future__ import annotations

import pytest

from loanlens.plans import cards, final_status
from tests.oracle import assert_same, duck

CASES = [
    (cards.channel_recent_activity, cards.CHANNEL_RECENT_ACTIVITY_SQL),
    (cards.segment_churn_rate, cards.SEGMENT_CHURN_RATE_SQL),
    (cards.last_month_activity, cards.LAST_MONTH_ACTIVITY_SQL),
    (final_status.matured_loans_as_of, final_status.MATURED_LOANS_AS_OF_SQL),
]


@pytest.mark.parametrize("as_of", ["2024-02-01", "2024-04-29", "2024-12-31", "2023-03-31"])
@pytest.mark.parametrize("query,sql", CASES, ids=lambda x: getattr(x, "name", "sql"))
def test_pinned_date(spark, sf_mid, query, sql, as_of):
    pinned = sql.replace("current_date", f"DATE '{as_of}'")
    assert_same(query(spark, sf_mid, as_of=as_of), duck(sf_mid), pinned)
