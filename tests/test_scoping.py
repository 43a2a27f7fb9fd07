"""Role and entity scoping on hand-made users (made up for the test)."""

from __future__ import annotations

import pytest

from loanlens.plans import scoping


@pytest.fixture()
def users(spark):
    rows = [
        (1, " superadmin", True),   # sees every active user
        (2, "ADMIN", True),         # entity 10 and 11
        (3, "admin", False),        # inactive admin, entity 11
        (4, "USER", True),          # entity 10 and 11 (two entities)
        (5, "User ", None),         # NULL activity counts as inactive
        (6, "GUEST", True),         # unknown role sees nobody
        (7, "SUPERADMIN", True),    # another superadmin, entity 10
        (8, "USER", True),          # not mapped to any entity
    ]
    return spark.createDataFrame(rows, "user_id bigint, role string, is_active boolean")


@pytest.fixture()
def members(spark):
    rows = [(1, 10, 2), (2, 11, 2), (3, 11, 3), (4, 10, 4), (5, 11, 4), (6, 11, 4), (7, 10, 7), (8, 12, 5)]
    return spark.createDataFrame(rows, "entity_user_map_id bigint, entity_id bigint, user_id bigint")


def test_visible_users(users, members):
    pairs = {tuple(r) for r in scoping.visible_users_per_viewer.build(users, members).collect()}
    active = {1, 2, 4, 6, 7, 8}
    assert {u for v, u in pairs if v == 1} == active
    assert {u for v, u in pairs if v == 7} == active
    assert {u for v, u in pairs if v == 2} == {2, 4}, "admin: active, non-superadmin, shared entity"
    assert {u for v, u in pairs if v == 3} == {2, 4}, "an inactive admin still sees by entity"
    assert {u for v, u in pairs if v == 4} == {4}
    assert {u for v, u in pairs if v in (5, 6)} == set(), "inactive user, unknown role"
    assert {u for v, u in pairs if v == 8} == {8}


def test_counts_count_each_user_once(users, members):
    counts = {r[0]: (r[1], r[2]) for r in scoping.visible_user_counts.build(users, members).collect()}
    assert counts[2] == (2, 1), "user 4 shares two entities with admin 2 but counts once"
    assert counts[5] == (0, 0) and counts[6] == (0, 0)
    assert counts[1] == (6, 1)


def test_primary_entity(spark):
    rows = [(1, 10, 1, "2024-01-02"), (2, 11, 1, "2024-01-01"), (3, 12, 2, None), (4, 13, 2, "2024-05-01"),
            (6, 15, 3, "2024-01-01"), (5, 14, 3, "2024-01-01")]
    df = spark.createDataFrame(rows, "entity_user_map_id bigint, entity_id bigint, user_id bigint, created_at string") \
        .selectExpr("entity_user_map_id", "entity_id", "user_id", "CAST(created_at AS TIMESTAMP) AS created_at")
    got = {r[0]: r[1] for r in scoping.primary_entity_per_user.build(df).collect()}
    assert got == {1: 11, 2: 13, 3: 14}, "earliest time, NULL time last, ties by smallest mapping id"


def test_shared_pairs_are_symmetric(members):
    got = {(r[0], r[1]): r[2] for r in scoping.shared_entity_user_pairs.build(members).collect()}
    assert got[(2, 4)] == 2 and got[(4, 2)] == 2
    assert all(got[(b, a)] == n for (a, b), n in got.items())
    assert all(a != b for a, b in got)


def test_query_access_flags(spark, sf_mid):
    from loanlens.sources.tables import read_table
    tables = [read_table(spark, sf_mid, t) for t in (
        "app_users", "entity_user_map", "entity_context_map", "context_navigation_map",
        "navigation_query_map", "general_queries")]
    in_scope = {(r[0], r[1]) for r in scoping.general_queries_in_scope.build(*tables).collect()}
    allowed_pair = sorted(in_scope)[0]
    requests = spark.createDataFrame([allowed_pair, (allowed_pair[0], -1), (-5, allowed_pair[1])],
                                     "viewer_id bigint, query_id bigint")
    got = {(r[0], r[1]): r[2] for r in scoping.query_access_flags(requests, *tables).collect()}
    assert got == {allowed_pair: True, (allowed_pair[0], -1): False, (-5, allowed_pair[1]): False}


def test_saved_work_follows_its_owner(spark, users, members):
    from loanlens.plans import saved_work
    analyses = spark.createDataFrame([(1, 2), (2, 5), (3, 8), (4, None), (5, 6)], "analysis_id bigint, user_id bigint")
    seen = {(r.viewer_id, r.analysis_id) for r in saved_work.analyses_in_scope.build(users, members, analyses).collect()}
    # User 5 is inactive but in entity 12; users 6 and 8 are in no entity.
    assert {a for v, a in seen if v == 1} == {1, 2}, "every entity, but not work without an entity"
    assert {a for v, a in seen if v == 2} == {1}
    assert {a for v, a in seen if v == 8} == set(), "own work needs an entity"
    queries = spark.createDataFrame([(10 + i, i) for i in range(1, 6)], "saved_query_id bigint, analysis_id bigint")
    results = spark.createDataFrame([(20 + i, 10 + i) for i in range(1, 7)], "result_id bigint, saved_query_id bigint")
    got = {(r.viewer_id, r.result_id) for r in saved_work.query_results_in_scope.build(users, members, analyses, queries, results).collect()}
    assert {r for v, r in got if v == 7} == {21, 22, 23, 24, 25, 26}, "a superadmin sees results of deleted queries too"
    assert {r for v, r in got if v == 2} == {21}
    assert {v: r for v, r in got if v in (5, 6, 8)} == {5: 22, 6: 25, 8: 23}, "others see what they own"
