"""Who may see the saved work: analyses, their dashboards, ad-hoc queries and results.

An analysis is visible through its owner: a viewer sees it if the owner is mapped to an entity
that the viewer may see (``scoping.viewer_entities``). Dashboards and saved queries follow the
analysis they name. Work without an owner in any entity is in nobody's scope.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.plans import scoping
from loanlens.plans.registry import named_query
from loanlens.sources.tables import (ACCESS_REQUESTS, ANALYSES, APP_USERS, CONTEXT_NAVIGATION_MAP, DASHBOARDS,
                                     ENTITY_CONTEXT_MAP, ENTITY_USER_MAP, QUERY_RESULTS, SAVED_QUERIES)

C = F.col
ITEMS = ("context", "navigation", "analysis", "dashboard", "saved_query")


@named_query(APP_USERS, ENTITY_USER_MAP, ANALYSES, batch=False)
def analyses_in_scope(users: DataFrame, entity_users: DataFrame, analyses: DataFrame) -> DataFrame:
    """For every viewer, the analyses whose owner belongs to an entity they may see."""
    owned = (analyses.select("analysis_id", C("user_id").alias("owner_id"))
             .join(entity_users.select("entity_id", C("user_id").alias("owner_id")), "owner_id"))
    return (scoping.viewer_entities(users, entity_users).join(owned, "entity_id")
            .select("viewer_id", "analysis_id", "owner_id").dropDuplicates())


_ANALYSES_SQL = scoping.ENTITIES_SQL + """,
seen AS (SELECT DISTINCT e.viewer_id, a.analysis_id, a.user_id AS owner_id
         FROM analyses a JOIN m ON m.user_id = a.user_id JOIN ents e ON e.entity_id = m.entity_id)"""

ANALYSES_IN_SCOPE_SQL = "WITH" + _ANALYSES_SQL + "\nSELECT viewer_id, analysis_id, owner_id FROM seen"


@named_query(APP_USERS, ENTITY_USER_MAP, ANALYSES, DASHBOARDS, batch=False)
def dashboards_in_scope(users: DataFrame, entity_users: DataFrame, analyses: DataFrame,
                        dashboards: DataFrame) -> DataFrame:
    """For every viewer, the dashboards of the analyses they may see."""
    seen = analyses_in_scope.build(users, entity_users, analyses)
    return seen.join(dashboards.select("dashboard_id", "analysis_id"), "analysis_id").select(
        "viewer_id", "dashboard_id", "analysis_id")


DASHBOARDS_IN_SCOPE_SQL = "WITH" + _ANALYSES_SQL + """
SELECT viewer_id, dashboard_id, d.analysis_id FROM seen JOIN dashboards d ON d.analysis_id = seen.analysis_id
"""


@named_query(APP_USERS, ENTITY_USER_MAP, ANALYSES, SAVED_QUERIES, batch=False)
def saved_queries_in_scope(users: DataFrame, entity_users: DataFrame, analyses: DataFrame, saved_queries: DataFrame,
                           analysis_id: int | None = None, dashboard_id: int | None = None,
                           context_id: int | None = None) -> DataFrame:
    """For every viewer, the saved ad-hoc queries of the analyses they may see; each id given
    keeps only the queries that carry it."""
    queries = saved_queries.select("saved_query_id", "analysis_id", "dashboard_id", "context_id")
    for name, wanted in (("analysis_id", analysis_id), ("dashboard_id", dashboard_id), ("context_id", context_id)):
        if wanted is not None:
            queries = queries.where(C(name) == wanted)
    return (analyses_in_scope.build(users, entity_users, analyses).join(queries, "analysis_id")
            .select("viewer_id", "saved_query_id", "analysis_id", "dashboard_id", "context_id"))


SAVED_QUERIES_IN_SCOPE_SQL = "WITH" + _ANALYSES_SQL + """
SELECT viewer_id, saved_query_id, q.analysis_id, dashboard_id, context_id
FROM seen JOIN saved_queries q ON q.analysis_id = seen.analysis_id
"""


@named_query(APP_USERS, ENTITY_USER_MAP, ANALYSES, SAVED_QUERIES, QUERY_RESULTS, batch=False)
def query_results_in_scope(users: DataFrame, entity_users: DataFrame, analyses: DataFrame,
                           saved_queries: DataFrame, results: DataFrame) -> DataFrame:
    """For every viewer, the saved results they may see.

    A SUPERADMIN sees every result, an ADMIN those of the analyses in scope, and everyone else
    those of the analyses they own, whether or not they are active or in an entity.
    """
    roles = users.select(C("user_id").alias("viewer_id"), scoping.normalized_role().alias("role"))
    results = results.select("result_id", "saved_query_id")
    seen = (analyses_in_scope.build(users, entity_users, analyses).select("viewer_id", "analysis_id")
            .join(roles.where(C("role") == "ADMIN"), "viewer_id", "left_semi"))
    own = (analyses.select(C("user_id").alias("viewer_id"), "analysis_id")
           .join(roles.where(~C("role").isin("SUPERADMIN", "ADMIN")), "viewer_id", "left_semi"))
    of_analyses = (seen.union(own).join(saved_queries.select("saved_query_id", "analysis_id"), "analysis_id")
                   .join(results, "saved_query_id"))
    # The SUPERADMINs are a few of the users; every result lists them where it is read.
    supers = roles.where(C("role") == "SUPERADMIN").agg(F.collect_list("viewer_id")).scalar()
    everything = results.withColumn("viewers", supers).withColumn("viewer_id", F.explode("viewers"))
    columns = ["viewer_id", "result_id", "saved_query_id"]
    return of_analyses.select(*columns).union(everything.select(*columns))


QUERY_RESULTS_IN_SCOPE_SQL = "WITH" + _ANALYSES_SQL + """
SELECT v.user_id AS viewer_id, r.result_id, r.saved_query_id
FROM roles v, query_results r
LEFT JOIN saved_queries q ON q.saved_query_id = r.saved_query_id LEFT JOIN analyses a ON a.analysis_id = q.analysis_id
WHERE CASE v.role WHEN 'SUPERADMIN' THEN true
                  WHEN 'ADMIN' THEN (v.user_id, a.analysis_id) IN (SELECT (viewer_id, analysis_id) FROM seen)
                  ELSE a.user_id = v.user_id END
"""


def _as_items(df: DataFrame, kind: str, *more: str) -> DataFrame:
    return df.select(*more, F.lit(kind).alias("item_type"), C(f"{kind}_id").alias("item_id"))


def _union(frames: list[DataFrame]) -> DataFrame:
    first, *rest = frames
    for frame in rest:
        first = first.union(frame)
    return first


@named_query(ACCESS_REQUESTS, APP_USERS, ENTITY_USER_MAP, ENTITY_CONTEXT_MAP, CONTEXT_NAVIGATION_MAP, ANALYSES,
             DASHBOARDS, SAVED_QUERIES, batch=False)
def item_access_flags(requests: DataFrame, users: DataFrame, entity_users: DataFrame, entity_contexts: DataFrame,
                      context_navigations: DataFrame, analyses: DataFrame, dashboards: DataFrame,
                      saved_queries: DataFrame) -> DataFrame:
    """For every viewer and item they asked for, whether they may open it.

    Items are contexts, navigations, analyses, dashboards and saved queries. A SUPERADMIN may
    open all that exist, others those in their scope. The request log is reduced to distinct
    pairs before it is joined, so a viewer with very many requests is no burden.
    """
    asked = (requests.select(C("user_id").alias("viewer_id"), F.explode(F.array(*[
                F.struct(F.lit(kind).alias("item_type"), C(f"{kind}_id").alias("item_id")) for kind in ITEMS])).alias("item"))
             .where("item.item_id is not null").select("viewer_id", "item.*").distinct())
    contexts = (scoping.viewer_entities(users, entity_users)
                .join(entity_contexts.select("entity_id", "context_id"), "entity_id").select("viewer_id", "context_id").distinct())
    seen = analyses_in_scope.build(users, entity_users, analyses)
    in_scope = _union([
        _as_items(contexts, "context", "viewer_id"),
        _as_items(contexts.join(context_navigations.select("context_id", "navigation_id"), "context_id"), "navigation", "viewer_id"),
        _as_items(seen, "analysis", "viewer_id"),
        _as_items(seen.join(dashboards.select("dashboard_id", "analysis_id"), "analysis_id"), "dashboard", "viewer_id"),
        _as_items(seen.join(saved_queries.select("saved_query_id", "analysis_id"), "analysis_id"), "saved_query", "viewer_id"),
    ]).distinct().withColumn("allowed", F.lit(True))
    existing = _union([
        _as_items(entity_contexts, "context"), _as_items(context_navigations, "context"),
        _as_items(context_navigations, "navigation"), _as_items(analyses, "analysis"),
        _as_items(dashboards, "dashboard"), _as_items(saved_queries, "saved_query"),
    ]).distinct().withColumn("exists", F.lit(True))
    supers = users.where(scoping.normalized_role() == "SUPERADMIN").select(C("user_id").alias("viewer_id"), F.lit(True).alias("super"))
    return (asked.join(in_scope, ["viewer_id", "item_type", "item_id"], "left")
            .join(existing, ["item_type", "item_id"], "left").join(supers, "viewer_id", "left")
            .select("viewer_id", "item_type", "item_id",
                    F.coalesce(C("allowed"), C("super") & C("exists"), F.lit(False)).alias("may_open")))


ITEM_ACCESS_FLAGS_SQL = "WITH" + _ANALYSES_SQL + """,
asked AS (
  SELECT user_id AS viewer_id, 'context' AS item_type, context_id AS item_id FROM access_requests
  UNION SELECT user_id, 'navigation', navigation_id FROM access_requests
  UNION SELECT user_id, 'analysis', analysis_id FROM access_requests
  UNION SELECT user_id, 'dashboard', dashboard_id FROM access_requests
  UNION SELECT user_id, 'saved_query', saved_query_id FROM access_requests),
ctx AS (SELECT e.viewer_id, ec.context_id FROM ents e JOIN entity_context_map ec ON ec.entity_id = e.entity_id),
work AS (SELECT 'analysis' AS item_type, analysis_id AS item_id, analysis_id FROM analyses
  UNION ALL SELECT 'dashboard', dashboard_id, analysis_id FROM dashboards
  UNION ALL SELECT 'saved_query', saved_query_id, analysis_id FROM saved_queries),
known AS (SELECT item_type, item_id FROM work
  UNION SELECT 'context', context_id FROM entity_context_map UNION SELECT 'context', context_id FROM context_navigation_map
  UNION SELECT 'navigation', navigation_id FROM context_navigation_map),
open AS (SELECT viewer_id, 'context' AS item_type, context_id AS item_id FROM ctx
  UNION SELECT viewer_id, 'navigation', navigation_id FROM ctx JOIN context_navigation_map cn ON cn.context_id = ctx.context_id
  UNION SELECT viewer_id, item_type, item_id FROM seen JOIN work ON work.analysis_id = seen.analysis_id
  UNION SELECT user_id, item_type, item_id FROM roles, known WHERE role = 'SUPERADMIN')
SELECT a.viewer_id, a.item_type, a.item_id, o.item_id IS NOT NULL AS may_open
FROM asked a LEFT JOIN open o ON o.viewer_id = a.viewer_id AND o.item_type = a.item_type AND o.item_id = a.item_id
WHERE a.item_id IS NOT NULL
"""
