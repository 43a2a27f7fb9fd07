"""Role- and entity-based access scoping of users, entities and catalog queries.

Scoping is computed for every viewer at once, as joins, rather than one request at a
time. Visibility is expressed with *scope keys*: a viewer holds keys for what they may
see, a user carries keys for how they can be seen, and visible pairs are the equi-join on
the key:

* SUPERADMIN viewer: key ('all', 0)           - every active user carries ('all', 0);
* ADMIN viewer:      ('entity', e) per entity  - active non-SUPERADMIN users carry one
                                                 ('entity', e) key per entity they are in;
* USER viewer:       ('user', own id)          - every active user carries ('user', id).

Roles are compared after upper-casing and trimming; a user is active only when
``is_active`` is true. Mapping tables may hold repeated pairs; each result is
de-duplicated once at the end. The access tables are small and fixed in size; Spark
broadcasts them by its own size estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions import loans as L
from loanlens.plans.registry import named_query
from loanlens.sources.tables import (ACCESS_REQUESTS, APP_USERS, CONTEXT_NAVIGATION_MAP,
                                     ENTITY_CONTEXT_MAP, ENTITY_USER_MAP, GENERAL_QUERIES, NAVIGATION_QUERY_MAP)

C = F.col


def normalized_role() -> F.Column:
    return F.upper(F.trim(C("role")))


def is_active() -> F.Column:
    return F.coalesce(C("is_active"), F.lit(False))


def memberships(entity_users: DataFrame) -> DataFrame:
    """(entity_id, user_id) pairs. Repeated pairs are not removed here: every result built
    on them is de-duplicated once at the end, which saves a shuffle per use."""
    return entity_users.select("entity_id", "user_id")


def _key(kind: str, ref: F.Column) -> list[F.Column]:
    return [F.lit(kind).alias("scope"), ref.cast("bigint").alias("ref")]


def _pairs(users: DataFrame, entity_users: DataFrame, superadmins: bool = True) -> DataFrame:
    """(viewer_id, user_id) visibility pairs, possibly repeated (a user sharing two entities
    with an admin appears twice); callers de-duplicate once at the end."""
    roles = users.select("user_id", normalized_role().alias("role"), is_active().alias("active"))
    member = memberships(entity_users)
    viewer_keys = (
        roles.where(C("role") == "ADMIN").join(member, "user_id")
        .select(C("user_id").alias("viewer_id"), *_key("entity", C("entity_id")))
        .unionByName(roles.where(C("role") == "USER")
                     .select(C("user_id").alias("viewer_id"), *_key("user", C("user_id")))))
    active = roles.where(C("active"))
    user_keys = (
        active.where(C("role") != "SUPERADMIN").join(member, "user_id")
        .select("user_id", *_key("entity", C("entity_id")))
        .unionByName(active.select("user_id", *_key("user", C("user_id")))))
    if superadmins:
        viewer_keys = viewer_keys.unionByName(
            roles.where(C("role") == "SUPERADMIN").select(C("user_id").alias("viewer_id"),
                                                          *_key("all", F.lit(0))))
        user_keys = user_keys.unionByName(active.select("user_id", *_key("all", F.lit(0))))
    return viewer_keys.join(user_keys, ["scope", "ref"]).select("viewer_id", "user_id")


def visible_pairs(users: DataFrame, entity_users: DataFrame) -> DataFrame:
    """(viewer_id, user_id) for every user each viewer may see."""
    return _pairs(users, entity_users).dropDuplicates()


@named_query(APP_USERS, ENTITY_USER_MAP, chart="Table", batch=False)
def visible_users_per_viewer(users: DataFrame, entity_users: DataFrame) -> DataFrame:
    """For every user as viewer, the active users they may see under the role rules."""
    return visible_pairs(users, entity_users)


_ROLES_SQL = """
roles AS (SELECT user_id, upper(trim(role)) AS role, coalesce(is_active, false) AS active FROM app_users),
m AS (SELECT DISTINCT entity_id, user_id FROM entity_user_map),
vis AS (
  SELECT v.user_id AS viewer_id, u.user_id FROM roles v JOIN roles u ON u.active WHERE v.role = 'SUPERADMIN'
  UNION
  SELECT v.user_id, u.user_id FROM roles v JOIN m mv ON mv.user_id = v.user_id
    JOIN m mu ON mu.entity_id = mv.entity_id JOIN roles u ON u.user_id = mu.user_id
  WHERE v.role = 'ADMIN' AND u.active AND u.role <> 'SUPERADMIN'
  UNION
  SELECT user_id, user_id FROM roles WHERE role = 'USER' AND active)"""

VISIBLE_USERS_PER_VIEWER_SQL = "WITH" + _ROLES_SQL + "\nSELECT viewer_id, user_id FROM vis"


def viewer_entities(users: DataFrame, entity_users: DataFrame,
                    selection: DataFrame | None = None, distinct: bool = True) -> DataFrame:
    """(viewer_id, entity_id) of the entities each viewer may see.

    ``selection`` holds (viewer_id, selected_entity) rows; it only narrows a SUPERADMIN's
    view (0 or no row means every entity). With ``distinct=False`` pairs may repeat, for
    callers that de-duplicate later anyway.
    """
    roles = users.select("user_id", normalized_role().alias("role"))
    member = memberships(entity_users)
    supers = roles.where(C("role") == "SUPERADMIN").select(C("user_id").alias("viewer_id"))
    if selection is not None:
        supers = supers.join(selection.select("viewer_id", "selected_entity"), "viewer_id", "left")
    else:
        supers = supers.withColumn("selected_entity", F.lit(None).cast("bigint"))
    chosen = supers.where(F.coalesce(C("selected_entity"), F.lit(0)) != 0).select(
        "viewer_id", C("selected_entity").cast("bigint").alias("entity_id"))
    # A SUPERADMIN without a selection holds the ('all', 0) key, carried by every entity;
    # any other viewer holds a ('user', id) key per user they may see, carried by that
    # user's entities. One equi-join resolves both.
    viewer_keys = (
        supers.where(F.coalesce(C("selected_entity"), F.lit(0)) == 0)
        .select("viewer_id", *_key("all", F.lit(0)))
        .unionByName(_pairs(users, entity_users, superadmins=False)
                     .select("viewer_id", *_key("user", C("user_id")))))
    entity_keys = (member.select("entity_id", *_key("all", F.lit(0)))
                   .unionByName(member.select("entity_id", *_key("user", C("user_id")))))
    reached = viewer_keys.join(entity_keys, ["scope", "ref"]).select("viewer_id", "entity_id")
    pairs = chosen.unionByName(reached)
    return pairs.dropDuplicates() if distinct else pairs


def _selection_frame(users: DataFrame, selection) -> DataFrame | None:
    if selection is None or isinstance(selection, DataFrame):
        return selection
    rows = [(int(k), int(v)) for k, v in dict(selection).items()]
    return users.sparkSession.createDataFrame(rows, "viewer_id bigint, selected_entity bigint")


@named_query(APP_USERS, ENTITY_USER_MAP, chart="Table", batch=False)
def visible_entities_per_viewer(users: DataFrame, entity_users: DataFrame,
                                selection=None) -> DataFrame:
    """For every user as viewer, the entities whose data they may see. ``selection`` maps
    a viewer to a selected entity (a dict or a (viewer_id, selected_entity) frame)."""
    return viewer_entities(users, entity_users, _selection_frame(users, selection))


ENTITIES_SQL = _ROLES_SQL + """,
ents AS (
  SELECT v.user_id AS viewer_id, m.entity_id FROM roles v, (SELECT DISTINCT entity_id FROM m) m WHERE v.role = 'SUPERADMIN'
  UNION
  SELECT vis.viewer_id, m.entity_id FROM vis JOIN roles v ON v.user_id = vis.viewer_id AND v.role <> 'SUPERADMIN'
    JOIN m ON m.user_id = vis.user_id)"""

VISIBLE_ENTITIES_PER_VIEWER_SQL = "WITH" + ENTITIES_SQL + "\nSELECT viewer_id, entity_id FROM ents"


@named_query(ENTITY_USER_MAP, chart="Table", batch=False)
def primary_entity_per_user(entity_users: DataFrame) -> DataFrame:
    """Each user's earliest entity mapping (ties by smallest mapping id, NULL time last)."""
    order = F.struct(C("created_at").isNull(), C("created_at"), C("entity_user_map_id"))
    return entity_users.groupBy("user_id").agg(F.min_by("entity_id", order).alias("entity_id"))


PRIMARY_ENTITY_PER_USER_SQL = """
SELECT user_id, arg_min(entity_id, (created_at IS NULL, created_at, entity_user_map_id)) AS entity_id
FROM entity_user_map GROUP BY user_id
"""


@named_query(ENTITY_USER_MAP, chart="Table", batch=False)
def shared_entity_user_pairs(entity_users: DataFrame) -> DataFrame:
    """Ordered pairs of different users mapped to a common entity, with the number of
    distinct shared entities. The result is the pair list itself; it is bounded by the
    size of the (fixed-size) mapping table."""
    member = memberships(entity_users).dropDuplicates()
    other = member.select("entity_id", C("user_id").alias("other_user_id"))
    return (member.join(other, "entity_id").where(C("user_id") != C("other_user_id"))
            .groupBy("user_id", "other_user_id").agg(F.count("*").alias("shared_entities")))


SHARED_ENTITY_USER_PAIRS_SQL = """
WITH m AS (SELECT DISTINCT entity_id, user_id FROM entity_user_map)
SELECT a.user_id, b.user_id AS other_user_id, count(*) AS shared_entities
FROM m a JOIN m b ON a.entity_id = b.entity_id AND a.user_id <> b.user_id GROUP BY 1, 2
"""


@named_query(APP_USERS, ENTITY_USER_MAP, chart="Table", batch=False)
def visible_user_counts(users: DataFrame, entity_users: DataFrame) -> DataFrame:
    """Per viewer, how many users, active users and admins they may see."""
    roles = users.select("user_id", normalized_role().alias("role"))
    counts = (visible_pairs(users, entity_users).join(roles, "user_id")
              .groupBy("viewer_id").agg(F.count("*").alias("visible_users"),
                                        L.count_where(C("role") == "ADMIN").alias("visible_admins")))
    viewers = users.select(C("user_id").alias("viewer_id"))
    return viewers.join(counts, "viewer_id", "left").select(
        "viewer_id", F.coalesce(C("visible_users"), F.lit(0)).alias("visible_users"),
        F.coalesce(C("visible_admins"), F.lit(0)).alias("visible_admins"))


VISIBLE_USER_COUNTS_SQL = "WITH" + _ROLES_SQL + """
SELECT r.user_id AS viewer_id, count(vis.user_id) AS visible_users,
  count(*) FILTER (WHERE u.role = 'ADMIN') AS visible_admins
FROM roles r LEFT JOIN vis ON vis.viewer_id = r.user_id LEFT JOIN roles u ON u.user_id = vis.user_id
GROUP BY r.user_id
"""


def _only(df: DataFrame, **ids: int | None) -> DataFrame:
    """Rows with the given ids; an id of None keeps all."""
    for name, wanted in ids.items():
        df = df if wanted is None else df.where(C(name) == wanted)
    return df


@named_query(APP_USERS, ENTITY_USER_MAP, ENTITY_CONTEXT_MAP, CONTEXT_NAVIGATION_MAP,
             chart="Table", batch=False)
def contexts_and_navigations_in_scope(users: DataFrame, entity_users: DataFrame,
                                      entity_contexts: DataFrame,
                                      context_navigations: DataFrame,
                                      context_id: int | None = None) -> DataFrame:
    """For every viewer, the contexts and navigations reachable from their entities, or only
    those of the context ``context_id``."""
    ents = viewer_entities(users, entity_users)
    ec = _only(entity_contexts.select("entity_id", "context_id"), context_id=context_id)
    cn = context_navigations.select("context_id", "navigation_id")
    return (ents.join(ec, "entity_id").join(cn, "context_id")
            .select("viewer_id", "context_id", "navigation_id").dropDuplicates())


CONTEXTS_AND_NAVIGATIONS_IN_SCOPE_SQL = "WITH" + ENTITIES_SQL + """
SELECT DISTINCT e.viewer_id, ec.context_id, cn.navigation_id
FROM ents e JOIN entity_context_map ec ON ec.entity_id = e.entity_id
JOIN context_navigation_map cn ON cn.context_id = ec.context_id
"""


@named_query(APP_USERS, ENTITY_USER_MAP, ENTITY_CONTEXT_MAP, CONTEXT_NAVIGATION_MAP,
             NAVIGATION_QUERY_MAP, GENERAL_QUERIES, chart="Table", batch=False)
def general_queries_in_scope(users: DataFrame, entity_users: DataFrame,
                             entity_contexts: DataFrame, context_navigations: DataFrame,
                             navigation_queries: DataFrame, queries: DataFrame,
                             navigation_id: int | None = None) -> DataFrame:
    """For every viewer, the catalog queries reachable from their entities, with the
    number of distinct navigations that reach each; or only those of one navigation."""
    # Viewers meet navigations once each, however many entities and contexts lead there.
    reach = (viewer_entities(users, entity_users)
             .join(entity_contexts.select("entity_id", "context_id"), "entity_id")
             .join(_only(context_navigations.select("context_id", "navigation_id"), navigation_id=navigation_id), "context_id")
             .select("viewer_id", "navigation_id").distinct())
    nq = (navigation_queries.select("navigation_id", "query_id").distinct()
          .join(queries.select("query_id"), "query_id", "left_semi"))
    return (reach.join(nq, "navigation_id").groupBy("viewer_id", "query_id")
            .agg(F.count("*").alias("navigations")))


GENERAL_QUERIES_IN_SCOPE_SQL = "WITH" + ENTITIES_SQL + """
SELECT e.viewer_id, nq.query_id, count(DISTINCT cn.navigation_id) AS navigations
FROM ents e JOIN entity_context_map ec ON ec.entity_id = e.entity_id
JOIN context_navigation_map cn ON cn.context_id = ec.context_id
JOIN navigation_query_map nq ON nq.navigation_id = cn.navigation_id
WHERE nq.query_id IN (SELECT query_id FROM general_queries)
GROUP BY 1, 2
"""


@named_query(CONTEXT_NAVIGATION_MAP, NAVIGATION_QUERY_MAP, GENERAL_QUERIES, chart="Table",
             batch=False)
def context_navigation_tree(context_navigations: DataFrame, navigation_queries: DataFrame,
                            queries: DataFrame) -> DataFrame:
    """Each context with its navigations as a sorted list and the number of distinct
    catalog queries reachable under it (queries missing from the catalog are not counted).

    The list holds the distinct navigations of one context, which the mapping table bounds."""
    cn = context_navigations.select("context_id", "navigation_id")
    nq = (navigation_queries.select("navigation_id", "query_id")
          .join(queries.select("query_id"), "query_id", "left_semi"))
    return (cn.join(nq, "navigation_id", "left").groupBy("context_id")
            .agg(F.sort_array(F.collect_set("navigation_id")).alias("navigations"),
                 F.count_distinct("query_id").alias("queries")))


CONTEXT_NAVIGATION_TREE_SQL = """
WITH cn AS (SELECT DISTINCT context_id, navigation_id FROM context_navigation_map),
nq AS (SELECT DISTINCT navigation_id, query_id FROM navigation_query_map
       WHERE query_id IN (SELECT query_id FROM general_queries))
SELECT cn.context_id, list_sort(list(DISTINCT cn.navigation_id)) AS navigations,
  CAST(count(DISTINCT nq.query_id) AS BIGINT) AS queries
FROM cn LEFT JOIN nq ON nq.navigation_id = cn.navigation_id GROUP BY cn.context_id
"""


def query_access_flags(requests: DataFrame, users: DataFrame, entity_users: DataFrame,
                       entity_contexts: DataFrame, context_navigations: DataFrame,
                       navigation_queries: DataFrame, queries: DataFrame) -> DataFrame:
    """Answer access checks in bulk: ``requests`` holds (viewer_id, query_id) pairs and each
    comes back with ``allowed`` = the query is in the viewer's scope.

    Only the asked pairs are looked up (a left join against the in-scope pairs), so the
    cost follows the requests, not viewers x catalog.
    """
    in_scope = general_queries_in_scope.build(users, entity_users, entity_contexts,
                                              context_navigations, navigation_queries, queries)
    return (requests.join(in_scope.select("viewer_id", "query_id", F.lit(True).alias("allowed")),
                          ["viewer_id", "query_id"], "left")
            .withColumn("allowed", F.coalesce(C("allowed"), F.lit(False))))


@named_query(ACCESS_REQUESTS, APP_USERS, ENTITY_USER_MAP, ENTITY_CONTEXT_MAP, CONTEXT_NAVIGATION_MAP,
             NAVIGATION_QUERY_MAP, GENERAL_QUERIES, chart="Table", batch=False)
def general_query_access_flags(requests: DataFrame, users: DataFrame, *tables: DataFrame) -> DataFrame:
    """For every viewer and catalog query they asked for, whether they may open it: a SUPERADMIN
    every query of the catalog, others those in their scope."""
    asked = (requests.where("query_id is not null").select(C("user_id").alias("viewer_id"), "query_id").distinct())
    known = tables[-1].select("query_id", F.lit(True).alias("known"))
    supers = users.where(normalized_role() == "SUPERADMIN").select(C("user_id").alias("viewer_id"), F.lit(True).alias("super"))
    return (query_access_flags(asked, users, *tables).join(known, "query_id", "left").join(supers, "viewer_id", "left")
            .select("viewer_id", "query_id", (C("allowed") | F.coalesce(C("super") & C("known"), F.lit(False))).alias("may_open")))


GENERAL_QUERY_ACCESS_FLAGS_SQL = "WITH" + ENTITIES_SQL + """,
open AS (
  SELECT e.viewer_id, nq.query_id FROM ents e JOIN entity_context_map ec ON ec.entity_id = e.entity_id
    JOIN context_navigation_map cn ON cn.context_id = ec.context_id
    JOIN navigation_query_map nq ON nq.navigation_id = cn.navigation_id
  UNION SELECT user_id, query_id FROM roles, general_queries WHERE role = 'SUPERADMIN')
SELECT DISTINCT r.user_id AS viewer_id, r.query_id, o.query_id IS NOT NULL AND g.query_id IS NOT NULL AS may_open
FROM access_requests r LEFT JOIN open o ON o.viewer_id = r.user_id AND o.query_id = r.query_id
LEFT JOIN general_queries g ON g.query_id = r.query_id WHERE r.query_id IS NOT NULL
"""


@named_query(APP_USERS, ENTITY_USER_MAP, ENTITY_CONTEXT_MAP, CONTEXT_NAVIGATION_MAP,
             NAVIGATION_QUERY_MAP, GENERAL_QUERIES, chart="Table", batch=False)
def catalog_pages_per_viewer(users: DataFrame, entity_users: DataFrame, entity_contexts: DataFrame,
                             context_navigations: DataFrame, navigation_queries: DataFrame, queries: DataFrame,
                             context_id: int | None = None, navigation_id: int | None = None) -> DataFrame:
    """For every viewer, the catalog queries on each navigation page they may open, or only on
    the pages of one context or one navigation."""
    pages = _only(contexts_and_navigations_in_scope.build(users, entity_users, entity_contexts, context_navigations, context_id),
                  navigation_id=navigation_id)
    listed = (navigation_queries.select("navigation_id", "query_id").distinct()
              .join(queries.select("query_id", "query_str", "chart_type"), "query_id"))
    return pages.join(listed, "navigation_id").select(
        "viewer_id", "context_id", "navigation_id", "query_id", "query_str", "chart_type")


CATALOG_PAGES_PER_VIEWER_SQL = "WITH" + ENTITIES_SQL + """
SELECT DISTINCT e.viewer_id, cn.context_id, cn.navigation_id, g.query_id, g.query_str, g.chart_type
FROM ents e JOIN entity_context_map ec ON ec.entity_id = e.entity_id
JOIN context_navigation_map cn ON cn.context_id = ec.context_id
JOIN navigation_query_map nq ON nq.navigation_id = cn.navigation_id JOIN general_queries g ON g.query_id = nq.query_id
"""
