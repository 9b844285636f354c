"""Menu hierarchy and role grants.

A grant request asks that a role hold a menu node and, with it, every active
ancestor of the node. The job resolves the node named by the request, walks
up the hierarchy, previews each required (role, node) pair as already
assigned, to reactivate or to insert, then produces the next grants table.
Everything runs for all requests and roles at once.

Sizes: menu nodes and roles are dimensions (broadcast); grants grow with
roles x menus; requests are a queue. A request's required set is bounded by
the depth cap (21 nodes).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import fill_blank, normalize_path
from ledgerlake.functions.timecols import ntz
from ledgerlake.operators.relational import broadcast_dimension, number_rows, preference
from ledgerlake.session import cut_lineage

MAX_ANCESTOR_LEVEL = 20

GRANT_COLUMNS = ["grant_id", "role_id", "menu_id", "status", "banner", "image", "created_by", "created_at",
                 "updated_by", "updated_at"]


def grant_requests(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("kind") == "grant").select("seq", "tenant_id", "role_id", "menu_search")


def path_pieces(nodes: DataFrame) -> DataFrame:
    """Every distinct run of up to three characters in each node's ``path``, as ``piece``."""
    places = F.sequence(F.lit(1), F.greatest(F.length("path"), F.lit(1)))
    pieces = F.array_distinct(F.flatten(F.transform(places, lambda at: F.array(
        *[F.substring("path", at, F.lit(size)) for size in range(4)]))))
    return nodes.select("menu_id", "path", F.explode(pieces).alias("piece"))


def rarest_pieces(searches: DataFrame, index: DataFrame) -> DataFrame:
    """For each search ``text``, that run of three characters which the fewest paths hold; none if one is in no path."""
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.length("text") - 2, F.lit(1))),
                       lambda at: F.substring("text", at, F.lit(3)))
    held = index.groupBy("piece").agg(F.count(F.lit(1)).alias("held"))
    counted = searches.select("text", F.explode(runs).alias("piece")).join(held, "piece", "left")
    return counted.groupBy("text").agg(F.min_by("piece", F.coalesce("held", F.lit(0))).alias("piece"), F.count_if(
        F.col("held").isNull()).alias("unheard")).where("unheard = 0").select("text", "piece")


def resolve_menu(requests: DataFrame, menus: DataFrame) -> DataFrame:
    """The active node each grant request names: a path fragment match wins over a name match, then the lowest id.

    Each distinct search is matched once, and only with the paths that hold its rarest three characters: a
    search that starts like every path still meets few of them.
    """
    reqs = grant_requests(requests).withColumn("text", F.lower("menu_search"))
    searches = reqs.select("text", F.trim("text").alias("name")).where("text IS NOT NULL").distinct()
    nodes = menus.where(F.col("status") == 1).select(
        "menu_id", normalize_path("path").alias("path"), F.lower(F.trim("menu_name")).alias("name"))
    index = path_pieces(nodes)
    by_path = index.join(rarest_pieces(searches, index), "piece").where(
        F.contains("path", "text")).groupBy("text").agg(F.min("menu_id").alias("of_path"))
    by_name = searches.join(nodes.groupBy("name").agg(F.min("menu_id").alias("of_name")), "name").select("text", "of_name")
    found = F.coalesce("of_path", "of_name")
    return reqs.join(by_path, "text", "left").join(by_name, "text", "left").select(
        "seq", "role_id", found.alias("menu_id"),
        F.when(F.col("of_path").isNotNull(), "path").when(F.col("of_name").isNotNull(), "name").alias("matched_by"))


def ancestor_closure(seeds: DataFrame, menus: DataFrame, max_level: int = MAX_ANCESTOR_LEVEL) -> DataFrame:
    """Each active seed with its active ancestors and their minimum distance.

    Every seed carries its walk as an array and takes one step per level
    through a broadcast of the active parent links (a dimension), so the whole
    walk is one stage of ``max_level`` narrow joins with no shuffle. The walk
    stops at a NULL, missing or inactive parent; a cycle runs to the cap and
    the minimum level removes the repeats.
    """
    nodes = menus.select("menu_id", "parent_id", "status")
    active = nodes.where(F.col("status") == 1)
    links = broadcast_dimension(
        nodes.select(F.col("menu_id").alias("_child"), F.col("parent_id").alias("_parent"))
        .join(active.select(F.col("menu_id").alias("_parent")), "_parent")
    )
    state = (
        seeds.select("seed_id").where(F.col("seed_id").isNotNull()).distinct()
        .join(broadcast_dimension(active.select(F.col("menu_id").alias("seed_id"))), "seed_id")
        .select("seed_id", F.col("seed_id").alias("_cur"),
                F.array(F.struct(F.col("seed_id").alias("menu_id"), F.lit(0).alias("level"))).alias("_path"))
    )
    for level in range(1, max_level + 1):
        step = state.join(links, F.col("_cur") == F.col("_child"), "left")
        state = step.select(
            "seed_id", F.col("_parent").alias("_cur"),
            F.when(F.col("_parent").isNotNull(),
                   F.array_append("_path", F.struct(F.col("_parent").alias("menu_id"), F.lit(level).alias("level"))))
            .otherwise(F.col("_path")).alias("_path"),
        )
    visits = state.select("seed_id", F.explode("_path").alias("v"))
    return visits.groupBy("seed_id", F.col("v.menu_id").alias("menu_id")).agg(
        F.min("v.level").cast("int").alias("level")
    )


def resolve_and_walk(requests: DataFrame, menus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolved request menus and their ancestor closure, computed once for all consumers."""
    resolved = resolve_menu(requests, menus)
    return resolved, ancestor_closure(resolved.select(F.col("menu_id").alias("seed_id")), menus)


def check_grant_requests(requests: DataFrame, roles: DataFrame, menus: DataFrame,
                         walked: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The first failing check of each grant request; passing requests give no row."""
    resolved, closure = walked or resolve_and_walk(requests, menus)
    seeds_with_nodes = closure.select(F.col("seed_id").alias("menu_id")).distinct().withColumn("_closed", F.lit(True))
    rows = (
        grant_requests(requests)
        .join(resolved.select("seq", "menu_id"), "seq", "left")
        .join(broadcast_dimension(roles.select("role_id", F.col("tenant_id").alias("_role_tenant"),
                                               F.col("status").alias("_role_status"))), "role_id", "left")
        .join(seeds_with_nodes, "menu_id", "left")
    )
    check = (
        F.when(F.coalesce(F.col("_role_status") != 1, F.lit(True)), "role_inactive")
        .when(~F.col("_role_tenant").eqNullSafe(F.col("tenant_id")), "role_other_tenant")
        .when(F.col("menu_id").isNull(), "menu_not_found")
        .when(F.col("_closed").isNull(), "empty_closure")
    )
    return rows.select("seq", "role_id", check.alias("check")).where(F.col("check").isNotNull())


def passing_requests(requests: DataFrame, roles: DataFrame, menus: DataFrame,
                     walked: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Grant requests that pass every check."""
    failing = check_grant_requests(requests, roles, menus, walked).select("seq")
    return requests.where(F.col("kind") == "grant").join(failing, "seq", "left_anti")


def required_pairs(requests: DataFrame, menus: DataFrame,
                   walked: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """(role, node, tenant) pairs every grant request needs, with the node's minimum distance.

    ``walked`` may hold a resolution and closure computed over a superset of
    ``requests``; only the requests given here are used.
    """
    resolved, closure = walked or resolve_and_walk(requests, menus)
    reqs = grant_requests(requests).select("seq", "tenant_id").join(resolved.select("seq", "role_id", "menu_id"),
                                                                    "seq")
    return (
        reqs.join(closure.withColumnRenamed("menu_id", "node_id"), F.col("menu_id") == F.col("seed_id"))
        .groupBy("role_id", F.col("node_id").alias("menu_id"), "tenant_id")
        .agg(F.min("level").alias("level"))
    )


def _donors(grants: DataFrame, roles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Best active donor grant per (menu, tenant) and per menu: administrators first, then highest id."""
    active_roles = broadcast_dimension(
        roles.where(F.col("status") == 1).select("role_id", F.col("tenant_id").alias("donor_tenant"), "is_admin")
    )
    held = grants.where(F.col("status") == 1).join(active_roles, "role_id")
    rank = F.struct(
        F.coalesce(F.col("is_admin"), F.lit(False)).alias("admin"), F.col("grant_id"),
    )
    pick = F.max_by(F.struct("grant_id", "banner", "image"), rank).alias("d")
    per_tenant = held.groupBy("menu_id", "donor_tenant").agg(pick)
    per_menu = held.groupBy("menu_id").agg(pick)
    return per_tenant, per_menu


def plan_grants(requests: DataFrame, roles: DataFrame, menus: DataFrame, grants: DataFrame,
                walked: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Preview of every required (role, node, tenant): action, row counts and the donor's banner and image.

    The donor prefers a grant held by a role of the request's tenant, then an
    administrator role, then the highest grant id. It is ranked once per
    (menu, tenant) and once per menu and chosen by falling back between the
    two, so no request is paired with every grant.
    """
    pairs = required_pairs(requests, menus, walked)
    counts = grants.groupBy("role_id", "menu_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("status") == 1).alias("active_rows")
    )
    per_tenant, per_menu = _donors(grants, roles)
    planned = (
        pairs.join(counts, ["role_id", "menu_id"], "left")
        .join(per_tenant.select("menu_id", F.col("donor_tenant").alias("tenant_id"), F.col("d").alias("dt")),
              ["menu_id", "tenant_id"], "left")
        .join(per_menu.select("menu_id", F.col("d").alias("dm")), "menu_id", "left")
    )
    donor = F.coalesce(F.col("dt"), F.col("dm"))
    rows = F.coalesce(F.col("rows"), F.lit(0))
    active = F.coalesce(F.col("active_rows"), F.lit(0))
    action = F.when(active > 0, "ASSIGNED").when(rows > 0, "REACTIVATE").otherwise("INSERT")
    return planned.select(
        "role_id", "menu_id", "tenant_id", "level", action.alias("action"), rows.alias("rows"),
        active.alias("active_rows"), donor["grant_id"].alias("donor_grant_id"),
        donor["banner"].alias("donor_banner"), donor["image"].alias("donor_image"),
    )


def _pair_donor(plan: DataFrame, roles: DataFrame) -> DataFrame:
    """One plan row per (role, node): the row of the role's own tenant, else the lowest tenant id."""
    own = broadcast_dimension(roles.select("role_id", F.col("tenant_id").alias("_own")))
    w = Window.partitionBy("role_id", "menu_id").orderBy(
        *preference(F.col("tenant_id").eqNullSafe(F.col("_own"))), F.col("tenant_id")
    )
    return (
        plan.join(own, "role_id", "left")
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select("role_id", "menu_id", "action", "donor_banner", "donor_image")
    )


def reactivate_grants(grants: DataFrame, plan: DataFrame, roles: DataFrame, user: int,
                      as_of: dt.datetime) -> DataFrame:
    """Activate the newest row of every planned pair, fill blank banner and image from the donor, stamp audit."""
    pairs = _pair_donor(plan, roles)
    newest = grants.groupBy("role_id", "menu_id").agg(F.max("grant_id").alias("grant_id"))
    targets = newest.join(pairs, ["role_id", "menu_id"]).select(
        "grant_id", "donor_banner", "donor_image", F.lit(True).alias("_hit")
    )
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return grants.join(targets, "grant_id", "left").select(
        "grant_id", "role_id", "menu_id",
        F.when(hit, F.lit(1)).otherwise(F.col("status")).cast("int").alias("status"),
        F.when(hit, fill_blank("banner", F.col("donor_banner"))).otherwise(F.col("banner")).alias("banner"),
        F.when(hit, fill_blank("image", F.col("donor_image"))).otherwise(F.col("image")).alias("image"),
        "created_by", "created_at",
        F.when(hit, F.lit(user).cast("long")).otherwise(F.col("updated_by")).alias("updated_by"),
        F.when(hit, ntz(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def insert_missing_grants(grants: DataFrame, plan: DataFrame, roles: DataFrame, user: int,
                          as_of: dt.datetime) -> DataFrame:
    """New active rows for planned pairs without any grant row, numbered above the current maximum id.

    New ids follow the current maximum in (role, menu) order, numbered by
    range partitions with per-partition offsets (no single-task window).
    """
    pairs = _pair_donor(plan, roles).where(F.col("action") == "INSERT")
    top = grants.agg(F.coalesce(F.max("grant_id"), F.lit(0)).alias("top")).first().top
    numbered = number_rows(pairs, [F.col("role_id"), F.col("menu_id")], "_n", int(top) + 1)
    return numbered.select(
        F.col("_n").alias("grant_id"),
        "role_id", "menu_id", F.lit(1).cast("int").alias("status"),
        F.col("donor_banner").alias("banner"), F.col("donor_image").alias("image"),
        F.lit(user).cast("long").alias("created_by"), ntz(as_of).alias("created_at"),
        F.lit(None).cast("long").alias("updated_by"), F.lit(None).cast("timestamp_ntz").alias("updated_at"),
    )


def check_grant_coverage(required: DataFrame, grants: DataFrame) -> DataFrame:
    """Required (role, node) pairs without an active grant row."""
    active = grants.where(F.col("status") == 1).select("role_id", "menu_id")
    return required.select("role_id", "menu_id").distinct().join(active, ["role_id", "menu_id"], "left_anti")


def effective_grants(plan: DataFrame, grants: DataFrame, menus: DataFrame) -> DataFrame:
    """Active grant rows of every planned (role, node, level), root first, duplicates kept."""
    wanted = plan.select("role_id", "menu_id", "level").distinct()
    rows = wanted.join(grants.where(F.col("status") == 1), ["role_id", "menu_id"]).join(
        broadcast_dimension(menus.select("menu_id", "menu_name")), "menu_id", "left"
    )
    return rows.select("role_id", "menu_id", "level", "grant_id", "menu_name", "banner", "image").orderBy(
        "role_id", F.col("level").desc(), "menu_id", "grant_id"
    )


def menu_tree_paths(menus: DataFrame) -> DataFrame:
    """Every node's root, depth and inactive nodes on its path, or why it has none.

    Pointer doubling: each round every unresolved node jumps to its pointer's
    pointer, so a path of length d resolves in about log2(d) rounds. A pointer
    that has moved more steps than there are nodes must be going round a
    cycle. Each round is checkpointed to the shared checkpoint folder so the
    plan does not double with the rounds.
    """
    from ledgerlake.session import checkpoint_root

    checkpoint_root(menus.sparkSession)
    nodes = menus.select("menu_id", "parent_id", F.when(F.col("status") != 1, 1).otherwise(0).alias("_bad"))
    ids = nodes.select(F.col("menu_id").alias("parent_id"), F.lit(True).alias("_exists"))
    start = nodes.join(ids, "parent_id", "left")
    state = start.select(
        "menu_id",
        F.when(F.col("parent_id").isNotNull() & F.col("_exists").isNotNull(), F.col("parent_id")).alias("ptr"),
        F.lit(1).cast("long").alias("steps"),
        F.col("_bad").cast("long").alias("inact"),
        F.when(F.col("parent_id").isNull(), "root")
        .when(F.col("_exists").isNull(), "missing_parent").alias("outcome"),
        F.when(F.col("parent_id").isNull(), F.col("menu_id")).alias("root_id"),
        F.when(F.col("parent_id").isNull(), F.lit(0)).cast("long").alias("depth"),
        F.when(F.col("parent_id").isNull(), F.col("_bad")).cast("long").alias("inactive_on_path"),
    ).checkpoint()
    total = state.count()
    while state.where(F.col("outcome").isNull()).limit(1).count() > 0:
        s, t = state.alias("s"), state.alias("t")
        joined = s.join(t, F.col("s.ptr") == F.col("t.menu_id"), "left")
        unresolved = F.col("s.outcome").isNull()
        t_out = F.col("t.outcome")
        steps = F.col("s.steps") + F.col("t.steps")
        outcome = (
            F.when(~unresolved, F.col("s.outcome"))
            .when(t_out.isNotNull(), t_out)
            .when(steps > total, "cycle")
        )
        state = joined.select(
            F.col("s.menu_id").alias("menu_id"),
            F.when(unresolved & t_out.isNull(), F.col("t.ptr")).alias("ptr"),
            F.when(unresolved & t_out.isNull(), steps).otherwise(F.col("s.steps")).alias("steps"),
            F.when(unresolved & t_out.isNull(), F.col("s.inact") + F.col("t.inact")).otherwise(
                F.col("s.inact")).alias("inact"),
            outcome.alias("outcome"),
            F.when(~unresolved, F.col("s.root_id")).when(t_out == "root", F.col("t.root_id")).alias("root_id"),
            F.when(~unresolved, F.col("s.depth")).when(t_out == "root", F.col("s.steps") + F.col("t.depth")).alias(
                "depth"),
            F.when(~unresolved, F.col("s.inactive_on_path")).when(
                t_out == "root", F.col("s.inact") + F.col("t.inactive_on_path")).alias("inactive_on_path"),
        ).checkpoint()
    root = F.col("outcome") == "root"
    return state.select(
        "menu_id", "outcome",
        F.when(root, F.col("root_id")).alias("root_id"),
        F.when(root, F.col("depth")).cast("int").alias("depth"),
        F.when(root, F.col("inactive_on_path")).cast("int").alias("inactive_on_path"),
    )


def tenant_administrators(assignments: DataFrame, administrators: DataFrame, roles: DataFrame) -> DataFrame:
    """Who administers each tenant and with which role, where assignment, person and role are all active.

    Repeated assignments count once. Names are trimmed; a blank surname or address is NULL.
    """
    def tidy(name: str) -> Column:
        return F.nullif(F.trim(name), F.lit("")).alias(name)

    people = administrators.where("status = 1").select(
        "administrator_id", *[tidy(c) for c in ("first_names", "surname", "second_surname", "email")])
    held = assignments.where("status = 1").select("tenant_id", "administrator_id", "role_id").distinct()
    live = roles.where("status = 1").select("role_id", tidy("short_name"), tidy("long_name"), "is_admin")
    return held.join(people, "administrator_id").join(broadcast_dimension(live), "role_id").select(
        "tenant_id", "administrator_id", "first_names", "surname", "second_surname", "email", "role_id", "short_name",
        "long_name", "is_admin")


def menu_walks(menus: DataFrame) -> DataFrame:
    """Every step of the way from each node up to its root: ``menu_id``, ``level``, ``node`` and ``again``.

    The way ends at a root, at a parent that the table lacks, or at the first node met before (``again``). Each round
    appends to every unfinished way the one of the node that it has reached, so long ways take few rounds.
    """
    ways = cut_lineage(menus.select("menu_id", F.array("menu_id").alias("way"), F.col("parent_id").alias("next")))
    while not ways.where("next IS NOT NULL").isEmpty():
        onward = ways.select(F.col("menu_id").alias("next"), F.col("way").alias("rest"), F.col("next").alias("after"))
        longer = ways.join(onward, "next", "left").select(
            "menu_id", "after", F.when(F.col("next").isNull(), F.col("way")).otherwise(
                F.concat("way", F.coalesce("rest", F.array("next")))).alias("way"))
        turns = F.size(F.array_distinct("way")) < F.size("way")
        ways = cut_lineage(longer.select("menu_id", "way", F.when(~turns, F.col("after")).alias("next")))
    steps = ways.select("menu_id", "way", F.posexplode("way").alias("level", "node"))
    again = F.array_position("way", F.col("node")) <= F.col("level")
    return steps.select("menu_id", "level", "node", again.alias("again"))


def role_menu_access(roles: DataFrame, grants: DataFrame, menus: DataFrame) -> DataFrame:
    """Whether each menu granted to an active role can be reached, and what blocks it.

    A menu shows only when it and all its parents are active and granted to the role. The first node on
    the way up that fails gives ``problem`` (``cycle``, ``missing``, ``inactive`` or ``not_granted``) and ``blocked_at``.
    """
    held = grants.where("status = 1").join(roles.where("status = 1").select("role_id"), "role_id", "left_semi").select(
        "role_id", "menu_id").distinct()
    states = menus.select(F.col("menu_id").alias("node"), "status", F.lit(True).alias("known"))
    steps = menu_walks(menus).join(states, "node", "left").withColumn(
        "fault", F.when(F.col("again"), "cycle").when(F.col("known").isNull(), "missing").when(
            ~F.col("status").eqNullSafe(1), "inactive"))
    allowed = held.select("role_id", F.col("menu_id").alias("node"), F.lit(True).alias("granted"))
    walked = held.join(steps.drop("known", "status", "again"), "menu_id", "left").join(
        allowed, ["role_id", "node"], "left").select(
        "role_id", "menu_id", "level", F.coalesce("node", "menu_id").alias("node"),
        F.coalesce("fault", F.when(F.col("node").isNull(), "missing").when(
            F.col("granted").isNull(), "not_granted")).alias("problem"))
    first = F.min(F.when(F.col("problem").isNotNull(), F.struct("level", "problem", "node")))
    return walked.groupBy("role_id", "menu_id").agg(first.alias("f"), F.max("level").alias("top")).select(
        "role_id", "menu_id", F.col("f").isNull().alias("reachable"), F.when(F.col("f").isNull(), F.col("top")).alias("depth"),
        F.col("f.problem").alias("problem"), F.col("f.node").alias("blocked_at"))


def administrator_menu_access(people: DataFrame, access: DataFrame, roles: DataFrame, menus: DataFrame) -> DataFrame:
    """The menus that each administrator can open in each tenant, with the roles that open them.

    ``people`` are the rows of ``tenant_administrators``, ``access`` those of ``role_menu_access``. Each role counts by
    itself. ``own_role`` is false where all of the roles belong to other tenants.
    """
    homes = roles.select("role_id", F.col("tenant_id").alias("home"))
    held = people.select("tenant_id", "administrator_id", "role_id").join(broadcast_dimension(homes), "role_id")
    opened = held.join(access.where("reachable").select("role_id", "menu_id"), "role_id").groupBy(
        "tenant_id", "administrator_id", "menu_id").agg(
        F.array_sort(F.collect_set("role_id")).alias("role_ids"), F.bool_or(F.col("home") == F.col("tenant_id")).alias("own_role"))
    return opened.join(broadcast_dimension(menus.select("menu_id", "menu_name", "path")), "menu_id").select(
        "tenant_id", "administrator_id", "menu_id", "menu_name", "path", "role_ids", "own_role")


def active_admin_roles(roles: DataFrame, tenants: DataFrame) -> DataFrame:
    """Active administrator roles of active tenants: the roles a grant request may name.

    Role and tenant must both be active (status 1) and the role must be an
    administrator role; names are trimmed for display.
    """
    live = broadcast_dimension(tenants.where(F.col("status") == 1).select("tenant_id", "tenant_name"))
    admins = roles.where((F.col("status") == 1) & (F.col("is_admin") == F.lit(True)))
    return admins.join(live, "tenant_id").select(
        "tenant_id", F.trim("tenant_name").alias("tenant_name"), "role_id",
        F.trim("short_name").alias("short_name"), F.trim("long_name").alias("long_name"),
    )
