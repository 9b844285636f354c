"""Selection analytics and data-quality reports.

Selections are the fact table: one row per plan option a member chose in a
period, with re-sent exact copies. Reports that count a selection once gather
each member's rows in one task, drop the copies there, and group by member
without another shuffle. Dimension tables (tenants, periods, profiles) are
broadcast.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import upper_trim
from ledgerlake.functions.timecols import boundary_diff, in_window, ntz
from ledgerlake.operators import billing
from ledgerlake.operators.relational import broadcast_dimension, deal_by_key
from ledgerlake.session import cut_lineage

# Sums of premiums.
MONEY = "decimal(28,2)"

# The plan codes of the wide plan report, in report order.
REPORT_PLAN_CODES = ("MED-BASICO", "MED-PLUS", "DENTAL", "VISION", "VIDA-2X", "VIDA-4X", "GMM-ALTO", "FUNERARIO")


def distinct_selections(selections: DataFrame) -> DataFrame:
    """One row per selection id, all rows of a member in one task (re-sent copies are equal in every column)."""
    return deal_by_key(selections, "tenant_id", "member_id").dropDuplicates(["tenant_id", "member_id", "selection_id"])


def plan_of(c: str = "plan_code") -> Column:
    return upper_trim(c)


def premium_by_plan(selections: DataFrame) -> DataFrame:
    """Premium, selections and members per tenant, period and normalized plan (NULL plan is its own group)."""
    rows = distinct_selections(selections.where(F.col("status") == 1))
    # A member's rows are in one task, so each member reaches the totals as one row.
    members = rows.groupBy("tenant_id", "member_id", "period_id", plan_of().alias("plan")).agg(
        F.count(F.lit(1)).alias("selections"), F.sum("amount").alias("amount"))
    return members.groupBy("tenant_id", "period_id", "plan").agg(
        F.sum("selections").alias("selections"),
        F.count("member_id").alias("members"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
    )


def tenant_periods_in_order(tenants: DataFrame, periods: DataFrame) -> DataFrame:
    """Each tenant's billing periods with their ``place`` (from 1) and both neighbours, by start, then id."""
    joined = broadcast_dimension(tenants.select("tenant_id", "config_id")).join(
        periods.where(F.col("business_type") == billing.BILLING_BUSINESS_TYPE).select(
            "period_id", "config_id", "period_start", "period_end"), "config_id")
    w = Window.partitionBy("tenant_id").orderBy("period_start", "period_id")
    return joined.select("tenant_id", "period_id", F.lag("period_id").over(w).alias("prev_period_id"),
                         F.lead("period_id").over(w).alias("next_period_id"), F.row_number().over(w).alias("place"),
                         "period_start", "period_end")


def member_plan_changes(selections: DataFrame, tenants: DataFrame, periods: DataFrame) -> DataFrame:
    """Members whose set of active plans differs from their set in the tenant's previous billing period.

    Each member's set in a period is compared with its set in the period just
    before (a missing set is empty); the first period compares with nothing.
    """
    order = tenant_periods_in_order(tenants, periods)
    rows = distinct_selections(selections.where(F.col("status") == 1)).join(
        broadcast_dimension(order.select("tenant_id", "period_id")), ["tenant_id", "period_id"])
    sets = (
        rows.where(F.col("plan_code").isNotNull())
        .groupBy("tenant_id", "period_id", "member_id")
        .agg(F.array_sort(F.collect_set(plan_of())).alias("plans"))
    )
    following = broadcast_dimension(order.where(F.col("prev_period_id").isNotNull()).select(
        "tenant_id", F.col("prev_period_id").alias("period_id"), F.col("period_id").alias("next_period_id")))
    as_current = sets.select("tenant_id", "period_id", "member_id", F.col("plans").alias("cur"),
                             F.lit(None).cast("array<string>").alias("prev"))
    as_previous = sets.join(following, ["tenant_id", "period_id"]).select(
        "tenant_id", F.col("next_period_id").alias("period_id"), "member_id",
        F.lit(None).cast("array<string>").alias("cur"), F.col("plans").alias("prev"))
    both = as_current.unionByName(as_previous).groupBy("tenant_id", "period_id", "member_id").agg(
        F.coalesce(F.first("cur", ignorenulls=True), F.array().cast("array<string>")).alias("cur"),
        F.coalesce(F.first("prev", ignorenulls=True), F.array().cast("array<string>")).alias("prev"),
    )
    diff = both.join(broadcast_dimension(order), ["tenant_id", "period_id"]).select(
        "tenant_id", "period_id", "prev_period_id", "member_id",
        F.array_sort(F.array_except("cur", "prev")).alias("added"),
        F.array_sort(F.array_except("prev", "cur")).alias("removed"),
    )
    return diff.where((F.size("added") > 0) | (F.size("removed") > 0))


def coverage_runs(selections: DataFrame, tenants: DataFrame, periods: DataFrame) -> DataFrame:
    """The longest series of consecutive billing periods in which a member holds a plan.

    Each member and plan gathers the places of its periods, at most as many as the tenant has, in a set: re-sent copies
    merge before the shuffle, and the runs are cut without another one. In an ascending list of places, those of
    one run are all equally far ahead of their position.
    """
    order = tenant_periods_in_order(tenants, periods)
    held = selections.where((F.col("status") == 1) & F.col("plan_code").isNotNull()).join(
        broadcast_dimension(order.select("tenant_id", "period_id", "place")), ["tenant_id", "period_id"])
    places = held.groupBy("tenant_id", "member_id", plan_of().alias("plan")).agg(
        F.array_sort(F.collect_set("place")).alias("places"))
    runs = places.select("tenant_id", "member_id", "plan", F.posexplode("places").alias("position", "place")).groupBy(
        "tenant_id", "member_id", "plan", (F.col("place") - F.col("position")).alias("run")).agg(
        F.min("place").alias("first"), F.max("place").alias("last"))
    starts = order.select("tenant_id", F.col("place").alias("first"), F.col("period_id").alias("first_period_id"),
                          F.col("period_start").alias("covered_from"))
    ends = order.select("tenant_id", F.col("place").alias("last"), F.col("period_id").alias("last_period_id"),
                        F.col("period_end").alias("covered_to"))
    return runs.join(broadcast_dimension(starts), ["tenant_id", "first"]).join(
        broadcast_dimension(ends), ["tenant_id", "last"]).select(
        "tenant_id", "member_id", "plan", "first_period_id", "last_period_id",
        (F.col("last") - F.col("first") + 1).alias("periods"), "covered_from", "covered_to")


def premium_bridge(selections: DataFrame, tenants: DataFrame, periods: DataFrame) -> DataFrame:
    """How each tenant's premium moved from one billing period to the next, by cause.

    The premium of a member's plan counts once as new in its own period and once as old in the period after, so a
    plan's two amounts meet by grouping. Members and plans found on one side only are joiners, leavers, added
    and dropped plans; the others were repriced. Selections without a plan code are a plan of their own.
    """
    order = tenant_periods_in_order(tenants, periods)
    around = broadcast_dimension(order.select("tenant_id", "period_id", "prev_period_id", "next_period_id"))
    rows = selections.where(F.col("status") == 1).select(
        "selection_id", "tenant_id", "period_id", "member_id", plan_of().alias("plan"), "amount")
    plan = ["tenant_id", "period_id", "member_id", "plan"]
    # A member's selections are in one task; all steps up to the totals of a period stay there.
    once = distinct_selections(rows.join(around, ["tenant_id", "period_id"]))
    sums = once.groupBy(*plan, "prev_period_id", "next_period_id").agg(F.sum("amount").cast(MONEY).alias("amount"))
    amount, none = F.coalesce("amount", F.lit(0).cast(MONEY)), F.lit(None).cast(MONEY)
    sides = sums.select("tenant_id", "member_id", "plan", F.inline(F.array(
        F.struct(F.when(F.col("prev_period_id").isNotNull(), F.col("period_id")).alias("period_id"), amount.alias("new"), none.alias("old")),
        F.struct(F.col("next_period_id").alias("period_id"), none.alias("new"), amount.alias("old"))))).where("period_id IS NOT NULL")
    pairs = sides.groupBy(*plan).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    member = Window.partitionBy("tenant_id", "period_id", "member_id")
    known = pairs.withColumn("stays", (F.count("new").over(member) > 0) & (F.count("old").over(member) > 0))

    def total(value: Column, where: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0)).cast(MONEY)

    new, old, stays = F.col("new"), F.col("old"), F.col("stays")
    moved = known.groupBy("tenant_id", "period_id").agg(
        total(old).alias("prev_total"), total(new, ~stays).alias("joined"), total(old, ~stays).alias("departed"),
        total(new, stays & old.isNull()).alias("added"), total(old, stays & new.isNull()).alias("dropped"),
        total(new - old, stays).alias("repriced"), total(new).alias("total"))
    return moved.join(broadcast_dimension(order.select("tenant_id", "period_id", "prev_period_id")), ["tenant_id", "period_id"]).select(
        "tenant_id", "period_id", "prev_period_id", "prev_total", "joined", "departed", "added", "dropped", "repriced", "total")


def unbilled_selections(selections: DataFrame, tenants: DataFrame, periods: DataFrame, headers: DataFrame) -> DataFrame:
    """Active selections that no billing results in force cover, each with the first reason that holds.

    Covered rows leave in the scan's own tasks; only the rest is shuffled, to drop re-sent copies.
    """
    known = tenants.select("tenant_id", "config_id")
    own = periods.select("period_id", "config_id", F.lit(True).alias("own_period"))
    rows = selections.where(F.col("status") == 1).select(
        "selection_id", "tenant_id", "period_id", "member_id", "selected_at", "amount").join(
        broadcast_dimension(billing.current_loads(headers)), ["tenant_id", "period_id"], "left").where(
        ~F.coalesce(in_window("selected_at", "window_from", "window_to"), F.lit(False)))
    placed = distinct_selections(rows).join(broadcast_dimension(known.withColumn("known", F.lit(True))), "tenant_id", "left").join(
        broadcast_dimension(own), ["period_id", "config_id"], "left")
    reason = (
        F.when(F.col("known").isNull(), "unknown_tenant")
        .when(F.col("own_period").isNull(), "foreign_period")
        .when(F.col("load_id").isNull(), "no_load")
        .when(F.col("window_from").isNull() | F.col("window_to").isNull(), "no_window")
        .when(F.col("selected_at") < F.col("window_from"), "before_window")
        .otherwise("after_window")
    )
    return placed.select(
        "selection_id", "tenant_id", "period_id", "member_id", "selected_at", "amount", "load_id", reason.alias("reason"))


def orphan_selections(selections: DataFrame, tenants: DataFrame, periods: DataFrame) -> DataFrame:
    """Rows per tenant naming an unknown tenant, an unknown period or a period of another configuration."""
    rows = (
        selections.select("selection_id", "tenant_id", "period_id")
        .join(broadcast_dimension(tenants.select("tenant_id", F.col("config_id").alias("_tenant_cfg"),
                                                 F.lit(True).alias("_known"))), "tenant_id", "left")
        .join(broadcast_dimension(periods.select("period_id", F.col("config_id").alias("_period_cfg"))),
              "period_id", "left")
    )
    problem = (
        F.when(F.col("_known").isNull(), "unknown_tenant")
        .when(F.col("_period_cfg").isNull(), "unknown_period")
        .when(F.col("_period_cfg") != F.col("_tenant_cfg"), "foreign_period")
    )
    return rows.withColumn("problem", problem).where(F.col("problem").isNotNull()).groupBy(
        "tenant_id", "problem").agg(F.count(F.lit(1)).alias("rows"),
                                    F.count_distinct("selection_id").alias("distinct_selections"))


def duplicate_selections(selections: DataFrame) -> DataFrame:
    """Selection ids sent more than once, with their copy count and whether all copies are identical.

    Identity is decided with the smallest and largest whole row per id, two
    aggregates that merge across tasks, so a hugely repeated id costs
    constant memory.
    """
    whole = F.struct(*[F.col(c) for c in selections.columns])
    grouped = selections.groupBy("selection_id").agg(
        F.min("tenant_id").alias("tenant_id"), F.count(F.lit(1)).alias("copies"),
        F.min(whole).alias("_lo"), F.max(whole).alias("_hi"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "selection_id", "tenant_id", "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def period_calendar_check(periods: DataFrame) -> DataFrame:
    """Missing ends, late enrollment, tied starts, gaps and overlaps among each configuration's billing periods."""
    billing_periods = periods.where(F.col("business_type") == billing.BILLING_BUSINESS_TYPE)
    cfg = Window.partitionBy("config_id")
    ordered = cfg.orderBy("period_start", "period_id")
    p = billing_periods.select(
        "config_id", "period_id", "period_start", "period_end", "enrollment_start",
        F.lead("period_start").over(ordered).alias("_next"),
        F.count(F.lit(1)).over(Window.partitionBy("config_id", "period_start")).alias("_same_start"),
    )
    issues = F.array(
        F.when(F.col("period_end").isNull(), F.lit("no_end")),
        F.when(F.col("enrollment_start") > F.col("period_start"), F.lit("late_enrollment")),
        F.when(F.col("_same_start") > 1, F.lit("tied_start")),
        F.when(F.col("_next") > F.col("period_end"), F.lit("gap")),
        F.when(F.col("_next") < F.col("period_end"), F.lit("overlap")),
    )
    return p.select("config_id", "period_id", F.explode(issues).alias("issue")).where(F.col("issue").isNotNull())


def tenant_billing_overview(tenants: DataFrame, periods: DataFrame, profiles: DataFrame, selections: DataFrame,
                            headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row per tenant: flag, eligible profiles, latest period coverage and newest load."""
    enabled = billing.enabled_tenants(tenants).select("tenant_id", F.lit(True).alias("_enabled"))
    prof = billing.eligible_profiles(profiles).groupBy("tenant_id").agg(F.count(F.lit(1)).alias("eligible_profiles"))
    latest = billing.load_windows(tenants, periods, as_of, 1).select(
        "tenant_id", F.col("period_id").alias("latest_period_id"))
    shown = selections.join(broadcast_dimension(latest.withColumnRenamed("latest_period_id", "period_id")),
                            ["tenant_id", "period_id"], "left_semi")
    coverage = billing.selection_coverage(shown, tenants, periods).select(
        "tenant_id", F.col("period_id").alias("latest_period_id"), "selections", "members")
    newest = headers.groupBy("tenant_id").agg(
        F.max_by(F.struct("load_id", "state", "started_at"), F.struct("started_at", "load_id")).alias("h"))
    out = (
        tenants.select("tenant_id")
        .join(enabled, "tenant_id", "left")
        .join(prof, "tenant_id", "left")
        .join(latest, "tenant_id", "left")
        .join(coverage, ["tenant_id", "latest_period_id"], "left")
        .join(newest, "tenant_id", "left")
    )
    return out.select(
        "tenant_id",
        F.coalesce("_enabled", F.lit(False)).alias("enabled"),
        F.coalesce("eligible_profiles", F.lit(0)).cast("long").alias("eligible_profiles"),
        "latest_period_id",
        F.coalesce("selections", F.lit(0)).cast("long").alias("selections"),
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        F.col("h.load_id").alias("last_load_id"),
        F.col("h.state").alias("last_state"),
        boundary_diff("minute", F.col("h.started_at"), ntz(as_of)).alias("minutes_since"),
    )


def stale_profile_keys(headers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Complete loads whose profile key differs from the tenant's current one or whose hash does not match its key."""
    current = billing.profile_fingerprint(profiles).select(
        "tenant_id", F.col("profile_key").alias("current_key"))
    loads = headers.where(F.col("state") == "COMPLETE").join(current, "tenant_id", "left")
    out = loads.select(
        "load_id", "tenant_id", "profile_key", "current_key",
        (F.col("profile_key") == F.col("current_key")).alias("key_match"),
        (F.col("profile_hash") == billing.fingerprint_column("profile_key")).alias("hash_valid"),
    )
    return out.where(~F.coalesce(F.col("key_match"), F.lit(False)) | ~F.coalesce(F.col("hash_valid"), F.lit(False)))


def approx_member_counts(selections: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct members per tenant and period (HyperLogLog++ sketches)."""
    return selections.groupBy("tenant_id", "period_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("member_id", rsd=relative_error).cast("long").alias("members_approx"),
    )


def lower_median(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The exact lower median of ``value`` per group, from ``counts`` with ``n`` rows for each of its values."""
    group = Window.partitionBy(*keys)
    place = F.floor((F.sum("n").over(group) - 1) / 2) + 1
    reached = counts.withColumn("reached", F.sum("n").over(group.orderBy(value)) >= place)
    return reached.where("reached").groupBy(*keys).agg(F.min(value).alias("median"))


def premium_outliers(selections: DataFrame, min_rows: int = 20, spread: int = 5) -> DataFrame:
    """Selections whose premium is negative or far from the tenant-and-plan median (median absolute deviation).

    Rows are counted once by amount. Both medians and the few amounts out of range come from those counts, and only
    selections with such an amount are read again.
    """
    keys = ["tenant_id", "plan"]
    rows = selections.where(
        (F.col("status") == 1) & F.col("amount").isNotNull() & F.col("plan_code").isNotNull()
    ).select("selection_id", "tenant_id", "member_id", plan_of().alias("plan"), "amount")
    counts = cut_lineage(distinct_selections(rows).groupBy(*keys, "amount").agg(F.count(F.lit(1)).alias("n")))
    common = counts.groupBy(*keys).agg(F.sum("n").alias("rows")).where(F.col("rows") >= min_rows).select(*keys)
    counts = counts.join(common, keys)
    med = lower_median(counts, keys, "amount").withColumnRenamed("median", "med")
    apart = counts.join(med, keys).withColumn("apart", F.abs(F.col("amount") - F.col("med")))
    mad = lower_median(apart, keys, "apart").withColumnRenamed("median", "mad")
    far = apart.join(mad, keys).where(
        (F.col("amount") < 0) | ((F.col("mad") > 0) & (F.col("apart") > spread * F.col("mad"))))
    # Aliases give the columns an identity of their own; those of a checkpoint share that of their source.
    limits = far.select(*[F.col(c).alias(c) for c in (*keys, "amount", "med", "mad")])
    return distinct_selections(rows.join(limits, [*keys, "amount"])).select(
        "selection_id", "tenant_id", "plan", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("amount", "med", "mad")])


def member_period_spans(selections: DataFrame) -> DataFrame:
    """First and last selection time, latest selection and active plan count per member and period."""
    rows = distinct_selections(selections)
    active_plan = F.when(F.col("status") == 1, plan_of())
    return rows.groupBy("tenant_id", "period_id", "member_id").agg(
        F.min("selected_at").alias("first_at"),
        F.max("selected_at").alias("last_at"),
        F.max_by("selection_id", F.struct("selected_at", "selection_id")).alias("latest_selection_id"),
        F.count_distinct(active_plan).alias("active_plans"),
    )


def pivot_plans(selections: DataFrame, codes: Sequence[str] = REPORT_PLAN_CODES) -> DataFrame:
    """One row per member and period with a count and premium per report plan code."""
    rows = distinct_selections(
        selections.where((F.col("status") == 1) & F.col("plan_code").isNotNull())
    ).withColumn("_plan", plan_of()).where(F.col("_plan").isin(*codes))
    aggs = []
    for code in codes:
        name = code.lower().replace("-", "_")
        hit = F.col("_plan") == code
        aggs.append(F.count_if(hit).alias(f"n_{name}"))
        aggs.append(F.sum(F.when(hit, F.col("amount"))).cast("decimal(28,2)").alias(f"amt_{name}"))
    return rows.groupBy("tenant_id", "period_id", "member_id").agg(*aggs)


SELECTION_REASONS = ("unknown_tenant", "period_not_in_config", "null_amount", "late")


def classify_selections(selections: DataFrame, tenants: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per selection id with the first failing quarantine reason (NULL when valid)."""
    return classify_distinct(distinct_selections(selections), tenants, periods)


def classify_distinct(rows: DataFrame, tenants: DataFrame, periods: DataFrame) -> DataFrame:
    """Attach the first failing quarantine reason to rows already unique by selection id.

    Only broadcast joins against the dimensions, so it works on a stream as
    well as on a table.
    """
    known = broadcast_dimension(tenants.select("tenant_id", F.col("config_id").alias("_cfg"),
                                               F.lit(True).alias("_known")))
    cfg_periods = broadcast_dimension(periods.select("period_id", F.col("config_id").alias("_cfg"),
                                                     F.col("period_end").alias("_end"), F.lit(True).alias("_in")))
    joined = rows.join(known, "tenant_id", "left").join(cfg_periods, ["period_id", "_cfg"], "left")
    reason = (
        F.when(F.col("_known").isNull(), "unknown_tenant")
        .when(F.col("_in").isNull(), "period_not_in_config")
        .when(F.col("amount").isNull(), "null_amount")
        .when(F.col("_end").isNotNull() & (F.col("selected_at") >= F.col("_end")), "late")
    )
    return joined.select(*rows.columns, reason.alias("reason"))


def misfiled_member_coverage(selections: DataFrame, tenants: DataFrame, periods: DataFrame) -> DataFrame:
    """What each period holds for members with a selection under a period foreign to their tenant.

    Rows are counted per member and period before any join.
    """
    held = selections.groupBy("tenant_id", "member_id", "period_id").agg(F.count(F.lit(1)).alias("selections"))
    filed = held.join(broadcast_dimension(tenants.select("tenant_id", F.col("config_id").alias("_own"))), "tenant_id").join(
        broadcast_dimension(periods.select("period_id", "config_id", "period_start", "period_end")), "period_id", "left"
    ).withColumn("own_period", F.coalesce(F.col("config_id") == F.col("_own"), F.lit(False)))
    chosen = filed.where(~F.col("own_period")).select("tenant_id", "member_id").distinct()
    return filed.join(chosen, ["tenant_id", "member_id"], "left_semi").select(
        "tenant_id", "member_id", "period_id", "period_start", "period_end", "own_period", "selections")
