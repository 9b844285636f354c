"""Billing load planning and results, for every tenant and period at once.

A billing load materializes, for one tenant and coverage period, a summary
(selections and premium per member) and a detail (each member's premium split
over their selections). The planning steps decide which periods to load and
whether a load may start; the result steps compute what a load holds.

Dimension inputs (tenants, periods, profiles, load windows) grow slowly with
the data and are joined by broadcast; the selections fact table is only ever
scanned, filtered in the scan, and shuffled by its grouping keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import upper_trim
from ledgerlake.functions.timecols import (
    boundary_diff,
    end_of_day_minute,
    in_window,
    ntz,
    trunc_minute,
)
from ledgerlake.operators.relational import broadcast_dimension, latest_per_key

BILLING_FLAG = "BILLING_CACHE"
BILLING_BUSINESS_TYPE = 1


def selection_coverage(selections: DataFrame, tenants: DataFrame, periods: DataFrame) -> DataFrame:
    """Selections and distinct members per tenant and period of the tenant's configuration.

    Rows whose tenant is unknown, or whose period belongs to another
    configuration, drop out of the two inner joins. No status filter applies.
    """
    dims = (
        broadcast_dimension(tenants.select("tenant_id", "config_id"))
        .join(periods.select("period_id", "config_id", "period_start", "period_end"), "config_id")
        .drop("config_id")
    )
    counts = (
        selections.select("tenant_id", "period_id", "member_id")
        .join(broadcast_dimension(dims.select("tenant_id", "period_id")), ["tenant_id", "period_id"])
        .groupBy("tenant_id", "period_id")
        .agg(F.count(F.lit(1)).alias("selections"), F.count_distinct("member_id").alias("members"))
    )
    return counts.join(broadcast_dimension(dims), ["tenant_id", "period_id"]).select(
        "tenant_id", "period_id", "period_start", "period_end", "selections", "members"
    )


def enabled_tenants(tenants: DataFrame, flag: str = BILLING_FLAG) -> DataFrame:
    """Active tenants with an active ``flag`` parameter whose trimmed value is '1'."""
    switched_on = F.exists(
        "params",
        lambda p: (p["status"] == 1) & (upper_trim(p["name"]) == flag) & (F.trim(p["value"]) == "1"),
    )
    return tenants.where((F.col("status") == 1) & F.coalesce(switched_on, F.lit(False))).select(
        "tenant_id", "config_id"
    )


def eligible_profiles(profiles: DataFrame) -> DataFrame:
    """Distinct active, non-administrator profiles per tenant (NULL admin flag is not eligible)."""
    return (
        profiles.where((F.col("status") == 1) & (F.col("is_admin") == F.lit(False)))
        .select("tenant_id", "profile_id")
        .distinct()
    )


def fingerprint_column(key: str) -> F.Column:
    """``0x`` plus the upper-case SHA-256 hex of the UTF-8 text in ``key``."""
    return F.concat(F.lit("0x"), F.upper(F.sha2(F.col(key), 256)))


def profile_fingerprint(profiles: DataFrame) -> DataFrame:
    """Per tenant, the ascending comma-joined eligible profile ids and their SHA-256 fingerprint.

    The id list of a tenant is bounded by its profile count (a dimension), so
    collecting it per tenant is safe.
    """
    ids = eligible_profiles(profiles).groupBy("tenant_id").agg(
        F.array_sort(F.collect_set("profile_id")).alias("ids")
    )
    return ids.select(
        "tenant_id",
        F.array_join(F.transform("ids", lambda x: x.cast("string")), ",").alias("profile_key"),
        F.size("ids").cast("int").alias("profile_count"),
    ).select("tenant_id", "profile_key", fingerprint_column("profile_key").alias("profile_hash"), "profile_count")


def window_bounds(periods: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add the effective load range of each period.

    ``window_from`` is the enrollment start when it is earlier than the period
    start, else the period start. ``window_to`` is the period end when it is
    before ``as_of``, else 23:59 on the day of ``as_of`` (not ``least``: a
    period ending later that day still gets 23:59). Both are cut to the minute.
    """
    start = F.when(
        F.col("enrollment_start").isNotNull() & (F.col("enrollment_start") < F.col("period_start")),
        F.col("enrollment_start"),
    ).otherwise(F.col("period_start"))
    end = F.when(
        F.col("period_end").isNotNull() & (F.col("period_end") < ntz(as_of)), F.col("period_end")
    ).otherwise(ntz(end_of_day_minute(as_of)))
    return periods.withColumn("window_from", trunc_minute(start)).withColumn("window_to", trunc_minute(end))


def tenant_billing_periods(tenants: DataFrame, periods: DataFrame, as_of: dt.datetime) -> DataFrame:
    """All billing periods of every active tenant with their load range and recency rank."""
    billing = periods.where(F.col("business_type") == BILLING_BUSINESS_TYPE)
    joined = broadcast_dimension(tenants.where(F.col("status") == 1).select("tenant_id", "config_id")).join(
        billing, "config_id"
    )
    newest_first = Window.partitionBy("tenant_id").orderBy(F.col("period_start").desc(), F.col("period_id").desc())
    return window_bounds(joined, as_of).withColumn("rank", F.row_number().over(newest_first).cast("int"))


def load_windows(tenants: DataFrame, periods: DataFrame, as_of: dt.datetime, n: int = 4) -> DataFrame:
    """The latest ``n`` billing periods of every active tenant with the range a load covers.

    Future periods are not excluded, so ``window_from`` can exceed ``window_to``.
    Tenants with fewer periods get fewer rows.
    """
    return (
        tenant_billing_periods(tenants, periods, as_of)
        .where(F.col("rank") <= n)
        .select("tenant_id", "period_id", "rank", "window_from", "window_to")
    )


def inflight_conflicts(windows: DataFrame, headers: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Loads still running on a target (tenant, period), universe or not, with minutes elapsed."""
    targets = broadcast_dimension(windows.select("tenant_id", "period_id").distinct())
    return (
        headers.where(F.col("state") == "LOADING")
        .join(targets, ["tenant_id", "period_id"], "left_semi")
        .select(
            "load_id", "tenant_id", "period_id", "is_universe", "started_at",
            boundary_diff("minute", "started_at", ntz(as_of)).alias("minutes_elapsed"),
        )
    )


def check_load_ready(tenants: DataFrame, periods: DataFrame, profiles: DataFrame, headers: DataFrame,
                     as_of: dt.datetime, n: int = 4) -> DataFrame:
    """Every reason a tenant may not start a load of ``n`` periods: one row per violation."""
    if not 1 <= n <= 4:
        raise ValueError("a load covers 1 to 4 periods")
    all_tenants = tenants.select("tenant_id", "status")
    windows = load_windows(tenants, periods, as_of, n)

    def violation(df: DataFrame, check: str, detail=None) -> DataFrame:
        return df.select("tenant_id", F.lit(check).alias("check"),
                         (detail if detail is not None else F.lit(None)).cast("string").alias("detail"))

    inactive = violation(all_tenants.where(F.col("status") != 1), "inactive")
    flag_off = violation(all_tenants.join(enabled_tenants(tenants), "tenant_id", "left_anti"), "flag_off")
    no_profile = violation(
        all_tenants.join(eligible_profiles(profiles).select("tenant_id").distinct(), "tenant_id", "left_anti"),
        "no_profile",
    )
    found = windows.groupBy("tenant_id").agg(F.count(F.lit(1)).alias("found"))
    too_few = all_tenants.join(found, "tenant_id", "left").withColumn("found", F.coalesce("found", F.lit(0)))
    too_few = violation(too_few.where(F.col("found") < n), "too_few_periods", F.col("found"))
    loading = violation(inflight_conflicts(windows, headers, as_of), "loading", F.col("load_id"))
    return inactive.unionByName(flag_off).unionByName(no_profile).unionByName(too_few).unionByName(loading)


def billing_targets(tenants: DataFrame, periods: DataFrame, as_of: dt.datetime, n: int | None = 4) -> DataFrame:
    """Load windows of enabled tenants; ``n=None`` keeps every billing period."""
    ranked = tenant_billing_periods(tenants, periods, as_of)
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.join(enabled_tenants(tenants).select("tenant_id"), "tenant_id", "left_semi").select(
        "tenant_id", "period_id", "rank", "window_from", "window_to"
    )


def counted_selections(selections: DataFrame, targets: DataFrame) -> DataFrame:
    """Active selections inside their target's window, one row per selection id.

    The target list is a dimension (tenants x recent periods) and is broadcast.
    Re-sent copies are collapsed by grouping on the selection id; the partial
    aggregation merges copies before the shuffle, so even a selection id sent
    many times moves only once per task.
    """
    keyed = (
        selections.where(F.col("status") == 1)
        .select("selection_id", "tenant_id", "period_id", "member_id", "amount", "covered", "selected_at")
        .join(broadcast_dimension(targets.select("tenant_id", "period_id", "window_from", "window_to")),
              ["tenant_id", "period_id"])
        .where(in_window("selected_at", "window_from", "window_to"))
    )
    return keyed.groupBy("tenant_id", "period_id", "member_id", "selection_id").agg(
        F.first("amount").alias("amount"), F.first("covered").alias("covered")
    )


def billing_summary(counted: DataFrame) -> DataFrame:
    """Selections and total premium per tenant, period and member (0.00 when no amount is known)."""
    return counted.groupBy("tenant_id", "period_id", "member_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(18,2)").alias("total_amount"),
    )


def billing_detail(counted: DataFrame) -> DataFrame:
    """Split each member's total over their selections by persons covered, to the cent.

    Each line gets ``floor(T * w / W)`` cents of the member total ``T``; the
    cents left over go one each to the largest remainders, ties by lower
    selection id, so a member's lines always add up to the summary total.
    Work is in integer cents; a member's lines (a handful of plan options) are
    the window partition. A member whose weights sum to zero has no share to
    follow, so that member's total is split equally.
    """
    member = Window.partitionBy("tenant_id", "period_id", "member_id")
    lines = counted.select(
        "tenant_id", "period_id", "member_id", "selection_id",
        F.coalesce(F.col("covered"), F.lit(1)).cast("int").alias("weight"),
        (F.coalesce(F.col("amount"), F.lit(0)) * 100).cast("long").alias("cents"),
    )
    weights = lines.withColumn("_sum_w", F.sum("weight").over(member).cast("long"))
    equal = F.col("_sum_w") == 0
    exact = "decimal(38,0)"
    shares = (
        weights.withColumn("_w", F.when(equal, F.lit(1)).otherwise(F.col("weight")).cast("decimal(10,0)"))
        .withColumn("total_cents", F.sum("cents").over(member))
        .withColumn("total_weight", F.when(equal, F.count(F.lit(1)).over(member)).otherwise(F.col("_sum_w")))
        .withColumn("num", (F.col("total_cents").cast("decimal(20,0)") * F.col("_w")).cast(exact))
    )
    # Integer division cuts towards zero; a negative quotient with a rest is one lower.
    below_zero = (F.col("num") % F.col("total_weight").cast(exact) != 0) & (
        (F.col("num") < 0) != (F.col("total_weight") < 0))
    shares = shares.withColumn(
        "base", F.expr(f"num div cast(total_weight as {exact})") - F.when(below_zero, 1).otherwise(0)
    ).withColumn("remainder", F.col("num") - F.col("total_weight").cast("decimal(18,0)") * F.col("base").cast("decimal(19,0)"))
    shares = shares.withColumn("leftover", F.col("total_cents") - F.sum("base").over(member)).withColumn(
        "rank", F.row_number().over(member.orderBy(F.col("remainder").desc(), F.col("selection_id")))
    )
    cents = F.col("base") + F.when(F.col("rank") <= F.col("leftover"), 1).otherwise(0)
    return shares.select(
        "tenant_id", "period_id", "member_id", "selection_id", "weight",
        (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("allocated"),
    )


def lookup_load(windows: DataFrame, headers: DataFrame) -> DataFrame:
    """Per target window, the highest-id universe load matching tenant, period and both bounds.

    Targets without a match get ``load_id`` NULL and state ``NO_LOAD``.
    """
    keys = ["tenant_id", "period_id", "window_from", "window_to"]
    best = (
        headers.where(F.col("is_universe") == F.lit(True))
        .groupBy(*keys)
        .agg(F.max_by(F.struct("load_id", "state"), "load_id").alias("best"))
    )
    return (
        windows.select(*keys)
        .join(best, keys, "left")
        .select(*keys, F.col("best.load_id").alias("load_id"),
                F.coalesce(F.col("best.state"), F.lit("NO_LOAD")).alias("state"))
    )


def check_load_done(lookups: DataFrame, headers: DataFrame, debug: DataFrame,
                    marker: str = "route=setbased") -> DataFrame:
    """Post-load verification of found loads: complete, and a route marker logged since it began.

    The marker rows are few; they are reduced to (tenant, period, time) by
    exact id extraction and joined on tenant and period, never by pattern.
    """
    from ledgerlake.functions.text import pair_values

    markers = (
        debug.where(F.col("detail").contains(marker))
        .select("logged_at",
                F.explode(pair_values("detail", "tenant_id")).alias("tenant_text"),
                pair_values("detail", "period_id").alias("period_texts"))
        .select("logged_at", "tenant_text", F.explode("period_texts").alias("period_text"))
    )
    started = lookups.join(headers.select("load_id", "started_at"), "load_id", "left")
    marked = (
        started.where(F.col("load_id").isNotNull())
        .join(markers, (F.col("tenant_text") == F.col("tenant_id").cast("string"))
              & (F.col("period_text") == F.col("period_id").cast("string"))
              & (F.col("logged_at") >= F.col("started_at")), "left_semi")
        .select("tenant_id", "period_id", F.lit(True).alias("has_marker"))
    )
    checked = started.join(marked, ["tenant_id", "period_id"], "left")
    check = (
        F.when(F.col("load_id").isNull(), "missing")
        .when(F.col("state") != "COMPLETE", "not_complete")
        .when(F.col("has_marker").isNull(), "no_route_marker")
    )
    return checked.select("tenant_id", "period_id", "load_id", check.alias("check")).where(F.col("check").isNotNull())


def current_results(results: DataFrame, headers: DataFrame) -> DataFrame:
    """The result rows of the newest complete universe load of each tenant and period.

    Results are tagged with their load id and a header is appended only after
    its results are written, so reading through the newest complete header
    never shows a partial load, and a reload that found nothing hides the
    older rows of its period.
    """
    done = headers.where((F.col("is_universe") == F.lit(True)) & (F.col("state") == "COMPLETE"))
    newest = latest_per_key(done, ["tenant_id", "period_id"], [F.col("started_at").desc(), F.col("load_id").desc()])
    return results.join(newest.select("load_id"), "load_id", "left_semi")


def current_loads(headers: DataFrame) -> DataFrame:
    """The newest complete universe load (highest id) of each tenant and period, with its window."""
    done = headers.where((F.col("is_universe") == F.lit(True)) & (F.col("state") == "COMPLETE"))
    return done.groupBy("tenant_id", "period_id").agg(
        F.max_by(F.struct("load_id", "window_from", "window_to"), "load_id").alias("h")).select("tenant_id", "period_id", "h.*")


def loads_to_retry(tenants: DataFrame, headers: DataFrame) -> DataFrame:
    """Failed universe loads of enabled tenants that no later one has replaced, where nothing is loading now."""
    newest = headers.groupBy("tenant_id", "period_id").agg(
        F.max_by(F.struct("load_id", "state", "request_type", "window_from", "window_to", "profile_key", "profile_hash"),
                 F.when(F.col("is_universe"), F.col("load_id"))).alias("h"),
        F.bool_or(F.col("state") == "LOADING").alias("busy"))
    return newest.where((F.col("h.state") == "FAILED") & ~F.col("busy")).join(
        enabled_tenants(tenants).select("tenant_id"), "tenant_id", "left_semi").select("tenant_id", "period_id", "h.*").drop("state")


def results_in_force(headers: DataFrame, selections: DataFrame) -> DataFrame:
    """Member results covered by the newest complete universe load (highest id) of each tenant and period.

    A current load that covers nothing gives no rows, and no older load's rows take their place.
    """
    current = current_loads(headers)
    counted = counted_selections(selections, current)
    sums = counted.groupBy("tenant_id", "period_id", "member_id").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"))
    return sums.join(current, ["tenant_id", "period_id"]).select(
        "tenant_id", "period_id", "member_id", "load_id", "lines", "total_amount")


def reload_preview(new: DataFrame, old: DataFrame, targets: DataFrame) -> DataFrame:
    """Members whose billing a reload of ``targets`` would change, against the results in force."""
    keys = ["tenant_id", "period_id", "member_id"]
    money = "decimal(28,2)"
    old_side = old.join(broadcast_dimension(targets.select("tenant_id", "period_id")), ["tenant_id", "period_id"]).select(
        *keys, F.col("load_id").alias("old_load_id"), F.col("lines").alias("old_lines"),
        F.col("total_amount").cast(money).alias("old_amount"))
    new_side = new.select(*keys, F.col("lines").alias("new_lines"), F.col("total_amount").cast(money).alias("new_amount"))
    change = F.when(F.col("old_lines").isNull(), "added").when(F.col("new_lines").isNull(), "removed").when(
        (F.col("old_lines") != F.col("new_lines")) | (F.col("old_amount") != F.col("new_amount")), "changed")
    zero = F.lit(0).cast(money)
    return new_side.join(old_side, keys, "full").withColumn("change", change).where("change IS NOT NULL").select(
        *keys, "change", "old_load_id", "old_lines", "new_lines", "old_amount", "new_amount",
        (F.coalesce("new_amount", zero) - F.coalesce("old_amount", zero)).cast(money).alias("difference"))


def reconcile_counts(headers: DataFrame, selections: DataFrame) -> DataFrame:
    """Recorded versus actual summary and detail rows of every complete load.

    A period that is reloaded daily has many overlapping windows. A member counts in a window where a selection of
    theirs lies inside it and the one before lies before its start; a selection id sent several times counts likewise.
    So every selection is linked to the member's previous one and to its own previous copy, and placed among the
    window bounds of its period. It moves once, and what remains per period is a count for each set of places, from
    which all windows are summed.
    """
    complete = headers.where(F.col("state") == "COMPLETE").select(
        "load_id", "tenant_id", "period_id", "window_from", "window_to", "summary_rows", "detail_rows"
    )
    keys = ["tenant_id", "period_id"]
    bounded = complete.where(F.col("window_from").isNotNull() & F.col("window_to").isNotNull()).withColumn(
        "end", F.col("window_to") + F.expr("INTERVAL 1 MINUTE"))
    bounds = bounded.groupBy(*keys).agg(F.array_sort(F.collect_set("window_from")).alias("starts"),
                                        F.array_sort(F.collect_set("end")).alias("ends"))
    rows = selections.where(F.col("status") == 1).join(broadcast_dimension(bounds), keys).where(
        (F.col("selected_at") >= F.element_at("starts", 1)) & (F.col("selected_at") < F.element_at("ends", -1)))

    def passed(array: str, at: Column) -> Column:
        """How many bounds lie at or before ``at``."""
        return F.size(F.filter(array, lambda bound: bound <= at))

    # Selections without a member are apart, each a group of its own.
    member = [*keys, "member_id", F.when(F.col("member_id").isNull(), F.col("selection_id"))]

    linked = rows.select(*keys, "member_id", "selection_id", "selected_at", "starts", "ends").withColumn(
        "previous", F.lag("selected_at").over(Window.partitionBy(*member).orderBy("selected_at"))).withColumn(
        "copy", F.lag("selected_at").over(Window.partitionBy(*member, "selection_id").orderBy("selected_at")))
    places = linked.select(
        *keys, passed("starts", F.col("selected_at")).alias("started"), passed("ends", F.col("selected_at")).alias("ended"),
        F.when(F.col("member_id").isNotNull(), F.when(F.col("previous").isNull(), 0).otherwise(
            passed("starts", F.col("previous")))).alias("member_before"),
        F.when(F.col("copy").isNull(), 0).otherwise(passed("starts", F.col("copy"))).alias("copy_before"))
    counted = places.groupBy(*places.columns).agg(F.count(F.lit(1)).alias("n")).groupBy(*keys).agg(F.collect_list(
        F.struct("started", "ended", "member_before", "copy_before", "n")).alias("places"))

    def inside(link: str) -> Column:
        """Rows in the window whose linked row is before it."""
        found = F.filter("places", lambda p: (p["started"] >= F.col("start_place")) & (p["ended"] < F.col("end_place")) & (
            p[link] < F.col("start_place")))
        return F.aggregate(found, F.lit(0).cast("long"), lambda total, p: total + p["n"])

    placed = bounded.join(bounds, keys).select(
        "load_id", *keys, passed("starts", F.col("window_from")).alias("start_place"),
        passed("ends", F.col("end")).alias("end_place"))
    actual = placed.join(counted, keys).select(
        "load_id", inside("member_before").alias("actual_summary"), inside("copy_before").alias("actual_detail"))
    out = complete.join(actual, "load_id", "left").select(
        "load_id", "summary_rows", "detail_rows",
        F.coalesce("actual_summary", F.lit(0)).alias("actual_summary"),
        F.coalesce("actual_detail", F.lit(0)).alias("actual_detail"),
    )
    return out.select(
        "*",
        (F.col("summary_rows") == F.col("actual_summary")).alias("summary_match"),
        (F.col("detail_rows") == F.col("actual_detail")).alias("detail_match"),
        ((F.col("summary_rows") > 0) & (F.col("detail_rows") == 0)).alias("no_detail"),
    )


def run_report(headers: DataFrame, baseline_seconds: int = 7200) -> DataFrame:
    """Timing of each tenant's complete universe loads and the tenant's reduction against a baseline.

    Total time runs from the tenant's first start to its last end; it is not a
    sum of the loads. A zero baseline gives a NULL reduction. Loads are numbered within their month and
    moved on by the number of loads in the tenant's earlier months.
    """
    done = headers.where(
        (F.col("is_universe") == F.lit(True)) & (F.col("state") == "COMPLETE") & F.col("ended_at").isNotNull()
    ).withColumn("month", F.trunc(F.to_date("started_at"), "month"))
    tenant = Window.partitionBy("tenant_id")
    months = done.groupBy("tenant_id", "month").agg(
        F.count(F.lit(1)).alias("loads"), F.min("started_at").alias("first"), F.max("ended_at").alias("last")
    ).select("tenant_id", "month", (F.sum("loads").over(tenant.orderBy("month")) - F.col("loads")).alias("before"),
             boundary_diff("second", F.min("first").over(tenant), F.max("last").over(tenant)).alias("total_seconds"))
    place = F.row_number().over(Window.partitionBy("tenant_id", "month").orderBy("started_at", "load_id"))
    numbered = done.withColumn("place", place).join(months, ["tenant_id", "month"])
    seconds = boundary_diff("second", "started_at", "ended_at")
    total = F.col("total_seconds").cast("decimal(20,0)")
    base = F.lit(baseline_seconds).cast("decimal(20,0)")
    return numbered.select(
        "tenant_id", (F.col("before") + F.col("place")).cast("int").alias("seq"), "load_id", "period_id",
        seconds.alias("seconds"),
        F.round(seconds.cast("decimal(20,0)") / 60, 2).cast("decimal(10,2)").alias("minutes"),
        "summary_rows", "detail_rows", "total_seconds",
        F.round(F.try_divide(F.lit(100) * (base - total), base), 2).cast("decimal(10,2)").alias("reduction_pct"),
    )


def retain_recent_periods(summary: DataFrame, targets: DataFrame, n: int = 4) -> tuple[DataFrame, DataFrame]:
    """Split a summary into the rows of each tenant's newest ``n`` windows and a per-period report.

    ``targets`` carries the recency ``rank`` of every window. Returns the kept
    summary rows and one (tenant, period, rows, keep) line per input period.
    """
    ranks = broadcast_dimension(targets.select("tenant_id", "period_id", "rank"))
    flagged = summary.join(ranks, ["tenant_id", "period_id"], "left").withColumn(
        "keep", F.coalesce(F.col("rank") <= n, F.lit(False))
    )
    kept = flagged.where("keep").drop("rank", "keep")
    report = flagged.groupBy("tenant_id", "period_id").agg(
        F.count(F.lit(1)).alias("rows"), F.first("keep").alias("keep")
    )
    return kept, report


def filter_diagnostics(selections: DataFrame, targets: DataFrame) -> DataFrame:
    """Per target, selection rows passing each load filter separately (repeats included)."""
    rows = selections.select("tenant_id", "period_id", "status", "selected_at").join(
        broadcast_dimension(targets.select("tenant_id", "period_id", "window_from", "window_to")),
        ["tenant_id", "period_id"],
    )
    in_range = in_window("selected_at", "window_from", "window_to")
    counts = rows.groupBy("tenant_id", "period_id").agg(
        F.count(F.lit(1)).alias("in_period"),
        F.count_if(F.col("status") == 1).alias("status1"),
        F.count_if(in_range).alias("in_range"),
        F.count_if((F.col("status") == 1) & in_range).alias("all_three"),
    )
    return targets.select("tenant_id", "period_id").join(counts, ["tenant_id", "period_id"], "left").select(
        "tenant_id", "period_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("in_period", "status1", "in_range", "all_three")],
    )


def top_periods(selections: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` periods with the most selection rows, ties by lower period id."""
    counts = selections.groupBy("period_id").agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("period_id")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("period_id"))).cast("int").alias("rank"),
        "period_id", "rows",
    )
