"""Segments: saved id lists, profile cohorts and bundled users.

A segment is always a one-column DataFrame of ``user_id`` values, never a
driver-side list, so a segment of any size restricts a report through a
semi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.config import CohortConfig
from cohortlens.functions.expressions import after, folded, folded_in, micros


def saved_segment_ids(saved: DataFrame) -> DataFrame:
    """Distinct ids of a saved list, as stored (no trimming or recasing)."""
    return saved.select(F.col("distinct_id").alias("user_id")).distinct()


def flag_known(ids: DataFrame, users: DataFrame, id_col: str = "user_id", flag: str = "known") -> DataFrame:
    """Add whether each id equals some ``users.user_id`` exactly."""
    known = users.select(F.col("user_id").alias("_known_id")).distinct()
    return (ids.join(known, ids[id_col] == known["_known_id"], "left")
            .withColumn(flag, F.col("_known_id").isNotNull()).drop("_known_id"))


def property_value(key: str):
    return F.col("properties").getItem(key)


def profile_segment(profiles: DataFrame, merchant: str, cohort_id: int) -> DataFrame:
    """Profile ids whose 'SdkMerchant' property equals ``merchant`` exactly
    and whose cohort list holds ``cohort_id``."""
    return (profiles.where((property_value("SdkMerchant") == F.lit(merchant))
                           & F.array_contains("cohort_ids", F.lit(cohort_id)))
            .select("distinct_id").distinct())


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """One row per profile id: the copy with the latest ``last_seen``.

    A max over a struct led by (has last_seen, last_seen) is an ordinary
    aggregate with map-side partial aggregation, so a profile exported many
    times never gathers in one task. Equally recent copies are settled by
    the remaining struct fields, so the pick is deterministic.
    """
    cohorts = F.array_sort(F.array_distinct(F.filter(F.coalesce("cohort_ids", F.array().cast("array<bigint>")),
                                                     lambda c: c.isNotNull())))
    picked = F.max(F.struct(
        F.col("last_seen").isNotNull().alias("has_seen"),
        F.col("last_seen"),
        property_value("SdkMerchant").alias("merchant"),
        property_value("$city").alias("city"),
        property_value("$os").alias("os"),
        property_value("plan").alias("plan"),
        cohorts.alias("cohort_ids"),
    ))
    return (profiles.groupBy("distinct_id").agg(picked.alias("p"))
            .select("distinct_id", "p.merchant", "p.city", "p.os", "p.plan", "p.cohort_ids", "p.last_seen"))


def cohort_membership(profiles: DataFrame, cohorts: DataFrame, users: DataFrame) -> DataFrame:
    """Member profiles and known users of every saved profile cohort."""
    members = (profiles.select("distinct_id", F.explode(F.array_distinct("cohort_ids")).alias("cohort_id"))
               .where(F.col("cohort_id").isNotNull()).distinct())
    members = flag_known(members, users, "distinct_id")
    counts = members.groupBy("cohort_id").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count(F.when(F.col("known"), True)).alias("known_users"))
    return (cohorts.select("cohort_id", "cohort_name").join(counts, "cohort_id", "left")
            .select("cohort_id", "cohort_name",
                    F.coalesce("profiles", F.lit(0)).cast("long").alias("profiles"),
                    F.coalesce("known_users", F.lit(0)).cast("long").alias("known_users")))


def bundle_domain_orders(orders: DataFrame, cfg: CohortConfig = CohortConfig(), extra: tuple[str, ...] = ()) -> DataFrame:
    """Successful utility and recharge orders after the history start.

    Domain and status are compared for equality, ignoring case and trailing
    spaces: 'unsuccessful' and ' successful' do not qualify.
    """
    return (orders.where(after("order_creation_date", cfg.history_start, cfg.end_date)
                         & folded_in("domain", cfg.bundle_domains)
                         & folded_in("status", cfg.bundle_statuses))
            .select("order_id", "user_id", "domain", "sub_domain", "status", *extra))


def adoption_steps(orders: DataFrame, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """How users move from one product group to the next they take up.

    A user's window holds one row per product group, never orders.
    """
    taken = (bundle_domain_orders(orders, cfg, ("order_creation_date",)).where(F.col("user_id").isNotNull())
             .groupBy("user_id", folded("sub_domain").alias("to_group"))
             .agg(F.min("order_creation_date").alias("taken_up")))
    order = Window.partitionBy("user_id").orderBy("taken_up", F.col("to_group").asc_nulls_first())
    before = F.lag(F.struct("to_group", "taken_up")).over(order)
    taken_for = micros("taken_up") - micros("before.taken_up")
    return (taken.withColumn("before", before).where(F.col("before").isNotNull())
            .select(F.col("before.to_group").alias("from_group"), "to_group", taken_for.alias("micros"))
            .groupBy("from_group", "to_group")
            .agg(F.count("*").alias("users"), (F.avg("micros") / 86_400_000_000).alias("avg_days")))


def subdomain_usage(bundle_orders: DataFrame) -> DataFrame:
    """Orders per user and product group (folded sub-domain; NULL is a group)."""
    return (bundle_orders.groupBy("user_id", folded("sub_domain").alias("sub_domain"))
            .agg(F.count(F.lit(1)).alias("utility_count")))


def subdomain_breadth(usage: DataFrame) -> DataFrame:
    """Product groups per user, counting the NULL group (so not a
    count-distinct, which would skip it)."""
    return usage.groupBy("user_id").agg(F.count(F.lit(1)).alias("distinct_count"))


def bundled_users(orders: DataFrame, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    """Users with successful utility or recharge orders in at least
    ``cfg.bundle_minimum`` product groups, as ``UserId``."""
    breadth = subdomain_breadth(subdomain_usage(bundle_domain_orders(orders, cfg)))
    return breadth.where(F.col("distinct_count") >= cfg.bundle_minimum).select(F.col("user_id").alias("UserId"))


def bundled_segment_ids(orders: DataFrame, cfg: CohortConfig = CohortConfig()) -> DataFrame:
    return bundled_users(orders, cfg).where(F.col("UserId").isNotNull()).select(F.col("UserId").alias("user_id"))


def segment_memberships(segments: dict[str, DataFrame | None], users: DataFrame) -> DataFrame:
    """``users`` tagged with every segment they belong to, as a ``segment``
    column; a ``None`` segment holds every user. A user in two segments gets
    two rows."""
    parts = []
    for name, ids in segments.items():
        members = users if ids is None else users.join(ids.select("user_id").distinct(), "user_id", "left_semi")
        parts.append(members.withColumn("segment", F.lit(name)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def segment_overlap(segments: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Users per membership pattern among known users."""
    flags = [f"in_{name}" for name in segments]
    tagged = None
    for name, ids in segments.items():
        part = ids.select("user_id").select(
            "user_id", *[F.lit(f == f"in_{name}").alias(f) for f in flags])
        tagged = part if tagged is None else tagged.unionByName(part)
    known = users.select("user_id")
    per_user = (tagged.join(known, "user_id", "left_semi")
                .groupBy("user_id").agg(*[F.max(f).alias(f) for f in flags]))
    return per_user.groupBy(*flags).agg(F.count(F.lit(1)).alias("users"))
