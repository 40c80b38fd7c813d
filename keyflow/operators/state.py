"""Operators over saved aggregate state: snapshots, lookups, validation, resume.

Two kinds of state are kept. Click-count state holds ``key, store, count``
rows, per-user counts in store ``user-clicks-store`` and the global count
under ``totalClicks`` in store ``global-clicks-store``. Weather state holds one
row per station with sums, counts and means of its hot readings.

Resuming folds new input into saved state as an upsert. Both sides are
reduced to the same additive columns and unioned, then one aggregation adds
them up: a single shuffle with map-side combining, where a join of saved and
new state would shuffle both sides in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.numbers import parse_decimal_long
from keyflow.operators.clicks import (
    SCOPE_GLOBAL,
    SCOPE_USER,
    TOTAL_KEY,
    counts_for_user,
    counts_globally,
)
from keyflow.operators.ordering import global_rank
from keyflow.operators.projection import project_once
from keyflow.operators.readings import STATE_COLUMNS
from keyflow.session import ensure_checkpoint_dir

USER_STORE = "user-clicks-store"
GLOBAL_STORE = "global-clicks-store"

# Relative tolerance when checking saved means against sum / count.
MEAN_TOLERANCE = 1e-9


def user_store(state: DataFrame) -> DataFrame:
    """``key, count`` for every row of the per-user store."""
    return state.where(F.col("store") == F.lit(USER_STORE)).select("key", "count")


def visible_users(state: DataFrame) -> DataFrame:
    """Per-user counts the dashboard shows: the reserved global key is hidden."""
    return user_store(state).where(F.col("key") != F.lit(TOTAL_KEY))


def active_user_count(state: DataFrame) -> DataFrame:
    """``active_users``: saved users other than the reserved key; 0 if none."""
    return visible_users(state).agg(F.count(F.lit(1)).alias("active_users"))


def global_count_lookup(state: DataFrame) -> DataFrame:
    """``total_clicks``: the saved global count, or 0. Always exactly one row."""
    is_total = (F.col("store") == F.lit(GLOBAL_STORE)) & (F.col("key") == F.lit(TOTAL_KEY))
    return state.where(is_total).agg(
        F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("total_clicks")
    )


def dashboard_order(key: Column) -> list[Column]:
    """Locale-aware user order: Unicode root collation, then code points.

    The collation compares base letters first, then accents, then case
    (lower before upper), and digits as characters, so ``user-10`` precedes
    ``user-2``. It is used for sorting only, never for grouping.
    """
    return [F.collate(key, "UNICODE"), key]


def users_sorted(state: DataFrame) -> DataFrame:
    """``position, key, count``: visible users in dashboard order."""
    ranked = global_rank(visible_users(state), dashboard_order(F.col("key")), "position")
    return ranked.select("position", "key", "count")


def dashboard_snapshot(counts: DataFrame) -> DataFrame:
    """The dashboard over ``scope, key, count`` state.

    ``rank, key, count, total_clicks, active_users``: one row per user other
    than the reserved key, in dashboard order, each carrying the global count
    (0 if none) and the number of users shown. ``counts`` is checkpointed
    first (one row per user), so the ranking and the total read that small
    table instead of recomputing the counts from the topic.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    counts = counts.checkpoint(eager=True)
    users = counts.where(
        (F.col("scope") == F.lit(SCOPE_USER)) & (F.col("key") != F.lit(TOTAL_KEY))
    ).select("key", "count")
    total = counts.where(F.col("scope") == F.lit(SCOPE_GLOBAL)).agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint")
    )
    ranked = global_rank(users, dashboard_order(F.col("key")), "rank")
    active = ranked.agg(F.count(F.lit(1)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "key",
        "count",
        total.scalar().alias("total_clicks"),
        active.scalar().alias("active_users"),
    )


def resume_click_counts(saved: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert the topic's click counts over saved counts: ``scope, key, count``.

    Saved users the topic never touches keep their counts; the global row is
    present unless both saved and new global counts are 0.
    """
    contributions = saved_click_contributions(saved).unionByName(new_click_contributions(events))
    return shown_click_counts(add_click_counts(contributions))


def add_click_counts(contributions: DataFrame) -> DataFrame:
    """``scope, key, count``: contributions (``scope, key, n``) added up, also on a stream."""
    return contributions.groupBy("scope", "key").agg(F.sum("n").alias("count"))


def shown_click_counts(counts: DataFrame) -> DataFrame:
    """``counts`` without a global count of 0, which is no count yet."""
    return counts.where((F.col("scope") == F.lit(SCOPE_USER)) | (F.col("count") > 0))


def saved_click_contributions(saved: DataFrame) -> DataFrame:
    """``scope, key, n``: saved counts (``key, store, count``) as so many clicks at once."""
    scope = F.when(F.col("store") == F.lit(USER_STORE), F.lit(SCOPE_USER)).otherwise(F.lit(SCOPE_GLOBAL))
    is_total = (F.col("store") == F.lit(GLOBAL_STORE)) & (F.col("key") == F.lit(TOTAL_KEY))
    return saved.where((F.col("store") == F.lit(USER_STORE)) | is_total).select(
        scope.alias("scope"), "key", F.col("count").alias("n")
    )


def new_click_contributions(events: DataFrame) -> DataFrame:
    """``scope, key, n``: each event's contribution to user and global counts.

    An event yields a user row when it counts for its user and a global row
    when it has a value; one scan and one aggregate serve both scopes.
    """
    contributions = F.filter(
        F.array(
            F.when(
                counts_for_user(),
                F.struct(F.lit(SCOPE_USER).alias("scope"), F.col("key").alias("key")),
            ),
            F.when(
                counts_globally(),
                F.struct(F.lit(SCOPE_GLOBAL).alias("scope"), F.lit(TOTAL_KEY).alias("key")),
            ),
        ),
        lambda c: c.isNotNull(),
    )
    return events.select(F.inline(contributions)).withColumn("n", F.lit(1).cast("bigint"))


def resume_station_state(
    saved: DataFrame, converted: DataFrame, require_consistent: bool = False
) -> DataFrame:
    """Fold hot readings (``station, temperature_f, humidity``) into saved state.

    Stations with new readings get sums and counts added and means recomputed;
    stations only in the saved state keep their saved values unchanged. With
    ``require_consistent``, saved state that fails validation raises an error.
    """
    if require_consistent:
        saved = require_consistent_station_state(saved)
    contributions = saved_station_contributions(saved).unionByName(new_station_contributions(converted))
    return summed_station_state(add_station_readings(contributions))


def new_station_contributions(converted: DataFrame) -> DataFrame:
    """Hot readings (``station, temperature_f, humidity``) as rows for ``add_station_readings``."""
    return converted.select(
        "station",
        F.col("temperature_f").alias("temp_sum"),
        F.lit(1).cast("bigint").alias("temp_count"),
        F.col("humidity").alias("humidity_sum"),
        F.lit(1).cast("bigint").alias("humidity_count"),
        F.lit(None).cast("double").alias("saved_temp_average"),
        F.lit(None).cast("double").alias("saved_humidity_average"),
        F.lit(True).alias("has_new"),
    )


def saved_station_contributions(saved: DataFrame) -> DataFrame:
    """Saved station state as rows for ``add_station_readings``: many readings at once."""
    return saved.select(
        "station",
        "temp_sum",
        "temp_count",
        "humidity_sum",
        "humidity_count",
        F.col("temp_average").alias("saved_temp_average"),
        F.col("humidity_average").alias("saved_humidity_average"),
        F.lit(False).alias("has_new"),
    )


def add_station_readings(contributions: DataFrame) -> DataFrame:
    """One row per station with added sums and counts; also runs on a stream."""
    return contributions.groupBy("station").agg(
        F.sum("temp_sum").alias("temp_sum"),
        F.sum("temp_count").alias("temp_count"),
        F.sum("humidity_sum").alias("humidity_sum"),
        F.sum("humidity_count").alias("humidity_count"),
        F.max("saved_temp_average").alias("saved_temp_average"),
        F.max("saved_humidity_average").alias("saved_humidity_average"),
        F.max("has_new").alias("has_new"),
    )


def summed_station_state(added: DataFrame) -> DataFrame:
    """The state schema from ``add_station_readings``.

    Stations without new readings keep their saved means; others get sum / count.
    """

    def average(measure: str) -> Column:
        mean = F.try_divide(F.col(f"{measure}_sum"), F.col(f"{measure}_count"))
        return F.when(F.col("has_new"), mean).otherwise(F.col(f"saved_{measure}_average"))

    averages = {f"{m}_average": average(m) for m in ("temp", "humidity")}
    return added.withColumns(averages).select(*STATE_COLUMNS)


def _close(a: Column, b: Column, tolerance: float) -> Column:
    both_nan = F.isnan(a) & F.isnan(b)
    # A difference that is NaN or infinite has no tolerance; Spark orders NaN above all numbers.
    finite = (F.abs(a) < float("inf")) & (F.abs(b) < float("inf"))
    within = F.abs(a - b) <= F.lit(tolerance) * F.greatest(F.abs(a), F.abs(b))
    return both_nan | (a == b) | F.coalesce(finite & within, F.lit(False))


def validate_station_state(saved: DataFrame, tolerance: float = MEAN_TOLERANCE) -> DataFrame:
    """``station, problem`` for each saved station whose numbers disagree.

    Checks, in order: equal temperature and humidity counts, a count of at
    least one, and each mean equal to sum / count within ``tolerance``
    relative (NaN equals NaN). Consistent stations give no row.
    """
    # A torn snapshot may hold a zero count; ANSI division would then fail.
    t_mean = F.try_divide(F.col("temp_sum"), F.col("temp_count"))
    h_mean = F.try_divide(F.col("humidity_sum"), F.col("humidity_count"))
    problem = (
        F.when(F.col("temp_count") != F.col("humidity_count"), F.lit("count_mismatch"))
        .when(F.col("temp_count") < 1, F.lit("bad_count"))
        .when(~_close(F.col("temp_average"), t_mean, tolerance), F.lit("temp_average"))
        .when(~_close(F.col("humidity_average"), h_mean, tolerance), F.lit("humidity_average"))
    )
    return saved.select("station", problem.alias("problem")).where(F.col("problem").isNotNull())


def repair_station_state(saved: DataFrame, tolerance: float = MEAN_TOLERANCE) -> DataFrame:
    """Saved state rebuilt from its sums and counts, with ``status`` and ``changed``.

    Of two different counts, the one that explains more of the saved means holds
    for both; a mean that the count does not explain becomes sum / count. Sums
    stay. A station whose counts cannot be decided, or are below 1, is
    ``unresolved`` and keeps all values; others are ``repaired`` or ``ok``.
    ``changed`` names the changed columns, joined by commas.
    """
    measures = ("temp", "humidity")

    def fits(measure: str, count: Column) -> Column:
        mean = F.try_divide(F.col(f"{measure}_sum"), count)
        close = _close(F.col(f"{measure}_average"), mean, tolerance)
        return F.coalesce((count >= 1) & close, F.lit(False))

    explained = [
        sum(fits(m, F.col(f"{counted}_count")).cast("int") for m in measures) for counted in measures
    ]
    count = (
        F.when(F.col("temp_count") == F.col("humidity_count"), F.col("temp_count"))
        .when(explained[0] > explained[1], F.col("temp_count"))
        .when(explained[0] < explained[1], F.col("humidity_count"))
    )
    decided = project_once(saved, STATE_COLUMNS, {"_count": F.when(count >= 1, count)})
    resolved = F.col("_count").isNotNull()
    rebuilt, changes = {}, []
    for m in measures:
        new_count = resolved & (F.col(f"{m}_count") != F.col("_count"))
        new_mean = resolved & ~fits(m, F.col("_count"))
        mean = F.try_divide(F.col(f"{m}_sum"), F.col("_count"))
        rebuilt[f"{m}_count"] = F.coalesce("_count", f"{m}_count")
        rebuilt[f"{m}_average"] = F.when(new_mean, mean).otherwise(F.col(f"{m}_average"))
        changes += [F.when(new_count, F.lit(f"{m}_count")), F.when(new_mean, F.lit(f"{m}_average"))]
    changed = F.concat_ws(",", *changes)
    status = F.when(~resolved, "unresolved").when(changed != "", "repaired").otherwise("ok")
    repaired = project_once(
        decided, ["station", "temp_sum", "humidity_sum"], rebuilt | {"status": status, "changed": changed}
    )
    return repaired.select(*STATE_COLUMNS, "status", "changed")


def station_state_changes(saved: DataFrame, repaired: DataFrame) -> DataFrame:
    """``station, column, old, new`` for each value that ``repaired`` changed."""
    old = F.create_map(*[x for c in STATE_COLUMNS[1:] for x in (F.lit(c), F.col(c).cast("double"))])
    changed = repaired.where(F.col("changed") != "").select(
        "station", F.explode(F.split("changed", ",")).alias("column"), old.alias("new")
    )
    return changed.join(saved.select("station", old.alias("old")), "station").select(
        "station", "column", F.col("old")[F.col("column")].alias("old"), F.col("new")[F.col("column")].alias("new")
    )


def resumable_station_state(repaired: DataFrame) -> DataFrame:
    """The repaired state in the state schema, or an error while a station is unresolved."""
    unresolved = repaired.where(F.col("status") == "unresolved").select("station").limit(5).collect()
    if unresolved:
        listed = ", ".join(repr(r.station) for r in unresolved)
        raise InconsistentStateError(f"Refusing to resume: the counts of {listed} cannot be decided")
    return repaired.select(*STATE_COLUMNS)


class InconsistentStateError(ValueError):
    """Saved state failed validation; resuming from it would spread the damage."""


def require_consistent_station_state(
    saved: DataFrame, tolerance: float = MEAN_TOLERANCE
) -> DataFrame:
    """Return ``saved`` unchanged, or raise if any station fails validation.

    Runs one distributed check (``limit`` stops at the first few problems) and
    reports up to five offending stations in the error.
    """
    problems = validate_station_state(saved, tolerance).limit(5).collect()
    if problems:
        listed = ", ".join(f"{r.station!r}: {r.problem}" for r in problems)
        raise InconsistentStateError(
            f"Refusing to resume from inconsistent station state ({listed})"
        )
    return saved


def save_state(state: DataFrame, path: str, lookup: str | None = None) -> None:
    """Write a state snapshot as a table that later runs resume from.

    Each snapshot gets a new folder, and writing to one that exists fails: the
    snapshot a run started from stays as it was, so the same resume can be
    repeated without counting its topic twice.

    With the column ``lookup``, rows are sorted by it over all files, and each file gets a
    Bloom filter of its values. Reading a single value then skips all files but its own.
    """
    writer = state.write
    if lookup is not None:
        writer = state.repartitionByRange(lookup).sortWithinPartitions(lookup).write
        writer = writer.option(f"parquet.bloom.filter.enabled#{lookup}", "true")
    writer.mode("errorifexists").parquet(path)


def user_count_lookup(state: DataFrame, user: str) -> DataFrame:
    """``count``: the saved count of one user, or 0. Always exactly one row."""
    found = user_store(state).where(F.col("key") == F.lit(user))
    return found.agg(F.coalesce(F.max("count"), F.lit(0)).cast("bigint").alias("count"))


def saved_counts(resumed: DataFrame) -> DataFrame:
    """Resumed counts (``scope, key, count``) as a snapshot: ``key, store, count``."""
    store = F.when(F.col("scope") == F.lit(SCOPE_USER), F.lit(USER_STORE)).otherwise(F.lit(GLOBAL_STORE))
    return resumed.select("key", store.alias("store"), "count")


def restore_from_changelog(changelog: DataFrame) -> DataFrame:
    """Current counts from a published count changelog: ``key, count, pos``.

    Each key's latest update (greatest ``pos``) wins; a null latest value is a
    delete. ``max(struct(pos, value))`` picks it with map-side partial
    aggregation, so a key updated by a large share of the log stays cheap.
    """
    latest = (
        changelog.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.max(F.struct("pos", "value")).alias("latest"))
    )
    return latest.where(F.col("latest.value").isNotNull()).select(
        "key",
        parse_decimal_long(F.col("latest.value")).alias("count"),
        F.col("latest.pos").alias("pos"),
    )
