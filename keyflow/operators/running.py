"""Running (cumulative) counts and sums in stream order, without a hot task.

A changelog of an incremental aggregate holds, for every input record, the
aggregate's value right after that record: a running count or sum per key in
``pos`` order. The obvious window, ``partitionBy(key).orderBy(pos)``, puts
all rows of a key into one task, and with no key (a global total) all rows of
the table. Here the order column is cut into fixed-width buckets instead:

1. keys with more than ``bucket_width`` rows are found from per-key counts;
   only their rows are cut into buckets of ``bucket_width`` positions, every
   other key stays whole;
2. per (heavy key, bucket) totals are aggregated (map-side combined), and a
   window over those small totals gives each bucket the totals of all
   earlier buckets of its key;
3. rows are joined to their bucket's offset on (key, bucket), and a window
   partitioned by (key, bucket) adds the running total within the bucket.

The largest task then holds one bucket of one key, at most ``bucket_width``
positions (or ``bucket_width`` rows for a key that is not cut), however skewed
the keys are, and the offset window holds one row per bucket of a heavy key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import ensure_checkpoint_dir

DEFAULT_BUCKET_WIDTH = 1 << 20
# Largest list of heavy keys that is broadcast to every task: keys and their bytes.
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

_BUCKET = "_order_bucket"
_HEAVY = "_heavy_key"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count_name: str | None = None,
    sums: Mapping[str, Column] | None = None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add running totals per ``keys`` in ``order_col`` order.

    ``count_name`` receives the number of the key's rows up to and including
    the row; each entry of ``sums`` the running sum of its expression. Rows
    that tie on ``order_col`` get consecutive totals in an arbitrary order.
    Key columns must not be null.

    ``initial`` optionally holds starting values per key: the key columns and,
    for ``count_name`` and each sum, a column of that name (missing keys start
    at 0). Without keys it holds at most one row of starting values. For keys cut into buckets they are folded into the small offset
    tables, so a heavy key's rows are never joined by key alone; keys that
    stay whole (at most ``bucket_width`` rows) take them through the same
    (key, bucket) join, or a join on the key when no key is heavy.

    Only keys with more than ``bucket_width`` rows are cut into buckets; every
    other key is one bucket with no offset. Most keys of a sparse topic (a
    user with a few clicks spread over the whole log) then add nothing to the
    offset tables, and the rows are the only large shuffle.
    """
    sums = dict(sums or {})
    if bucket_width < 1:
        raise ValueError("bucket_width must be positive")
    keys = list(keys)
    value_cols = {f"_v_{name}": expr for name, expr in sums.items()}
    rows = df.withColumns(value_cols)
    position_bucket = F.expr(f"`{order_col}` div {int(bucket_width)}")

    if keys:
        # Keys over the width, from per-key counts combined map-side. There
        # are at most rows / bucket_width of them; the list is materialized and
        # measured, and broadcast only below a fixed size. Beyond it, every key
        # is cut into buckets. Either way the rows are never shuffled by key,
        # where the hottest key would meet in one task.
        ensure_checkpoint_dir(df.sparkSession)
        heavy = (
            rows.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_key_rows"))
            .where(F.col("_key_rows") > bucket_width)
            .select(*keys, F.lit(True).alias(_HEAVY))
            .checkpoint(eager=True)
        )
        size = F.sum(sum((F.octet_length(F.col(k).cast("string")) for k in keys), F.lit(0)))
        heavy_keys, heavy_bytes = heavy.agg(F.count(F.lit(1)), size).first()
        if heavy_keys == 0:
            # Every key is at most bucket_width rows: one window per key.
            return _whole_keys(rows, keys, order_col, count_name, sums, value_cols, initial)
        if heavy_keys <= max_broadcast_keys and heavy_bytes <= MAX_BROADCAST_BYTES:
            tagged = rows.join(F.broadcast(heavy), keys, "left").withColumn(
                _BUCKET, F.when(F.col(_HEAVY), position_bucket).otherwise(F.lit(-1).cast("long"))
            )
        else:
            tagged = rows.withColumn(_BUCKET, position_bucket).withColumn(_HEAVY, F.lit(True))
        bucketed = tagged.where(F.col(_HEAVY))
    else:
        tagged = rows.withColumn(_BUCKET, position_bucket).withColumn(_HEAVY, F.lit(True))
        bucketed = tagged

    part = [*keys, _BUCKET]
    per_bucket = bucketed.groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(v).alias(f"_s{v}") for v in value_cols]
    )
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(_BUCKET)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = per_bucket.select(
        *part,
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base_n"),
        *[
            F.coalesce(F.sum(f"_s{v}").over(earlier), F.lit(0)).alias(f"_base{v}")
            for v in value_cols
        ],
    )
    if initial is not None and keys:
        offsets = _with_initial(offsets, initial, keys, count_name, sums, value_cols)
    elif initial is not None:
        offsets = _with_global_initial(offsets, initial, count_name, sums, value_cols)

    joined = tagged.join(offsets, on=part, how="left")
    within = (
        Window.partitionBy(*part)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = {}
    if count_name is not None:
        out[count_name] = F.coalesce(F.col("_base_n"), F.lit(0)) + F.count(F.lit(1)).over(within)
    for name, v in zip(sums, value_cols):
        base = F.coalesce(F.col(f"_base{v}"), F.lit(0))
        out[name] = base + F.sum(v).over(within)
    result = joined.withColumns(out)
    drop = [_BUCKET, _HEAVY, "_base_n", *value_cols, *[f"_base{v}" for v in value_cols]]
    return result.drop(*drop)


def _with_initial(offsets, initial, keys, count_name, sums, value_cols):
    """Add starting values to heavy-key offsets and give whole keys their own."""
    start = {"_base_n": count_name}
    start.update({f"_base{v}": name for name, v in zip(sums, value_cols)})
    init = initial.select(
        *keys,
        *[
            (F.col(name) if name is not None and name in initial.columns else F.lit(0)).alias(
                f"_init{col}"
            )
            for col, name in start.items()
        ],
    )
    heavy = offsets.join(init, keys, "left").select(
        *keys,
        _BUCKET,
        *[
            (F.col(col) + F.coalesce(F.col(f"_init{col}"), F.lit(0))).alias(col)
            for col in start
        ],
    )
    # Keys that are not cut into buckets use bucket -1 and start at the
    # initial values; a heavy key never has rows in bucket -1.
    whole = init.select(
        *keys,
        F.lit(-1).cast("long").alias(_BUCKET),
        *[F.col(f"_init{col}").alias(col) for col in start],
    )
    return heavy.unionByName(whole)


def _whole_keys(rows, keys, order_col, count_name, sums, value_cols, initial):
    """Running totals when no key exceeds the bucket width: a window per key."""
    within = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if initial is not None:
        starts = {count_name: "_init_n"} if count_name is not None else {}
        starts.update({name: f"_init{v}" for name, v in zip(sums, value_cols)})
        init = initial.select(
            *keys,
            *[
                (F.col(name) if name in initial.columns else F.lit(0)).alias(alias)
                for name, alias in starts.items()
            ],
        )
        # Both sides are partitioned by the key for the window anyway.
        rows = rows.join(init, keys, "left")
    else:
        starts = {}

    def start(name):
        return F.coalesce(F.col(starts[name]), F.lit(0)) if name in starts else F.lit(0)

    out = {}
    if count_name is not None:
        out[count_name] = start(count_name) + F.count(F.lit(1)).over(within)
    for name, v in zip(sums, value_cols):
        out[name] = start(name) + F.sum(v).over(within)
    return rows.withColumns(out).drop(*value_cols, *starts.values())


def _with_global_initial(offsets, initial, count_name, sums, value_cols):
    """Add one row of starting values to every bucket offset (no key columns)."""
    start = {"_base_n": count_name}
    start.update({f"_base{v}": name for name, v in zip(sums, value_cols)})
    added = {}
    for col, name in start.items():
        if name is not None and name in initial.columns:
            value = initial.agg(F.coalesce(F.sum(name), F.lit(0))).scalar()
            added[col] = F.col(col) + value
    return offsets.withColumns(added)
