"""Key-based row selection: new keys, orphans, first arrivals and upserts.

``NOT IN`` against a big target makes Spark plan a null-aware anti join that broadcasts
every target key, which fails once the target outgrows memory. Here the same semantics
are a shuffled ``left_anti`` join plus two counts of the target (rows, NULL keys), so
both sides can be arbitrarily large.

Rows with a NULL key never take part in a shuffled join: a join hashes every NULL key to
the same partition, so a table where a third of the rows lack a key would put them all
in one task. They are split off before the join and handled by rule. Per-key minima and
maxima are partial aggregates joined back on the key, so a hot key never lands whole in
one task of a window; AQE's skew-join handling splits the joined side if one key is very
large.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys of at most this many bytes are matched against a target by broadcasting them: the
# target is scanned once and never shuffled. Larger sets of keys use a shuffled join. Set
# ``spark.lakehold.broadcastKeyBytes`` to change it.
BROADCAST_KEY_BYTES_SETTING = "spark.lakehold.broadcastKeyBytes"
BROADCAST_KEY_BYTES = 64 * 1024 * 1024
# What a broadcast key takes beside its text.
KEY_OVERHEAD_BYTES = 32


def sized_keys(keys: DataFrame, limit: int | None = None) -> DataFrame:
    """The one-column frame ``keys``, marked for broadcast when its measured size is at
    most ``limit`` bytes, else as it is."""
    return F.broadcast(keys) if are_few(keys, limit) else keys


def are_few(keys: DataFrame, limit: int | None = None) -> bool:
    """Whether the first column of ``keys`` takes at most ``limit`` bytes when broadcast."""
    if limit is None:
        limit = int(keys.sparkSession.conf.get(BROADCAST_KEY_BYTES_SETTING, str(BROADCAST_KEY_BYTES)))
    text = F.col(keys.columns[0]).cast("string")
    size = keys.agg(F.sum(F.octet_length(text).cast("bigint") + KEY_OVERHEAD_BYTES)).collect()[0][0]
    return (size or 0) <= limit


def anti_join_keys(left: DataFrame, key: str, right_keys: DataFrame, limit: int | None = None) -> DataFrame:
    """Rows of ``left`` (with non-NULL ``key``) whose key is not in ``right_keys``, a
    one-column frame of non-NULL keys named ``_tk``.

    The distinct keys of ``left`` first pick their matches from the other side, so that
    only matched keys meet ``left``; :func:`sized_keys` decides whether they are broadcast."""
    left_keys = sized_keys(left.select(F.col(key).alias("_lk")).distinct(), limit)
    matched = right_keys.join(left_keys, F.col("_tk") == F.col("_lk"), "left_semi").select("_tk").distinct()
    return left.join(matched, F.col(key) == F.col("_tk"), "left_anti")


def new_rows(source: DataFrame, target: DataFrame, key: str, nulls: str = "sql", target_key: str | None = None) -> DataFrame:
    """Source rows whose ``key`` is not among the target's keys.

    ``nulls="sql"`` gives SQL ``NOT IN`` semantics: one NULL target key blocks every row,
    and a NULL source key passes only when the target is empty. ``nulls="anti"`` gives
    plain anti-join semantics: NULL equals nothing, so NULL-key source rows always pass."""
    tk = target_key or key
    target_keys = target.select(F.col(tk).alias("_tk"))
    keyed = anti_join_keys(source.filter(F.col(key).isNotNull()), key, target_keys.filter(F.col("_tk").isNotNull()))
    null_keyed = source.filter(F.col(key).isNull())
    if nulls == "anti":
        return keyed.unionByName(null_keyed)
    if nulls != "sql":
        raise ValueError(f"nulls must be 'sql' or 'anti', not {nulls!r}")
    # Two scalars decide the NULL rules: how many target rows there are and how many of
    # them have a NULL key.
    guard = target_keys.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_tk").isNull()).alias("null_keys"),
    ).collect()[0]
    if guard["null_keys"] > 0:
        return source.filter(F.lit(False))
    return keyed.unionByName(null_keyed) if guard["rows"] == 0 else keyed


def orphans(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` equals no non-NULL ``field`` of the parent."""
    parent_keys = parent.select(F.col(field).alias("_pk")).filter(F.col("_pk").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(parent_keys, F.col(column) == F.col("_pk"), "left_anti")


def first_arrival_rows(batch: DataFrame, key: str, arrival: str, known_keys: DataFrame | None = None) -> DataFrame:
    """The rows an incremental load adds when ``batch`` is processed as one run per
    distinct ``arrival`` value, in ascending order.

    A run adds the rows of keys it is first to see, repeats included; later rows of a key
    (late lines, re-sent rows) are never added. ``known_keys`` holds the keys already
    loaded; when it is ``None`` the target is empty, so the earliest run also adds its
    NULL-key rows, which later runs never do. The result is the same however the runs
    are grouped into batches."""
    keyed = batch.filter(F.col(key).isNotNull())
    firsts = keyed.groupBy(key).agg(F.min(arrival).alias("_first"))
    if known_keys is not None:
        known = known_keys.select(F.col(key).alias("_tk")).filter(F.col("_tk").isNotNull())
        firsts = anti_join_keys(firsts, key, known)
    loaded = (
        keyed.join(firsts, key)
        .filter(F.col(arrival) == F.col("_first"))
        .select(batch.columns)
    )
    if known_keys is not None:
        return loaded
    earliest = batch.agg(F.min(arrival)).collect()[0][0]
    null_rows = batch.filter(F.col(key).isNull() & (F.col(arrival) == F.lit(earliest)))
    return loaded.unionByName(null_rows)


def stream_arrival_rows(batch: DataFrame, key: str, arrival: str, start: datetime, loaded: DataFrame | None = None) -> DataFrame:
    """The rows a stream adds from ``batch`` when earlier batches have added ``loaded``.

    A key keeps the rows of one arrival time: the one it was first loaded with, or else its
    earliest in this batch. Rows without a key are kept when they arrived at ``start``, the
    stream's earliest arrival. Files that share an arrival time may therefore be read in one
    batch or in several with the same result.

    Of most keys all rows stay. Only the keys that lose rows are joined with the batch, so its
    rows are not shuffled while the batch's keys are few enough to be broadcast."""
    keyed = batch.filter(F.col(key).isNotNull() & F.col(arrival).isNotNull())
    times = keyed.groupBy(F.col(key).alias("_key")).agg(F.min(arrival).alias("_first"), F.max(arrival).alias("_last"))
    few = are_few(times)
    marked = F.broadcast if few else sized_keys
    kept_time = F.col("_first")
    if loaded is not None:
        keys = times.select(F.col("_key").alias("_lk"))
        known = (
            loaded.join(F.broadcast(keys) if few else keys, F.col(key) == F.col("_lk"), "left_semi")
            .groupBy(F.col(key).alias("_tk"))
            .agg(F.min(arrival).alias("_known"))
        )
        times = times.join(known, F.col("_key") == F.col("_tk"), "left")
        kept_time = F.coalesce("_known", "_first")
    times = times.select("_key", kept_time.alias("_kept"), "_first", "_last")
    losing = marked(times.filter("_kept <> _first or _kept <> _last").select("_key", "_kept"))
    kept = keyed.join(losing, F.col(key) == F.col("_key"), "left").filter(F.col("_kept").isNull() | (F.col(arrival) == F.col("_kept")))
    return kept.select(batch.columns).unionByName(batch.filter(F.col(key).isNull() & (F.col(arrival) == F.lit(start))))


def upsert(target: DataFrame, source: DataFrame, key: str, order_col: str) -> DataFrame:
    """Merge by key: for each non-NULL source key, its rows with the greatest
    ``order_col`` replace every target row of that key; target rows of other keys stay;
    NULL-key source rows match nothing and are inserted. For keyed rows, applying the
    same source again gives the same result."""
    source_keyed = source.filter(F.col(key).isNotNull())
    latest = source_keyed.groupBy(key).agg(F.max(order_col).alias("_latest"))
    new_version = (
        source_keyed.join(latest, key)
        .filter(F.col(order_col) == F.col("_latest"))
        .select(source.columns)
    )
    kept = target.filter(F.col(key).isNotNull()).join(
        latest.select(F.col(key).alias("_k")), F.col(key) == F.col("_k"), "left_anti"
    )
    return (
        kept.select(target.columns)
        .unionByName(target.filter(F.col(key).isNull()))
        .unionByName(new_version)
        .unionByName(source.filter(F.col(key).isNull()))
    )


def first_contents(batch: DataFrame, content: Sequence[str], arrival: str, loaded: DataFrame | None = None) -> DataFrame:
    """Rows of ``batch`` that are no re-sent copies: no row with the same ``content`` (NULL
    equal to NULL) arrived earlier in the batch or is among the ``loaded`` rows. Repeats that
    arrived together are all kept.

    Hashes of the contents tell which rows may have copies; only those compare their contents,
    as structs, which are never NULL."""
    batch = batch.filter(F.col(arrival).isNotNull())
    code = F.xxhash64(*content).alias("_code")
    times = batch.groupBy(code).agg(F.min(arrival).alias("_first"), F.max(arrival).alias("_last"))
    repeated = times.filter("_last > _first").select("_code")
    if loaded is not None:
        known = loaded.select(code).distinct()
        repeated = repeated.unionByName(times.join(known, "_code", "left_semi").select("_code")).distinct()
    repeated = sized_keys(repeated)
    single = batch.withColumn("_code", code).join(repeated, "_code", "left_anti").select(batch.columns)
    rows = batch.withColumn("_code", code).join(repeated, "_code", "left_semi").withColumn("_content", F.struct(*content))
    firsts = rows.groupBy("_content").agg(F.min(arrival).alias("_first"))
    if loaded is not None:
        earlier = loaded.withColumn("_code", code).join(repeated, "_code", "left_semi")
        firsts = firsts.join(earlier.select(F.struct(*content).alias("_content")), "_content", "left_anti")
    return single.unionByName(rows.join(firsts, "_content").filter(F.col(arrival) == F.col("_first")).select(batch.columns))
