"""Window operators: running sums, top-k per group and ordered positions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.functions.scalar import col_of
from tablelab.sources.store import checkpoint_root

# A group of up to so many rows is always put in order by one task: that takes less time than starting more tasks.
WHOLE_ROWS = 10_000


def balanced_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    c: str,
    name: str = "balanced",
    tiebreak: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Per group, whether some non-empty prefix of the ordered values sums to the
    same as the remaining values (the rest may be empty, so a group totalling
    zero is balanced).  Null values are left out; groups with no values give
    no row.  Output: keys, ``n`` (values) and ``name``.

    Prefix sums come from :func:`running_sum`, which splits large groups
    into ranges; ``2 * prefix == total`` is then tested per row and folded per
    group with a partially aggregated ``bool_or``.  Sums are bigint.  Other
    columns of ``df`` are dropped first, so they are neither read nor shuffled.
    """
    used = dict.fromkeys([*keys, order_col, *tiebreak, c])
    rows = df.where(col_of(c).isNotNull()).select(*[col_of(name) for name in used])
    sums = running_sum(rows, keys, order_col, col_of(c), tiebreak=tiebreak, ranges=ranges)
    return sums.groupBy(*[col_of(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("_prefix") * 2 == F.col("_total")).alias(name),
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order_by``, with their rank 1..k.

    ``row_number() <= k`` over a window lets Spark insert a partial group limit
    before the shuffle, so at most ``k`` rows per group leave each map task.
    ``order_by`` must be a total order for the result to be repeatable.
    """
    w = Window.partitionBy(*[col_of(k_) for k_ in keys]).orderBy(*order_by)
    ranked = df.withColumn(rank_name, F.row_number().over(w))
    return ranked.where(F.col(rank_name) <= F.lit(int(k)))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """Global top-k with rank 1..k.

    The limit is taken first (a per-partition top-k and one merge of k rows per
    partition), so the ranking window only ever sees k rows.
    """
    head = df.orderBy(*order_by).limit(int(k))
    w = Window.orderBy(*order_by)
    return head.withColumn(rank_name, F.row_number().over(w))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    tiebreak: Sequence[str] = (),
    ranges: int | None = None,
) -> DataFrame:
    """Add ``_prefix`` (running sum of ``value`` in ``order_col`` order, this row
    included) and ``_total`` (group sum) to every row, for groups of any size.

    Most groups are put in order whole, which takes one shuffle.  Groups too
    large for one task (see :func:`split_by_group_size`) are cut into ranges.
    ``ranges`` sets the number of ranges; by default it follows
    ``spark.sql.shuffle.partitions`` and the size of the data.
    """
    if not keys:
        return _running_sum_in_ranges(df, keys, order_col, value, tiebreak, ranges)
    kcols = [col_of(k) for k in keys]
    small, large = split_by_group_size(df, keys, ranges)
    group = Window.partitionBy(*kcols)
    running = group.orderBy(*[col_of(c) for c in (order_col, *tiebreak)])
    running = running.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = small.withColumns(
        {"_prefix": F.sum(value.cast("long")).over(running), "_total": F.sum(value.cast("long")).over(group)}
    )
    if large is None:
        return summed
    return summed.unionByName(_running_sum_in_ranges(large, keys, order_col, value, tiebreak, ranges))


def split_by_group_size(
    df: DataFrame, keys: Sequence[str], ranges: int | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups that one task can put in order, and those of larger groups (None without any).

    A group is too large when it has more than half the rows of an average
    partition, of which there are ``ranges`` (by default
    ``spark.sql.shuffle.partitions``, and then never below ``WHOLE_ROWS``).
    Rows are checkpointed once and counted by a hash of their group, with 16
    hash values for each partition, so the counts stay few however many groups
    there are.  Small groups that share the hash of a large one go with it.

    Small groups come shuffled by key, before their callers add columns or
    events.  The number of partitions is fixed, because Spark would merge them by
    their size before that; only partitions below ``WHOLE_ROWS`` are saved.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    partitions = int(ranges or spark.conf.get("spark.sql.shuffle.partitions"))
    kcols = [col_of(k) for k in keys]
    rows = df.checkpoint()
    part = F.pmod(F.xxhash64(*kcols), F.lit(16 * partitions))
    sizes = [tuple(r) for r in rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).collect()]
    total = sum(n for _, n in sizes)
    most = max(total / (2 * partitions), 0 if ranges else WHOLE_ROWS)
    large = [p for p, n in sizes if n > most]
    tasks = min(partitions, ceil(total / WHOLE_ROWS) or 1)
    if not large:
        return rows.repartition(tasks, *kcols), None
    return rows.where(~part.isin(large)).repartition(tasks, *kcols), rows.where(part.isin(large))


def _running_sum_in_ranges(
    df: DataFrame, keys: Sequence[str], order_col: str, value: Column, tiebreak: Sequence[str], ranges: int | None
) -> DataFrame:
    """:func:`running_sum` for groups that no task can put in order alone.

    Rows are cut into ranges of (keys, order) of about equal size, so a large
    group spreads over several ranges and no task sorts it whole.  They are
    checkpointed once with their range number.  Each group's part in a range
    then gets one more row, sorted first, that carries the sum of the group's
    earlier parts.
    """
    checkpoint_root(df.sparkSession)
    kcols = [col_of(k) for k in keys]
    order = [col_of(c) for c in (order_col, *tiebreak)]
    number = [] if ranges is None else [int(ranges)]
    cut = df.withColumn("_v", value.cast("long")).repartitionByRange(*number, *kcols, *order)
    rows = cut.withColumns({"_range": F.spark_partition_id(), "_is_row": F.lit(True)}).checkpoint()

    parts = rows.groupBy(*kcols, "_range").agg(F.sum("_v").alias("_s"))
    group = Window.partitionBy(*kcols)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        *kcols,
        "_range",
        F.sum("_s").over(earlier).alias("_v"),
        F.sum("_s").over(group).alias("_total"),
        F.lit(False).alias("_is_row"),
    )
    part = Window.partitionBy(*kcols, "_range")
    running = part.orderBy("_is_row", *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.unionByName(carried, allowMissingColumns=True).withColumns(
        {"_prefix": F.sum("_v").over(running), "_total": F.max("_total").over(part)}
    )
    return summed.where("_is_row").select(*[col_of(c) for c in df.columns], "_prefix", "_total")


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    ranges: int | None = None,
    events: Column | None = None,
) -> DataFrame:
    """Add running sums and maxima in ``order_by`` order, this row included, per group of any size.

    Without keys, the whole table is one group: ``sums={"rank": lit(1)}`` numbers
    its rows from 1 without sorting them in one task.

    As in :func:`running_sum`, groups that one task can put in order stay whole,
    and only larger ones are cut into ranges.

    ``events`` is an array of structs for rows that stand for several events of
    their group.  Keys and struct fields then take the place of the columns of
    ``df``.  Small groups are shuffled as rows and become events afterwards.
    """
    kcols = [col_of(k) for k in keys]

    def in_events(rows: DataFrame) -> DataFrame:
        return rows if events is None else rows.select(*kcols, F.inline(events))

    if not keys:
        return _running_aggregates_in_ranges(in_events(df), keys, order_by, sums, maxima, ranges)
    small, large = split_by_group_size(df, keys, ranges)
    running = Window.partitionBy(*kcols).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    folded = {n: F.sum(v).over(running) for n, v in (sums or {}).items()}
    folded |= {n: F.max(v).over(running) for n, v in (maxima or {}).items()}
    rows = in_events(small)
    out = rows.select(*[col_of(c) for c in rows.columns], *[c.alias(n) for n, c in folded.items()])
    if large is None:
        return out
    return out.unionByName(_running_aggregates_in_ranges(in_events(large), keys, order_by, sums, maxima, ranges))


def _running_aggregates_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    sums: Mapping[str, Column] | None,
    maxima: Mapping[str, Column] | None,
    ranges: int | None,
) -> DataFrame:
    """:func:`running_aggregates` for groups that no task can put in order alone.

    Rows are cut into ranges of about equal size and written once with their
    range number.  A range starts from what the group's earlier ranges add up
    to, one row per group and range.
    """
    checkpoint_root(df.sparkSession)
    values = {**(sums or {}), **(maxima or {})}
    fold = {name: F.sum if name in (sums or {}) else F.max for name in values}
    kcols = [col_of(k) for k in keys]
    number = [] if ranges is None else [int(ranges)]
    cut = df.withColumns({f"_in_{name}": value for name, value in values.items()})
    cut = cut.repartitionByRange(*number, *kcols, *order_by)
    rows = cut.withColumns({"_range": F.spark_partition_id(), "_is_row": F.lit(True)}).checkpoint()

    parts = rows.groupBy(*kcols, "_range").agg(*[f(F.col(f"_in_{n}")).alias(f"_in_{n}") for n, f in fold.items()])
    earlier = Window.partitionBy(*kcols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select(
        *kcols,
        "_range",
        F.lit(False).alias("_is_row"),
        *[f(F.col(f"_in_{n}")).over(earlier).alias(f"_in_{n}") for n, f in fold.items()],
    )
    running = Window.partitionBy(*kcols, "_range").orderBy("_is_row", *order_by)
    running = running.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.unionByName(carried, allowMissingColumns=True)
    out = out.withColumns({n: f(F.col(f"_in_{n}")).over(running) for n, f in fold.items()})
    return out.where("_is_row").select(*[col_of(c) for c in df.columns], *values)
