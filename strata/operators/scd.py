"""Type-2 history: validity columns, the silver refresh and the gold upsert.

Two algorithms give different answers on the same input and both are kept:

* ``scd2_refresh`` (silver): every batch row becomes current; a current row whose key
  has a batch row with another hash is closed at its own load date plus one day, once
  per such batch row; a current row whose key only meets equal hashes is replaced by
  the batch row, so its valid-from moves forward.
* ``scd2_upsert`` (gold): a changed current row is closed at the new row's valid-from;
  an unchanged current row is kept and the staging row ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from strata.config import DEFAULT_SCD2, OPEN_END, Scd2Columns
from strata.functions.dates import LOAD_DATE_FORMAT, load_date
from strata.functions.hashing import packed_hash, unpacked_hash
from strata.operators.conform import union_with_drift
from strata.operators.merge import MergeRefused

# Name of the optional column that tags each output row with what the merge did to it.
ACTION = "_scd_action"


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def with_scd2_columns(
    df: DataFrame, load_col: str, fmt: str = LOAD_DATE_FORMAT, cols: Scd2Columns = DEFAULT_SCD2
) -> DataFrame:
    """Add valid-from (the load date, NULL when NULL), an open valid-to and flag 1."""
    return df.withColumns(
        {
            cols.valid_from: load_date(df, load_col, fmt),
            cols.valid_to: F.lit(OPEN_END),
            cols.current: F.lit(1),
        }
    )


def is_current(cols: Scd2Columns = DEFAULT_SCD2) -> Column:
    """True for current versions; NULL flags count as not current."""
    return F.coalesce(_c(cols.current) == 1, F.lit(False))


def current_rows(df: DataFrame, cols: Scd2Columns = DEFAULT_SCD2) -> DataFrame:
    """Rows with flag 1, all columns unchanged, repeats kept."""
    return df.filter(is_current(cols))


def _keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & _c(k).isNotNull()
    return cond


def latest_per_key(
    batch: DataFrame, keys: Sequence[str], load_col: str, fmt: str = LOAD_DATE_FORMAT,
    cols: Scd2Columns = DEFAULT_SCD2,
) -> DataFrame:
    """One row per non-NULL key: the latest load date, ties broken by the largest hash
    (NULL dates count as earliest).  Rows with a NULL key part are all kept.

    ``max_by`` is a partial aggregate, so a hot key is reduced before the shuffle.
    """
    if not keys:
        return batch
    names = batch.columns
    rest = [n for n in names if n != cols.hash]
    order = F.struct(load_date(batch, load_col, fmt).alias("d"), packed_hash(_c(cols.hash)).alias("h"))
    keyed = batch.filter(_keys_present(keys))
    best = keyed.groupBy(*[_c(k) for k in keys]).agg(
        F.max_by(F.struct(*[_c(n) for n in rest]), order).alias("_row"), F.max(order).alias("_order")
    )
    hashed = unpacked_hash(F.col("_order.h"))
    reduced = best.select(*[(hashed if n == cols.hash else F.col("_row").getField(n)).alias(n) for n in names])
    loose = batch.filter(~_keys_present(keys))
    return reduced.unionByName(loose)


def history_of_deliveries(
    rows: DataFrame, keys: Sequence[str], load_col: str, order_by: Sequence[str], fmt: str = LOAD_DATE_FORMAT,
    cols: Scd2Columns = DEFAULT_SCD2,
) -> DataFrame:
    """Gapless type-2 history of all deliveries at once, whatever order they landed in.

    A key's state on a load date is its row there with the greatest ``order_by`` values, then
    the largest hash.  Successive states with equal hashes form one version, which starts on the
    first one's date and holds until the next version starts.  Rows without a load date have no
    place in the history and are left out; NULL keys form one key.
    """
    dated = rows.withColumn(cols.valid_from, load_date(rows, load_col, fmt)).filter(_c(cols.valid_from).isNotNull())
    latest = F.max_by(F.struct(*[_c(c) for c in rows.columns if c not in keys]), F.struct(*[_c(c) for c in order_by], _c(cols.hash)))
    states = dated.groupBy(*[_c(k) for k in keys], cols.valid_from).agg(latest.alias("_row"))
    states = states.select(*[_c(k) for k in keys], "_row.*", cols.valid_from)
    order = Window.partitionBy(*[_c(k) for k in keys]).orderBy(cols.valid_from)
    starts = states.withColumn("_before", F.lag(cols.hash).over(order)).withColumn("_first", F.row_number().over(order) == 1)
    versions = starts.filter(F.col("_first") | ~F.col("_before").eqNullSafe(_c(cols.hash)))
    until = F.lead(cols.valid_from).over(order)
    return versions.withColumns({cols.valid_to: F.coalesce(until, F.lit(OPEN_END)), cols.current: until.isNull().cast("int")}).select(
        *[_c(c) for c in rows.columns], cols.valid_from, cols.valid_to, cols.current)


def scd2_refresh(
    history: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    load_col: str,
    fmt: str = LOAD_DATE_FORMAT,
    cols: Scd2Columns = DEFAULT_SCD2,
    with_action: bool = False,
) -> DataFrame:
    """Silver type-2 merge of a decorated batch (hash and validity columns) into history.

    Output: closed history; current rows whose key is absent from the batch; for each
    pair of a current row and a batch row with equal keys and unequal hashes, a copy of
    the current row closed at its own load date + 1 day; every batch row.  NULL keys
    never match.  Columns are united by name, new batch columns last.

    The batch is first reduced to ``(key, hash, count)``; each current row meets one row
    per distinct batch hash of its key and is copied ``count`` times when the hashes
    differ.  Work stays proportional to the output, however many rows share a key, and
    closed history never enters the shuffle.
    """
    if not keys:
        raise ValueError("scd2_refresh needs key columns to merge into existing history")
    current = history.filter(is_current(cols))
    closed = history.filter(~is_current(cols))

    bk = [f"_b_{i}" for i in range(len(keys))]
    # Dealt by key alone, the counts lie where the join needs them.
    counts = (
        batch.filter(_keys_present(keys))
        .select(*[_c(k).alias(b) for k, b in zip(keys, bk)], packed_hash(_c(cols.hash)).alias("_b_hash"))
        .repartition(*bk)
        .groupBy(*bk, "_b_hash")
        .agg(F.count(F.lit(1)).alias("_b_n"))
    )
    cond = None
    for k, b in zip(keys, bk):
        eq = _c(k) == F.col(b)
        cond = eq if cond is None else cond & eq
    joined = current.withColumn(cols.hash, packed_hash(_c(cols.hash))).join(counts, cond, "left")
    matched = F.col("_b_n").isNotNull()
    survivors = joined.filter(~matched | (F.col("_b_hash") != _c(cols.hash)))
    own_day = load_date(history, load_col, fmt) if load_col in history.columns else _c(cols.valid_from)
    copies = F.when(matched, F.col("_b_n")).otherwise(F.lit(1))
    out_cols = []
    for n in history.columns:
        if n == cols.valid_to:
            out_cols.append(F.when(matched, F.date_add(own_day, 1)).otherwise(_c(n)).alias(n))
        elif n == cols.current:
            out_cols.append(F.when(matched, F.lit(0)).otherwise(_c(n)).cast(history.schema[n].dataType).alias(n))
        elif n == cols.hash:
            out_cols.append(unpacked_hash(_c(n)).alias(n))
        else:
            out_cols.append(_c(n))
    if with_action:
        out_cols.append(F.when(matched, F.lit("closed_copy")).otherwise(F.lit("kept")).alias(ACTION))
    touched = survivors.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies.cast("int")))).select(*out_cols)

    if with_action:
        closed = closed.withColumn(ACTION, F.lit("history"))
        batch = batch.withColumn(ACTION, F.lit("batch"))
    return union_with_drift(closed, touched, batch)


def scd2_upsert(
    target: DataFrame,
    staging: DataFrame,
    keys: Sequence[str],
    cols: Scd2Columns = DEFAULT_SCD2,
    with_action: bool = False,
    check_duplicates: bool = True,
) -> DataFrame:
    """Gold type-2 upsert of a staging table into a dimension.

    A current row whose key has a staging row with a different hash is closed at that
    row's valid-from; a staging row is inserted, once, when no current row has its key and
    its hash; everything else is unchanged.  NULL keys never match.  Raises if the column
    names or their order differ, or a non-NULL key appears twice in staging.
    """
    if list(target.columns) != list(staging.columns):
        raise MergeRefused(
            f"staging columns {staging.columns} do not match target columns {target.columns} "
            "in name and order"
        )
    if not keys:
        raise ValueError("scd2_upsert needs natural key columns")
    if check_duplicates:
        dupes = staging.filter(_keys_present(keys)).groupBy(*keys).count().filter("count > 1")
        if not dupes.isEmpty():
            raise MergeRefused(f"staging holds a natural key {list(keys)} more than once")

    names = target.columns
    types = {f.name: f.dataType for f in target.schema.fields}
    none = packed_hash(F.lit(""))
    packed = [_c(n) if n != cols.hash else packed_hash(_c(n)).alias(n) for n in names]
    current = target.filter(is_current(cols)).select(*packed, F.lit(False).alias("_new"))
    staged = staging.select(*[_c(n).cast(types[n]).alias(n) for n in names]).select(*packed, F.lit(True).alias("_new"))
    both = current.unionByName(staged)
    # Both sides meet by key in one shuffle of whole rows; rows that match nothing stay out of it.
    of_key = Window.partitionBy(*[_c(k) for k in keys])
    own_hash = F.coalesce(_c(cols.hash), none)
    version = F.max(F.when(F.col("_new"), F.struct(own_hash.alias("hash"), _c(cols.valid_from).alias("start")))).over(of_key)
    held = F.max(~F.col("_new") & (own_hash == F.col("_version.hash"))).over(of_key)
    met = both.filter(_keys_present(keys)).withColumn("_version", version).withColumn("_held", held)
    closing = ~F.col("_new") & F.col("_version").isNotNull() & (own_hash != F.col("_version.hash"))
    changed = {cols.valid_to: F.col("_version.start"), cols.current: F.lit(0)}
    action = F.when(F.col("_new"), "insert").when(closing, "close").otherwise("keep")
    stored = {n: unpacked_hash(_c(n)).alias(n) if n == cols.hash else _c(n) for n in names}
    merged = met.filter(~F.col("_new") | ~F.coalesce("_held", F.lit(False))).select(
        *[F.when(closing, changed[n]).otherwise(_c(n)).cast(types[n]).alias(n) if n in changed else stored[n] for n in names],
        action.alias(ACTION),
    )
    loose = both.filter(~_keys_present(keys)).select(*stored.values(), F.when(F.col("_new"), "insert").otherwise("keep").alias(ACTION))
    rest = target.filter(~is_current(cols)).withColumn(ACTION, F.lit("history"))
    out = merged.unionByName(loose).unionByName(rest)
    return out if with_action else out.drop(ACTION)
