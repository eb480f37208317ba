"""Keyed merges that return the next state of a table, and keyed differences.

Parquet tables cannot be updated in place, so every merge is a join whose result is
the whole next table state; the write layer then replaces the table with it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F

# Aliases under which merge expressions see the target and the source row.
TARGET, SOURCE = "t", "s"


class MergeRefused(ValueError):
    """The rows do not allow a clear merge: an ambiguous key, or columns that do not fit."""


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def tgt(name: str) -> Column:
    """A target column inside an ``upsert`` expression."""
    return F.col(f"{TARGET}.`{name}`")


def src(name: str) -> Column:
    """A source column inside an ``upsert`` expression."""
    return F.col(f"{SOURCE}.`{name}`")


def _key_pairs(on: Sequence[str] | Mapping[str, str]) -> list[tuple[str, str]]:
    if isinstance(on, Mapping):
        return list(on.items())
    return [(k, k) for k in on]


def _apart(df: DataFrame, keys: Sequence[str]) -> Column:
    """0 for rows with a whole key.  Rows that cannot match for a NULL key get a hash of
    theirs, which spreads them over the tasks of the join."""
    missing = F.lit(False)
    for k in keys:
        missing = missing | _c(k).isNull()
    plain = [_c(f.name) for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.when(missing, F.xxhash64(*plain)).otherwise(F.lit(0).cast("long"))


def upsert(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    *,
    update: Mapping[str, Column] | None = None,
    insert: Mapping[str, Column] | None = None,
    preserve: Sequence[str] = (),
    update_only: Sequence[str] | None = None,
    trim_keys: bool = False,
    unique_source: str = "all",
) -> DataFrame:
    """Type-1 keyed merge; returns the merged table with the target's columns and types.

    ``on`` lists key columns, or maps target key names to source key names.  A target
    row with a matching source row takes every same-named source value (a NULL source
    value overwrites), except ``preserve`` columns, which keep the target value; with
    ``update_only`` only those columns change.  ``update`` gives explicit expressions
    for matched rows.  A source row without a match is inserted, each column from the
    same-named source column unless ``insert`` gives an expression.  Expressions refer
    to ``tgt(name)`` and ``src(name)``.  Target rows without a match stay.  NULL keys
    never match.  ``trim_keys`` matches on keys without surrounding spaces.

    Raises if two source rows share a non-NULL key (``unique_source="all"``) or two
    source rows match one target row (``"matched"``).
    """
    pairs = _key_pairs(on)
    update = dict(update or {})
    insert = dict(insert or {})
    key_of = (lambda c: F.trim(c)) if trim_keys else (lambda c: c)

    s_keys = [key_of(_c(s)).alias(f"_k{i}") for i, (_, s) in enumerate(pairs)]
    present = F.lit(True)
    for i in range(len(pairs)):
        present = present & F.col(f"_k{i}").isNotNull()
    if unique_source not in ("all", "matched"):
        raise ValueError("unique_source must be 'all' or 'matched'")
    skeys = source.select(*s_keys).filter(present)
    if unique_source == "matched":
        t_keys = target.select(*[key_of(_c(t)).alias(f"_k{i}") for i, (t, _) in enumerate(pairs)]).distinct()
        skeys = skeys.join(t_keys, [f"_k{i}" for i in range(len(pairs))], "left_semi")
    if not skeys.groupBy(*[f"_k{i}" for i in range(len(pairs))]).count().filter("count > 1").isEmpty():
        raise MergeRefused(f"two source rows share a merge key {[s for _, s in pairs]}")

    t = target.withColumns({"_in_t": F.lit(True), "_apart": _apart(target, [t for t, _ in pairs])}).alias(TARGET)
    s = source.withColumns({"_in_s": F.lit(True), "_apart": _apart(source, [s for _, s in pairs])}).alias(SOURCE)
    cond = tgt("_apart") == src("_apart")
    for tk, sk in pairs:
        cond = cond & (key_of(tgt(tk)) == key_of(src(sk)))
    j = t.join(s, cond, "full_outer")
    in_t = F.col(f"{TARGET}._in_t").isNotNull()
    in_s = F.col(f"{SOURCE}._in_s").isNotNull()
    s_names = {n.lower(): n for n in source.columns}
    key_src = {tk: sk for tk, sk in pairs}
    changing = set(update_only) if update_only is not None else None

    cols = []
    for f in target.schema.fields:
        n = f.name
        same = s_names.get(n.lower())
        from_src = src(key_src.get(n, same)) if (n in key_src or same) else F.lit(None)
        if n in update:
            matched_val = update[n]
        elif n in preserve or (changing is not None and n not in changing):
            matched_val = tgt(n)
        elif n in key_src or same:
            matched_val = from_src
        else:
            matched_val = tgt(n)
        new_val = insert.get(n, from_src)
        val = (
            F.when(in_t & in_s, matched_val.cast(f.dataType))
            .when(in_t, tgt(n))
            .otherwise(new_val.cast(f.dataType))
        )
        cols.append(val.alias(n))
    return j.select(*cols)


def update_by_key(
    target: DataFrame,
    updates: DataFrame,
    on: Sequence[str],
    set_columns: Mapping[str, str] | Sequence[str],
) -> DataFrame:
    """Set columns on target rows that match an update row; never insert.

    ``set_columns`` maps target columns to update columns (or lists names common to
    both).  Every matching target row is set; unmatched rows and updates change
    nothing.  Two updates with one key make the call fail.
    """
    mapping = dict(set_columns) if isinstance(set_columns, Mapping) else {c: c for c in set_columns}
    if not updates.groupBy(*on).count().filter("count > 1").isEmpty():
        raise MergeRefused(f"two updates share the key {list(on)}")
    u = updates.select(*[_c(k).alias(f"_u_{k}") for k in on], *[_c(v).alias(f"_v_{t}") for t, v in mapping.items()])
    u = u.withColumn("_hit", F.lit(True))
    cond = None
    for k in on:
        eq = _c(k) == F.col(f"_u_{k}")
        cond = eq if cond is None else cond & eq
    j = target.join(u, cond, "left")
    hit = F.col("_hit").isNotNull()
    return j.select(
        *[
            (F.when(hit, F.col(f"_v_{f.name}")).otherwise(_c(f.name)).cast(f.dataType).alias(f.name)
             if f.name in mapping else _c(f.name))
            for f in target.schema.fields
        ]
    )


def new_rows_by_hash(target: DataFrame, source: DataFrame, on: Sequence[str] = ("ELT_SCD_HASH",)) -> DataFrame:
    """Source rows whose ``on`` values occur in no target row, repeats kept; rows with a
    NULL in ``on`` never match and are kept.  Only the ``on`` columns of the target are
    read."""
    seen = target.select(*[_c(c).alias(f"_seen_{i}") for i, c in enumerate(on)])
    cond = F.lit(True)
    for i, c in enumerate(on):
        cond = cond & (_c(c) == F.col(f"_seen_{i}"))
    return source.join(seen, cond, "left_anti")


def replace_range(target: DataFrame, rows: DataFrame, col: str, lo, hi) -> DataFrame:
    """Delete the inclusive range ``lo..hi`` of ``col`` and insert ``rows`` for it; rows
    with a NULL ``col`` stay.  An empty replacement still deletes."""
    keep = target.filter(_c(col).isNull() | ~_c(col).between(F.lit(lo), F.lit(hi)))
    return keep.unionByName(rows.select(*target.columns))
