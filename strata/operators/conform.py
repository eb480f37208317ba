"""Conforming sources: type normalization, staging projections and drift-tolerant unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

# Source type names whose columns cannot be stored and are dropped on extraction.
UNSUPPORTED_SOURCE_TYPES = ("timestamp", "sql_variant", "xml", "hierarchyid", "geometry", "geography")
# Source type names holding bytes that are stored as upper-case hex text.
BINARY_SOURCE_TYPES = ("binary", "varbinary")
# Source type names of legacy long text that become plain strings.
TEXT_SOURCE_TYPES = ("text", "ntext")
# Suffix of the renamed column that holds a binary column as hex text.
HEX_SUFFIX = "_Hex"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_INTEGRAL_RANK = {T.ByteType: 0, T.ShortType: 1, T.IntegerType: 2, T.LongType: 3}
_INTEGRAL_DIGITS = {T.ByteType: 3, T.ShortType: 5, T.IntegerType: 10, T.LongType: 20}


def _c(name: str) -> Column:
    return F.col(f"`{name}`")


def normalize_types(
    df: DataFrame,
    source_types: Mapping[str, str] | None = None,
    user_types: Sequence[str] = (),
) -> DataFrame:
    """Make extracted columns storable, keeping column order.

    Binary columns become upper-case hex without a prefix, renamed ``<col>_Hex``;
    ``text``/``ntext`` become strings; ``image`` stays binary; columns of unsupported or
    user-defined source types are dropped.  ``source_types`` maps column names to the
    declared source type names that Spark cannot see; other columns are judged by
    their Spark type.
    """
    declared = {k.lower(): v.lower() for k, v in (source_types or {}).items()}
    user = {u.lower() for u in user_types}
    out: list[Column] = []
    for f in df.schema.fields:
        st = declared.get(f.name.lower())
        if st in UNSUPPORTED_SOURCE_TYPES or (st is not None and st in user):
            continue
        if st == "image":
            out.append(_c(f.name).cast("binary").alias(f.name))
        elif st in BINARY_SOURCE_TYPES or (st is None and isinstance(f.dataType, T.BinaryType)):
            out.append(F.hex(_c(f.name)).alias(f.name + HEX_SUFFIX))
        elif st in TEXT_SOURCE_TYPES:
            out.append(_c(f.name).cast("string").alias(f.name))
        else:
            out.append(_c(f.name))
    return df.select(*out)


def staging_projection(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Declared columns (all when none are declared) in order, renamed to lower case."""
    names = list(columns) if columns else df.columns
    return df.select(*[_c(c).alias(c.lower()) for c in names])


def _as_decimal(t: T.DataType) -> T.DecimalType | None:
    if isinstance(t, T.DecimalType):
        return t
    for cls, digits in _INTEGRAL_DIGITS.items():
        if isinstance(t, cls):
            return T.DecimalType(digits, 0)
    return None


def common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    """The type two drifted columns are united as: equal types stay, numbers widen,
    a date meets a timestamp as a timestamp, any other conflict becomes string."""
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, T.StringType) and isinstance(b, T.StringType):
        return T.StringType()
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        if isinstance(a, (T.DoubleType, T.FloatType)) or isinstance(b, (T.DoubleType, T.FloatType)):
            return T.DoubleType()
        if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
            return a if _INTEGRAL_RANK[type(a)] >= _INTEGRAL_RANK[type(b)] else b
        da, db = _as_decimal(a), _as_decimal(b)
        scale = max(da.scale, db.scale)
        whole = max(da.precision - da.scale, db.precision - db.scale)
        return T.DecimalType(min(38, whole + scale), scale)
    dates = (T.DateType, T.TimestampType, T.TimestampNTZType)
    if isinstance(a, dates) and isinstance(b, dates):
        if isinstance(a, T.TimestampType) or isinstance(b, T.TimestampType):
            return T.TimestampType()
        return T.TimestampNTZType()
    return T.StringType()


def _aligned(dfs: Sequence[DataFrame]) -> tuple[list[str], dict[str, T.DataType]]:
    """Output column names (first-seen spelling, matched ignoring case) and types."""
    names: list[str] = []
    types: dict[str, T.DataType] = {}
    spelling: dict[str, str] = {}
    for df in dfs:
        for f in df.schema.fields:
            key = f.name.lower()
            if key not in spelling:
                spelling[key] = f.name
                names.append(f.name)
                types[f.name] = f.dataType
            else:
                n = spelling[key]
                types[n] = common_type(types[n], f.dataType)
    return names, types


def _project(df: DataFrame, names: Sequence[str], types: Mapping[str, T.DataType]) -> DataFrame:
    have = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for n in names:
        f = have.get(n.lower())
        if f is None:
            cols.append(F.lit(None).cast(types[n]).alias(n))
        elif f.dataType == types[n]:
            cols.append(_c(f.name).alias(n))
        else:
            cols.append(_c(f.name).cast(types[n]).alias(n))
    return df.select(*cols)


def union_with_drift(*dfs: DataFrame) -> DataFrame:
    """Union-all by column name (ignoring case, as Spark resolves names): columns missing
    from an input are NULL, new columns go last, drifted types meet at a common type."""
    if not dfs:
        raise ValueError("union_with_drift needs at least one DataFrame")
    names, types = _aligned(dfs)
    out = _project(dfs[0], names, types)
    for df in dfs[1:]:
        out = out.union(_project(df, names, types))
    return out


def union_sources(
    sources: Mapping[str, DataFrame] | Sequence[tuple[str, DataFrame]],
    source_col: str = "source_system",
    collation: str | None = "UTF8_LCASE",
) -> DataFrame:
    """Union the regional variants of one entity, tagged with their source name.

    Columns align by name ignoring case (first-seen spelling), missing columns are
    NULL, numbers widen and other type conflicts become text.  With ``collation``,
    every text column compares under it (``UTF8_LCASE``: case-insensitive equality and
    grouping, stored values unchanged); the source tag stays plain text.
    """
    items = list(sources.items()) if isinstance(sources, Mapping) else list(sources)
    if not items:
        raise ValueError("union_sources needs at least one source")
    frames = [df for _, df in items]
    names, types = _aligned(frames)
    parts = []
    for name, df in items:
        p = _project(df, names, types)
        parts.append(p.select(F.lit(name).alias(source_col), *p.columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    if collation:
        out = out.select(
            *[
                (F.collate(_c(f.name), collation).alias(f.name)
                 if isinstance(f.dataType, T.StringType) and f.name != source_col else _c(f.name))
                for f in out.schema.fields
            ]
        )
    return out


def entity_name(table: str, split: str | None = None, remove: Sequence[str] | str = (), suffix: str = "") -> str:
    """Entity a source table stands for: trimmed and lower-cased, then the second part of
    a ``split`` (which wins over ``remove``) or the name with each removed text deleted,
    then the suffix."""
    name = table.strip().lower()
    if split and split.lower() in name:
        name = name.split(split.lower())[1]
    elif remove:
        for r in [remove] if isinstance(remove, str) else remove:
            name = name.replace(r.lower(), "")
    return name + suffix


def union_by_entity(
    sources: Mapping[str, DataFrame],
    base: str,
    split: str | None = None,
    remove: Sequence[str] | str = (),
    suffix: str = "",
    source_col: str = "source_system",
    collation: str | None = "UTF8_LCASE",
) -> dict[str, tuple[str, list[str], DataFrame]]:
    """One tagged union per entity with two or more source tables, keyed by its name
    ``int_<base>__<entity>_all``; values are (entity, sorted source names, union)."""
    groups: dict[str, list[str]] = {}
    for table in sources:
        groups.setdefault(entity_name(table, split, remove, suffix), []).append(table)
    out = {}
    for entity, tables in sorted(groups.items()):
        if len(tables) < 2:
            continue
        tables = sorted(tables)
        union = union_sources([(t, sources[t]) for t in tables], source_col=source_col, collation=collation)
        out[f"int_{base}__{entity}_all"] = (entity, tables, union)
    return out
