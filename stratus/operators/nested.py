"""Flattening nested columns by schema: objects into columns, lists into rows.

Everything is planned from ``df.schema`` on the driver and runs as plain
``select`` / ``explode_outer`` steps, so no row ever passes through Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _check_unique(names: Sequence[str]) -> None:
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"flattening produces the column name {n!r} twice")
        seen.add(n)


def flatten_struct(
    df: DataFrame, columns: Sequence[str] | None = None, sep: str = "_", map_keys: Mapping[str, Sequence[str]] | None = None
) -> DataFrame:
    """Replace each object column, in its place, by one ``parent_member`` column per member.

    ``columns`` limits the work to the named columns; by default every
    struct column is flattened one level. A missing object gives nulls.
    A map column gives one column for each of its keys in ``map_keys``, since
    its schema does not name them; one without an entry there is an error.
    A resulting name equal to an existing column raises ``ValueError``.
    """
    targets = set(columns) if columns is not None else None
    out: list[Column] = []
    names: list[str] = []
    for field in df.schema.fields:
        name, dtype = field.name, field.dataType
        wanted = targets is None or name in targets
        if wanted and isinstance(dtype, StructType):
            for sub in dtype.fields:
                new = f"{name}{sep}{sub.name}"
                out.append(_quoted(name).getField(sub.name).alias(new))
                names.append(new)
        elif wanted and isinstance(dtype, MapType):
            if name not in (map_keys or {}):
                raise ValueError(f"name the keys of map column {name!r} in map_keys")
            for k in map_keys[name]:
                new = f"{name}{sep}{k}"
                out.append(F.try_element_at(_quoted(name), F.lit(k)).alias(new))
                names.append(new)
        else:
            out.append(_quoted(name))
            names.append(name)
    _check_unique(names)
    return df.select(*out)


def explode_array(df: DataFrame, column: str) -> DataFrame:
    """One row per element of list ``column``, under the same name.

    A null or empty list keeps its row with a null element, so no parent
    row is lost.
    """
    cols = [F.explode_outer(_quoted(c)).alias(c) if c == column else _quoted(c) for c in df.columns]
    return df.select(*cols)


def is_nested(df: DataFrame) -> bool:
    return any(isinstance(f.dataType, (StructType, ArrayType, MapType)) for f in df.schema.fields)


def flatten_nested(df: DataFrame, sep: str = "_", map_keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Flatten completely: objects become prefixed columns in place and lists
    become rows, repeated until no column is nested.

    Several lists in one row give the full product of their elements, which
    is what flattening them one after the other means.
    """
    while is_nested(df):
        arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
        for name in arrays:
            df = explode_array(df, name)
        if any(isinstance(f.dataType, (StructType, MapType)) for f in df.schema.fields):
            df = flatten_struct(df, sep=sep, map_keys=map_keys)
    return df
