"""Flattening nested columns and casting leaves with a fallback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def cast_with_default(c, spark_type: str, default) -> Column:
    """``c`` cast to ``spark_type``; a value that does not convert (or NULL) gives ``default``.

    ``try_cast`` never raises, whatever the session's ANSI setting.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.try_cast(spark_type), F.lit(default).cast(spark_type))


def _leaves(dtype: T.DataType, path: list[str]):
    if isinstance(dtype, T.StructType):
        for f in dtype.fields:
            yield from _leaves(f.dataType, [*path, f.name])
    else:
        yield path


def flatten_struct(df: DataFrame, column: str, sep: str = "_", prefix: str | None = None) -> DataFrame:
    """Replace struct ``column`` by one column per leaf, named by its joined key path.

    Leaves at any depth become ``<prefix><sep><k1><sep><k2>...`` (prefix
    defaults to the column name); arrays and maps are leaves; a struct with no
    fields yields no column.  Two paths that join to the same name would lose
    a value, so that raises while the plan is built.
    """
    dtype = df.schema[column].dataType
    if not isinstance(dtype, T.StructType):
        raise TypeError(f"{column} is not a struct column")
    head = column if prefix is None else prefix
    cols, names = [], {}
    for path in _leaves(dtype, []):
        if not path:
            continue
        name = sep.join([head, *path]) if head else sep.join(path)
        if name in names or name in df.columns and name != column:
            other = names.get(name, name)
            raise ValueError(f"flattened name {name!r} is produced by both {other!r} and {'.'.join(path)!r}")
        names[name] = ".".join(path)
        ref = F.col(column)
        for key in path:
            ref = ref.getField(key)
        cols.append(ref.alias(name))
    others = [F.col(c) for c in df.columns if c != column]
    return df.select(*others, *cols)
