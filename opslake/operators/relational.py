"""General relational operators that are more than one Spark call.

Single calls (select, filter, join, union, orderBy, distinct, pivot) are
used directly; these cover the semantics around them: an IN list where an
empty selection keeps all rows, relative time ranges, pattern kinds,
lookups, keys held in arrays, per-group top n,
whole-row latest per key, functional UPDATE and DELETE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.operators.ordered import positions



def filter_in(df: DataFrame, col: str, values: list) -> DataFrame:
    """Rows whose ``col`` is in ``values``; an empty selection keeps all rows."""
    return df if not values else df.filter(F.col(col).isin(*values))


def within_last(df: DataFrame, ts: str, span: str, now: str) -> DataFrame:
    """Rows with ``ts`` in (now - span, now]; ``now`` is an argument so runs repeat."""
    end = F.lit(now).cast("timestamp")
    return df.filter((F.col(ts) > end - F.expr(f"INTERVAL {span}")) & (F.col(ts) <= end))


def match(col: Column, pattern: str, kind: str = "like", invert: bool = False) -> Column:
    """LIKE, ILIKE, regex (found anywhere) or fixed-text match, optionally inverted."""
    if kind == "like":
        cond = col.like(pattern)
    elif kind == "ilike":
        cond = col.ilike(pattern)
    elif kind == "regex":
        cond = col.rlike(pattern)
    elif kind == "text":
        cond = F.contains(col, F.lit(pattern))
    else:
        raise ValueError(f"unknown match kind {kind}")
    return ~cond if invert else cond


def count_matches(col: Column, pattern: str) -> Column:
    """How many times a regex matches in the text (0 for NULL)."""
    return F.coalesce(F.regexp_count(col, F.lit(pattern)), F.lit(0))


def duplicates(df: DataFrame, cols: list[str]) -> DataFrame:
    """Values of ``cols`` occurring more than once in the whole table, with counts."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences")).filter(
        F.col("occurrences") > 1)


def by_keys(df: DataFrame, key: str, keys: list | DataFrame) -> DataFrame:
    """Records with known keys: an IN list for a few keys, a semi-join for a key table."""
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(keys.columns[0]).alias(key)), key, "left_semi")
    return df.filter(F.col(key).isin(*keys))


def split_column(df: DataFrame, col: str, sep: str, names: list[str]) -> DataFrame:
    """Split a field on a literal separator into named parts (missing parts NULL)."""
    parts = F.split(F.col(col), sep.replace("\\", "\\\\").replace(".", "\\.").replace("|", "\\|"))
    return df.withColumns({n: F.try_element_at(parts, F.lit(i + 1)) for i, n in enumerate(names)})


def replace_values(df: DataFrame, col: str, mapping: dict) -> DataFrame:
    """Substitute whole values of one column; others stay."""
    return df.replace(mapping, subset=[col])


def lookup(df: DataFrame, small: DataFrame, on: str | list[str], how: str = "left") -> DataFrame:
    """Enrich from a lookup table.  Adaptive execution measures its bytes and
    sends it to every task if it is small."""
    return df.join(small, on, how)


def join_on_keys(left: DataFrame, keys_col: str, right: DataFrame, right_key: str,
                 how: str = "inner") -> DataFrame:
    """Join on a key, or an array of keys, held in the left row."""
    dt = dict(left.dtypes)[keys_col]
    k = F.col(keys_col) if dt.startswith("array") else F.array(F.col(keys_col))
    exploded = left.withColumn("_key", F.explode_outer(k))
    return exploded.join(right, exploded["_key"] == right[right_key], how).drop("_key")


def count_where(df: DataFrame, by: list[str], predicate: Column) -> DataFrame:
    """Total and matching rows per group; groups without matches stay (0)."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("total"),
                               F.count_if(F.coalesce(predicate, F.lit(False))).alias("matching"))


def quantiles(df: DataFrame, by: list[str], col: str, ps: list[float], exact: bool = True,
              accuracy: int = 10000) -> DataFrame:
    """Per group quantiles: exact with linear interpolation, or approximate."""
    c = F.col(col).cast("double")
    if exact:
        aggs = [F.percentile(c, p).alias(f"p{int(round(p * 100))}") for p in ps]
    else:
        aggs = [F.percentile_approx(c, p, accuracy).alias(f"p{int(round(p * 100))}") for p in ps]
    return df.groupBy(*by).agg(*aggs)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   oldest: bool = False) -> DataFrame:
    """The whole newest (or oldest) row per key; ``order`` must break ties.

    ``max_by`` over a struct of all columns aggregates partially before the
    shuffle, so a key with most of the rows costs one candidate per task.
    """
    rest = [c for c in df.columns if c not in keys]
    pick = F.min_by if oldest else F.max_by
    out = df.groupBy(*keys).agg(pick(F.struct(*rest), F.struct(*order)).alias("_r"))
    return out.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*df.columns)


def top_n(df: DataFrame, n: int, order: list[Column], by: list[str] | None = None,
          rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, overall or per group, numbered from 1."""
    if not by:
        top = df.orderBy(*order).limit(n)
        return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    # Range-partitioned positions: a large group is numbered across tasks.
    return positions(df, list(by), list(order), rank_col).filter(F.col(rank_col) <= n)


def update(df: DataFrame, where: Column, set_: dict[str, Column],
           touch: tuple[str, Column] | None = None) -> DataFrame:
    """UPDATE as the next state: every new value is computed from the old
    row (one projection), rows where ``where`` is not true are unchanged."""
    cond = F.coalesce(where, F.lit(False))
    changes = {c: F.when(cond, v).otherwise(F.col(c)) for c, v in set_.items()}
    if touch:
        changes[touch[0]] = F.when(cond, touch[1]).otherwise(F.col(touch[0]))
    return df.withColumns(changes)


def delete(df: DataFrame, where: Column) -> DataFrame:
    """DELETE as the next state: rows where ``where`` is true go; NULL keeps the row."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def insert(target: DataFrame, rows: DataFrame) -> DataFrame:
    """INSERT: append rows by column name; unlisted columns are NULL."""
    return target.unionByName(rows, allowMissingColumns=True).select(*target.columns)
