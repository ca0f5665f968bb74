"""Small helpers for projections, summaries and joins."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, inline, lit, map_from_arrays

from axlewatch.runtime import materialize

BROADCAST_ROWS = 1_000_000


def make_struct(*columns: Column, **fields) -> Column:
    """Build a struct of the given columns, followed by named columns or literals."""
    return F.struct(
        *columns, *[lit(value).alias(name) for name, value in fields.items()]
    )


def lookup(mapping: Mapping, key_col: str) -> Column:
    """Look up `key_col` in a small mapping, returning null for missing keys."""
    if not mapping:
        return lit(None)
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        col(key_col)
    ]


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns, evaluating it once per row.

    With a plain projection, Spark inlines the expression into every downstream filter on its
    fields, which repeats expensive parsing or scoring. A generator's output is never inlined.
    """
    return inline(array(struct))


def with_computed_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them."""
    return df.select("*", expand_struct(make_struct(**columns)))


def summary_rows(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Compute one row per struct of aggregates in a single pass, even if `df` is empty."""
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def union_sequentially(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames, materializing each before building the next to limit peak resource use."""
    materialized = list(map(materialize, dfs))
    if not materialized:
        raise LookupError("there is nothing to compute")
    return reduce(DataFrame.unionByName, materialized)


def null_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `left` whose join key is not in `right`, treating nulls as equal."""
    right_keys = right.select(*[col(key).alias(f"_other_{key}") for key in keys])
    conditions = [col(key).eqNullSafe(col(f"_other_{key}")) for key in keys]
    return left.join(right_keys, reduce(operator.and_, conditions), "left_anti")


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame of up to `BROADCAST_ROWS` rows; else hint a sort-merge join."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df.hint("merge")
