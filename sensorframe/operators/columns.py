"""Select, rename and reshape columns."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks found in raw keys."""
    return F.col("`" + name.replace("`", "``") + "`")


def select_existing(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, ignoring any that do not exist."""
    return df.select(*(quoted(name) for name in names if name in df.columns))


def select_matching(
    df: DataFrame, substring: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the columns in ``keep`` and those whose name contains ``substring``."""
    matching = [name for name in df.columns if substring in name and name not in keep]
    return select_existing(df, [*keep, *matching])


def rename_columns(
    df: DataFrame, names: Mapping[str, str] | Sequence[str]
) -> DataFrame:
    """Rename columns by mapping (ignoring unknown names), or rename leading columns by position."""
    if isinstance(names, Mapping):
        return df.toDF(*(names.get(name, name) for name in df.columns))
    return df.toDF(*names, *df.columns[len(names) :])


def move_columns_first(df: DataFrame, *names: str) -> DataFrame:
    """Move the named columns to the front."""
    return df.select(*dict.fromkeys([*names, *df.columns]))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching them by name."""
    return reduce(DataFrame.unionByName, dfs)


def make_struct(**fields: Column | str) -> Column:
    """Build a struct column from the given fields."""
    return F.named_struct(
        *chain(*((F.lit(name), value) for name, value in fields.items()))
    )


def unpivot_measures(
    df: DataFrame,
    keep: Sequence[str],
    measures: Sequence[str],
    fields: Callable[[str], Column] = lambda measure: make_struct(value=measure),
) -> DataFrame:
    """Unpivot to one row per input row and measure, with the measure name in ``metric``.

    ``fields`` returns the struct of output columns for a measure, by default just ``value``. Sorts
    and joins are cheaper in wide format, so unpivot as late as possible.
    """
    entries = [
        make_struct(metric=F.lit(measure), fields=fields(measure))
        for measure in measures
    ]
    return df.select(*keep, F.inline(F.array(*entries))).select(
        *keep, "metric", "fields.*"
    )


def summarize_measures(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    fields: Callable[[str], Column],
) -> DataFrame:
    """Return one row per series and measure, with the aggregates in the ``fields`` struct."""
    summaries = df.groupBy(*keys).agg(*map(fields, measures)).toDF(*keys, *measures)
    return unpivot_measures(summaries, keys, measures, F.col)


def with_pushdown_barrier(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a regular column's expression into every pushed filter, but Spark
    never pushes a filter through the generator that produces the column.
    """
    return df.withColumn(name, F.explode(F.array(expression)))


def add_codegen_barrier(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Split whole-stage codegen into separate methods at this point, leaving the data unchanged.

    Spark fuses consecutive projections into one method, and the JVM does not JIT-compile methods
    larger than 8000 bytes. A generator that reads all columns starts a new method. The ``keys``
    bypass the generator so that Spark retains any known partitioning on them.
    """
    non_key_struct = F.struct(
        *(quoted(name) for name in df.columns if name not in keys)
    )
    return select_existing(
        df.select(*keys, F.inline(F.array(non_key_struct))), df.columns
    )
