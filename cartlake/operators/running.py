"""Running sums, minima and maxima per key, without ever holding a whole key in one task.

A plain window sends all rows of a key to one task, and one account can own a third of the events. Here each
key is cut into ordered pieces, such as hours or bands of a value. The pieces are summarised with map-side
aggregation, a window over those few summaries finds what each piece inherits from the others, and that is
put in front of the piece as one extra row. The window over the real rows then spans a single piece.
"""

from collections.abc import Callable, Mapping, Sequence
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, lit, when

from cartlake.operators.skew import HotKeys


class Span(Enum):
    """The rows of its key that a running value covers.

    UP_TO and FROM include the row and its ties. BEFORE and AFTER leave the row out, and need an order without
    ties. BELOW leaves the ties out too, and needs an order by a single integer.
    """

    UP_TO = auto()
    BEFORE = auto()
    BELOW = auto()
    FROM = auto()
    AFTER = auto()
    ALL = auto()


class Running(NamedTuple):
    """`aggregate` (`F.sum`, `F.min` or `F.max`) of `value` over `span`; null where there is no value."""

    aggregate: Callable[[Column | str], Column]
    value: Column
    span: Span = Span.UP_TO


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    piece: Column,
    hot: HotKeys | None = None,
    distinct: bool = False,
    **values: Running,
) -> DataFrame:
    """Add a column for each of `values`, running over the rows of each key in ascending `order`.

    `piece` must never decrease along that order, and take far fewer values than a large key has rows. Where most
    keys have only a few rows, name the `hot` ones: the others then go through a plain window. With `distinct`,
    repeated rows count once, which costs those other keys no further shuffle.
    """
    is_cut = hot.matches() if hot else lit(True)
    inputs = {name: spec.value for name, spec in values.items()}
    marked = rows.withColumns(
        {"_piece": when(is_cut, piece), "_own": lit(True), **inputs}
    )
    windows = {
        name: _aggregate_within_bucket(name, spec, keys, order)
        for name, spec in values.items()
    }

    def once(part: DataFrame) -> DataFrame:
        return part.distinct() if distinct else part

    cut = once(marked.filter(is_cut))
    result = cut.unionByName(
        _get_bucket_carryover(cut, keys, values), allowMissingColumns=True
    ).withColumns(windows)
    if hot:
        result = result.unionByName(
            once(marked.filter(~is_cut).repartition(*keys)).withColumns(windows)
        )
    return result.filter("_own").drop("_piece", "_own")


def _get_bucket_carryover(
    cut: DataFrame, keys: Sequence[str], values: Mapping[str, Running]
) -> DataFrame:
    """For each piece, a row with what the other pieces of its key pass on to it."""
    summaries = cut.groupBy(*keys, "_piece").agg(
        *(spec.aggregate(name).alias(name) for name, spec in values.items())
    )
    passed_on = {
        name: spec.aggregate(name).over(_cross_bucket_window(keys, spec.span))
        for name, spec in values.items()
    }
    return summaries.withColumns({**passed_on, "_own": lit(False)}).dropna(
        how="all", subset=list(values)
    )


def _cross_bucket_window(keys: Sequence[str], span: Span) -> WindowSpec:
    key = Window.partitionBy(*keys)
    if span is Span.ALL:
        return key
    return key.orderBy(*_sort_order_for_frame(["_piece"], span)).rowsBetween(
        Window.unboundedPreceding, -1
    )


def _aggregate_within_bucket(
    name: str, spec: Running, keys: Sequence[str], order: Sequence[str]
) -> Column:
    window = Window.partitionBy(*keys, "_piece").orderBy(
        "_own", *_sort_order_for_frame(order, spec.span)
    )
    if spec.span is Span.ALL:
        whole = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        inherited = F.max(when(~col("_own"), col(name)))
        return coalesce(inherited.over(whole), spec.aggregate(name).over(whole))
    if spec.span in (Span.BEFORE, Span.AFTER):
        window = window.rowsBetween(Window.unboundedPreceding, -1)
    elif spec.span is Span.BELOW:
        position = when(col("_own"), col(order[0]))
        window = window.orderBy(position).rangeBetween(Window.unboundedPreceding, -1)
    return spec.aggregate(name).over(window)


def _sort_order_for_frame(order: Sequence[str], span: Span) -> list[Column]:
    """Look ahead by sorting backwards: a frame with an open end is evaluated anew for every row."""
    return [
        desc(name) if span in (Span.FROM, Span.AFTER) else asc(name) for name in order
    ]
