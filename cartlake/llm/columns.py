"""Column helpers that use only Spark's built-in functions."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
    zip_with,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only `id` and `text`, so other input columns cannot collide with intermediate column names."""
    return docs.select(
        quoted_col(id_column).cast("long").alias("id"),
        quoted_col(text_column).cast("string").alias("text"),
    )


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` to `df` as top-level columns, replacing any with the same names.

    The struct is evaluated once per row because Spark does not inline a generator into each field or later filters.
    """
    temp_column = temp_column_name()
    struct_df = df.withColumn(temp_column, explode(array(struct)))
    return (
        struct_df.drop(*struct_df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it repeatedly or in nested loops."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_all(text: Column, pattern: str | Column) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as an array of strings."""
    return regexp_extract_all(text, lit(pattern), 0)


def characters(text: Column) -> Column:
    """Split `text` into an array of strings, one per code point."""
    return find_all(text, "(?s).")


def prefix_sums(values: Column) -> Column:
    """Compute the prefix sums of a non-empty array, using recursive doubling to stay efficient on long arrays."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    return let(
        values,
        lambda bound: aggregate(
            sequence(lit(0), ceil(log2(size(bound)))), bound, scan_step
        ),
    )


def locate_all(text: Column, pattern: str) -> Column:
    """Return the `find_all` matches as (`start`, `end`, `value`) structs with zero-based code point offsets."""

    def build_span(end: Column, value: Column) -> Column:
        return F.struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_sums(
            zip_with(gaps, matches, lambda gap, value: length(gap) + length(value))
        )
        return when(size(matches) > 0, zip_with(ends, matches, build_span)).otherwise(
            array()
        )

    return let(find_all(text, pattern), locate_matches)
