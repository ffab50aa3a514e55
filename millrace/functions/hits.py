"""Column expressions over a raw row's nested `hits` array.

Each expression references only the leaf fields it needs, so nested column pruning skips the rest in Parquet.
None of them explodes the array, so hits are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_remove,
    array_size,
    col,
    get,
    lit,
    substring_index,
    when,
)

from millrace.functions.measures import zero_if_null

# The export's e-commerce action codes for each step of the funnel.
VIEW = ("2",)
CART = ("3",)
CHECKOUT = ("5", "8")
PURCHASE = ("6",)
FUNNEL = (VIEW, CART, CHECKOUT, PURCHASE)

ACTIONS = "hits.ecommerce_action.action_type"


def hit_count() -> Column:
    """Return the number of hits, or 0 if the array is null."""
    return zero_if_null(array_size(ACTIONS)).cast("bigint")


def count_actions(codes: Sequence[str]) -> Column:
    """Count the hits that match any of the action codes.

    Uses the size difference after `array_remove` because, unlike `filter`, it supports codegen.
    """
    other_actions = col(ACTIONS)
    for code in codes:
        other_actions = array_remove(other_actions, code)
    return zero_if_null(array_size(ACTIONS) - array_size(other_actions)).cast("bigint")


def funnel_depth() -> Column:
    """Count the funnel steps completed in order, from 0 (no view) to 4 (purchase)."""

    def advance_depth(depth: Column, action: Column) -> Column:
        is_next_step = lit(False)
        for step_index, codes in enumerate(FUNNEL):
            is_next_step = is_next_step | ((depth == step_index) & action.isin(*codes))
        return when(is_next_step, depth + 1).otherwise(depth)

    return zero_if_null(aggregate(ACTIONS, lit(0), advance_depth))


def landing_page() -> Column:
    """Return the path of the first page hit without its query string, or null if there is no page hit."""
    first_page_position = array_position("hits.hit_type", "PAGE").cast("int")
    return substring_index(get("hits.page.page_path", first_page_position - 1), "?", 1)
