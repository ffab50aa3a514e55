"""Channel taxonomy shared by session and spend data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    call_function,
    coalesce,
    concat_ws,
    explode,
    lit,
    lower,
    when,
)

from millrace.functions import ColumnOrName, as_column

# Channel names from the export that are reported unchanged; any other value maps to OTHER.
NAMED_GROUPS = (
    "Organic Search",
    "Direct",
    "Referral",
    "Paid Search",
    "Social",
    "Display",
    "Affiliates",
)
OTHER = "Other"
GROUPS = (*NAMED_GROUPS, OTHER)

DIRECT = "Direct"
PAID_SEARCH = "Paid Search"
DISPLAY = "Display"
PAID_GROUPS = (PAID_SEARCH, DISPLAY)

# Substrings that map a spend channel to a paid group. The first matching group takes precedence.
SPEND_CHANNEL_KEYWORDS = {PAID_SEARCH: ("cpc",), DISPLAY: ("cpm", "display")}

# Label for the total row across all groups, in reports that include one.
ALL = "All"

UNKNOWN_DEVICE = "(unknown)"
UNTAGGED_CAMPAIGN = "(not set)"

# Characters with the Unicode White_Space property; Spark's built-in trim removes only spaces.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def normalise_text(text: ColumnOrName) -> Column:
    """Lowercase text and trim leading and trailing whitespace."""
    return lower(btrim(text, lit(WHITESPACE)))


def session_channel_group(channel_grouping: ColumnOrName) -> Column:
    """Return a session's channel group by exact match. Spelling variants and nulls map to `Other`."""
    name = as_column(channel_grouping)
    return when(name.isin(*NAMED_GROUPS), name).otherwise(OTHER)


def spend_channel_group(channel: ColumnOrName) -> Column:
    """Map an already normalised spend channel to its channel group."""
    text = as_column(channel)
    matches = [
        when(text.contains(kw), group)
        for group, keywords in SPEND_CHANNEL_KEYWORDS.items()
        for kw in keywords
    ]
    return coalesce(*matches, lit(OTHER))


def source_medium(source: ColumnOrName, medium: ColumnOrName) -> Column:
    """Build a `source / medium` label in the same format as spend channels."""
    return lower(
        concat_ws(" / ", coalesce(source, lit("direct")), coalesce(medium, lit("none")))
    )


def group_bit(group: ColumnOrName = "channel_group") -> Column:
    """Return the channel group's bit flag, so sets of groups can be stored as bitmasks and unioned with `bit_or`."""
    position = array_position(lit(list(GROUPS)), as_column(group)).cast("int")
    return call_function("shiftleft", lit(1), position - 1)


def explode_group_with_all(group: ColumnOrName = "channel_group") -> Column:
    """Explode each row into two: one for its own group and one for `All`."""
    return explode(array(group, lit(ALL)))


def device_or_unknown(device: ColumnOrName = "device_category") -> Column:
    return coalesce(device, lit(UNKNOWN_DEVICE))


def is_tagged_campaign(campaign: ColumnOrName) -> Column:
    """Return a predicate that filters out null and untagged campaign names."""
    return as_column(campaign) != UNTAGGED_CAMPAIGN
