"""String helpers for the text-typed flight columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that stand for "unknown" in the flights table: the service's own
# placeholder and the text a JSON null is written as.
UNKNOWN_TEXTS = ("", "N/A", "None")

# Emergency transponder codes and what they signal.
EMERGENCY_SQUAWKS = {
    "7500": "unlawful_interference",
    "7600": "radio_failure",
    "7700": "emergency",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def continent(zone) -> Column:
    """The area of an ``Area/City`` zone name: text before the first '/'.

    A zone without '/' is returned whole, so 'N/A' gives 'N' and 'None' stays.
    """
    return F.substring_index(_col(zone), "/", 1)


def manufacturer(model) -> Column:
    """The first word of an aircraft model: text before the first space."""
    return F.substring_index(_col(model), " ", 1)


def is_known(c) -> Column:
    """True when a text value is present and is not an unknown marker."""
    c = _col(c)
    return c.isNotNull() & ~c.isin(*UNKNOWN_TEXTS)


def as_text(c, null_text: str = "None") -> Column:
    """A scalar as text, with NULL written as ``null_text``."""
    return F.coalesce(_col(c).cast("string"), F.lit(null_text))


def number_or_null(c) -> Column:
    """Numeric text as a double; anything else is NULL under any ANSI setting."""
    return _col(c).try_cast("double")
