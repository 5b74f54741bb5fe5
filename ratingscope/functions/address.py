"""Parsing of run-together business addresses.

Addresses arrive with their parts concatenated and no separators, for example
``12 Oak StSte 4Old TownPalo Alto, CA 94301``.  The end is regular: a city, a
comma and space, a two-letter state, one space and a postal code (five digits,
or a Canadian ``A1A 1A1`` code).  These expressions read that tail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ", <two letters> <postal code>" at the very end of the address.  A postal code
# is five digits or letter-digit-letter, space, digit-letter-digit.
POSTAL_TAIL = r", (\p{L}{2}) (\d{5}|\p{L}\d\p{L} \d\p{L}\d)\z"

# City: the last run that starts with an upper-case letter right after a
# lower-case letter, digit or period, up to the ", ST code" tail.  Street,
# suite and neighbourhood run into the city without a separator, so the case
# change is the only boundary the text carries.
CITY_TAIL = r"^.*[\p{Ll}\d.](\p{Lu}[^,]*)" + POSTAL_TAIL


def _trimmed(address: Column | str) -> Column:
    col = F.col(address) if isinstance(address, str) else address
    return F.rtrim(col)


def state(address: Column | str) -> Column:
    """Upper-cased state from the address tail, or null when there is no tail."""
    text = _trimmed(address)
    found = F.regexp_extract(text, POSTAL_TAIL, 1)
    return F.when(text.rlike(POSTAL_TAIL), F.upper(found))


def state_in_capitals(address: Column | str) -> Column:
    """Whether the address ends in a state code written in capitals and a postal code."""
    text = _trimmed(address)
    return F.regexp_extract(text, POSTAL_TAIL, 1).rlike(r"^\p{Lu}{2}$")


def postal_code(address: Column | str) -> Column:
    """Upper-cased postal code from the address tail, or null when absent."""
    text = _trimmed(address)
    found = F.regexp_extract(text, POSTAL_TAIL, 2)
    return F.when(text.rlike(POSTAL_TAIL), F.upper(found))


def city(address: Column | str) -> Column:
    """City from the address tail, as written, or null when it cannot be told.

    All-lower-case or all-upper-case addresses carry no case boundary, so their
    city is unknown rather than guessed.
    """
    text = _trimmed(address)
    found = F.regexp_extract(text, CITY_TAIL, 1)
    return F.when(text.rlike(CITY_TAIL), found)
