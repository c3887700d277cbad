"""Parsers for the text fields of statistics files and market pages. None of them raises on malformed input."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A[0-9]{1,9}\z"
DECIMAL_PATTERN = r"[+-]?[0-9]{1,12}(?:\.[0-9]{1,6})?"
NUMBER_PATTERN = rf"\A{DECIMAL_PATTERN}\z"
DECIMAL_TYPE = "decimal(18,6)"

# Amount suffixes used by the market site, and their multipliers.
MONEY_SUFFIX_MULTIPLIERS = {"m": 1_000_000, "Th.": 1_000}

# Note prefixes that the market site uses to mark a player's end-of-season club.
LAST_CLUB_NOTES = ("Joined as a winter arrival from", "Returned after loan")


def player_name(player: Column | str) -> Column:
    r"""Extract the name from `Name\Slug`."""
    return F.substring_index(player, "\\", 1)


def nation_token(nation: Column | str) -> Column:
    """Extract the country code from `ba ABL`: the second word if there is one, otherwise the whole string."""
    return F.regexp_replace(nation, r"(?Us)\A\s*\S+\s+(\S+).*", "$1")


def league(comp: Column | str) -> Column:
    """Extract the league name from `orv Orvanth Regional League`: the text after the first space."""
    return F.regexp_replace(comp, r"\A[^ ]* ", "")


def integer(text: Column) -> Column:
    """Parse one to nine digits as an integer. Return null for anything else."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def number(text: Column, data_type: str = "double") -> Column:
    """Parse a plain decimal number. Return null for anything else, such as `NaN` or `1,204`."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(data_type))


def euros(money: Column) -> Column:
    """Parse an amount such as `€1.25m` or `€500Th.` into whole euros. Return null for other formats.

    The floating-point product is truncated, not rounded, so that values match the stored market tables.
    """
    amounts = [
        F.regexp_extract(money, _money_pattern(DECIMAL_PATTERN, [suffix]), 1).try_cast(
            "double"
        )
        * multiplier
        for suffix, multiplier in MONEY_SUFFIX_MULTIPLIERS.items()
    ]
    return F.coalesce(*amounts).cast("bigint")


def is_malformed_money(money: Column) -> Column:
    """Check whether a value has a known money suffix but an invalid number, as in `€1,50m`."""
    return money.rlike(_money_pattern(".*", MONEY_SUFFIX_MULTIPLIERS)) & ~money.rlike(
        _money_pattern(DECIMAL_PATTERN, MONEY_SUFFIX_MULTIPLIERS)
    )


def _money_pattern(amount: str, suffixes: Iterable[str]) -> str:
    """Build a regex that matches any character as the currency symbol, then the amount and one of the suffixes."""
    return rf"(?Us)\A.\s*({amount})(?:{'|'.join(map(re.escape, suffixes))})\s*\z"


def euro_text(amount: Column) -> Column:
    """Format an amount for display, truncated to whole euros: `€1,234,567`."""
    return F.concat(F.lit("€"), F.format_number(amount - amount % 1, 0))


def birth_year(birth: Column) -> Column:
    """The year in `Jun 8, 1997 (27)`. A birth text without the age part is not trusted."""
    parts = _split_birth_field(birth)
    return F.when(F.size(parts) > 1, integer(F.get(parts, 0)))


def birth_age(birth: Column) -> Column:
    """The age in `Jun 8, 1997 (27)` or, for a player who has died, `Jun 8, 1997 (†27)`."""
    age_text = F.regexp_extract(F.get(_split_birth_field(birth), 1), r"\((.*?)\)", 1)
    return integer(F.regexp_replace(age_text, r"\A.(?=..)", ""))


def _split_birth_field(birth: Column) -> Column:
    return F.split(F.regexp_replace(birth, r"(?s)\A.*?, +", ""), " +")


def is_last_club(note: Column) -> Column:
    """Check whether a squad-list note marks a winter arrival or a return from loan."""
    return F.greatest(
        F.lit(False), *[note.startswith(prefix) for prefix in LAST_CLUB_NOTES]
    )
