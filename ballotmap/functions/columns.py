"""Column expressions for names, channels and exactly rounded percentages."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_key(c: Column | str) -> Column:
    """Key for matching district names across tables: outer spaces trimmed, upper-cased."""
    return F.upper(F.trim(_col(c)))


def mentions(c: Column | str, word: str) -> Column:
    """Case-insensitive substring test, like SQL ``ILIKE '%word%'``."""
    return F.lower(_col(c)).contains(word.lower())


def channel_group(c: Column | str) -> Column:
    """'advance' if the voting channel mentions advance, else 'mail' if it mentions mail, else 'other'."""
    c = _col(c)
    return (
        F.when(mentions(c, "advance"), F.lit("advance"))
        .when(mentions(c, "mail"), F.lit("mail"))
        .otherwise(F.lit("other"))
    )


def pct_round(num: Column | str, den: Column | str, scale: int, precision: int) -> Column:
    """100 * num / den for integer columns, rounded half away from zero, computed exactly.

    Integer arithmetic in decimal avoids the double rounding a decimal division
    would add: q = floor((2 * 100 * 10^scale * |num| + |den|) / (2 * |den|)),
    signed, then shifted by ``scale`` places. Null when den is 0 or null.
    """
    n = F.abs(_col(num).cast("decimal(38,0)"))
    d = F.abs(_col(den).cast("decimal(38,0)"))
    top = n * F.lit(2 * 100 * 10**scale).cast("decimal(38,0)") + d
    bottom = d * F.lit(2).cast("decimal(38,0)")
    q = ((top - top % bottom) / bottom).cast("decimal(38,0)")
    negative = (_col(num) < 0) != (_col(den) < 0)
    q = F.when(negative, -q).otherwise(q)
    if scale:
        q = q * F.lit(Decimal(1).scaleb(-scale))
    return (
        F.when(_col(den).isNull() | (_col(den) == 0) | _col(num).isNull(), F.lit(None))
        .otherwise(q)
        .cast(f"decimal({precision},{scale})")
    )


def decimal_round(c: Column | str, scale: int, precision: int = 38) -> Column:
    """Round a double half away from zero after reading it as a decimal (as SQL ``::numeric``)."""
    return F.round(_col(c).cast("decimal(38,12)"), scale).cast(f"decimal({precision},{scale})")


def share_label(name: Column | str, pct: Column | str) -> Column:
    """``Name (49.50%)``: a name with a two-decimal percentage."""
    return F.concat(_col(name), F.lit(" ("), _col(pct).cast("decimal(38,2)").cast("string"), F.lit("%)"))
