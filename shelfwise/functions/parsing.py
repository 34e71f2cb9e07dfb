"""Parsing of the text fields tills deliver.

These are plain Column expressions, so they run inside whole-stage codegen
and never leave the JVM.  The rules are strict on purpose: a value that
does not match the accepted layouts becomes NULL, and the quality rules
then reject the row with a reason instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.sources.tables import MONEY

# Accepted amount text after trimming blanks: optional minus, digits,
# optionally a point and one or two decimals.
# \z is the very end; $ would also match before a last newline.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"

# Accepted sale times: 'yyyy-MM-dd HH:mm:ss', or 'yyyy-MM-dd' meaning midnight.
SALE_TIME_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})( ([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """Money text to DECIMAL(18,2); NULL when it is not a plain decimal."""
    text = F.trim(_col(c))
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY))


def parse_sale_time(c: Column | str) -> Column:
    """Sale time text to TIMESTAMP_NTZ; NULL unless it names a real date and time.

    One pattern match checks the layout; the fields then sit at fixed
    offsets.  ``try_make_timestamp_ntz`` rejects impossible dates such as
    30 February; second 60 is refused explicitly because that function
    would roll it over.
    """
    text = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    has_time = F.length(text) == 19
    hour = F.when(has_time, part(12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, part(15, 2)).otherwise(F.lit(0))
    second = F.when(has_time, part(18, 2)).otherwise(F.lit(0))
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), hour, minute, second)
    return F.when(text.rlike(SALE_TIME_PATTERN) & (second < 60), ts)


def to_cents(amount: Column | str) -> Column:
    """A DECIMAL(18,2) amount as whole cents (BIGINT), exact."""
    return (_col(amount) * 100).cast("long")


def from_cents(cents: Column | str) -> Column:
    """Whole cents back to DECIMAL(18,2), exact."""
    return (_col(cents).cast("decimal(20,0)") / 100).cast(MONEY)


def floor_div(x: Column, n: Column) -> Column:
    """Floor division of BIGINT columns, exact (Spark's ``div`` truncates toward zero).

    ``x - pmod(x, n)`` is an exact multiple of ``n``, so the decimal quotient
    has no fraction and the cast back to BIGINT loses nothing.
    """
    multiple = (x - F.pmod(x, n)).cast("decimal(38,0)")
    return (multiple / n.cast("decimal(38,0)")).cast("long")
