"""Column expressions shared by every job.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage codegen and is pushed through the optimizer like any other
projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.window import WindowSpec

# Money is summed as an exact decimal and only returned as a double: 22 integer
# and 16 fraction digits, the widest decimal that Spark has.
MONEY = DecimalType(38, 16)

# The six columns of a well-formed vendor file, in their usual order.
USUAL_COLUMNS = ["tx_id", "category", "payment_method", "country", "amount_eur", "ts"]
USUAL_HEADER = ",".join(USUAL_COLUMNS)

# An amount is digits with an optional sign and fraction: "12.30", "-4", "10000.5".
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A sale time is local time with an optional fraction of one to six digits.
TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# File names that carry a trading day: a whole day or one numbered piece.
WHOLE_FILE_PATTERN = r"^transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})\.csv\z"
PIECE_FILE_PATTERN = r"^transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})_part[0-9]+\.csv\z"
COUNTING_FILE_PATTERN = r"^transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})(_part[0-9]+)?\.csv\z"
# The same names while still being written (``.tmp`` suffix) also name a day.
NAMING_FILE_PATTERN = r"^transactions_([0-9]{4}-[0-9]{2}-[0-9]{2})(_part[0-9]+)?\.csv(\.tmp)?\z"


def money(c: Column | str) -> Column:
    """A numeric or textual amount as an exact decimal (null if it cannot be one)."""
    return F.col(c).try_cast(MONEY) if isinstance(c, str) else c.try_cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Exact sum of amounts; null over no values."""
    return F.sum(money(c))


def amount_parts(text: Column) -> list[Column]:
    """A delivered amount in parts whose sums can't overflow.

    ``amount_low`` holds the last 12 digits before the point and all after it,
    ``amount_high`` the 28 digits before those. An amount longer than that is in
    ``amount_far`` as a double.
    """
    parses, value = text.rlike(AMOUNT_PATTERN), text.try_cast("double")
    size = F.abs(value)
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    high = F.regexp_extract(text, r"^-?0*([0-9]+)[0-9]{12}(\.|\z)", 1)
    low = F.regexp_extract(text, r"([0-9]{12}(\.[0-9]+)?)\z", 1)
    low = F.when(size < 1e12, text).when(size < 1e39, F.concat(sign, low))
    return [
        F.when(parses, low.try_cast(MONEY)).alias("amount_low"),
        F.when(parses & (size >= 1e12) & (size < 1e39), F.concat(sign, high).try_cast("decimal(28, 0)")).alias("amount_high"),
        F.when(parses & (size >= 1e39), value).alias("amount_far"),
    ]


def parts_sum(when: Column | None = None) -> Column:
    """Sum of the amounts of typed lines (those for which ``when`` holds), kept in parts."""
    names = ["amount_low", "amount_high", "amount_far"]
    return F.struct(*(F.sum(F.col(n) if when is None else F.when(when, F.col(n))).alias(n) for n in names))


def parts_over(parts: str, window: WindowSpec) -> Column:
    """Sum over a window of sums kept in parts."""
    names = ["amount_low", "amount_high", "amount_far"]
    return F.struct(*(F.sum(F.col(parts)[n]).over(window).alias(n) for n in names))


def _joined(parts: Column) -> tuple[Column, Column, Column]:
    """Whether the parts of a sum fit one decimal, that decimal, and their sum as a double."""
    low, high, far = parts["amount_low"], parts["amount_high"], parts["amount_far"]
    short = far.isNull() & (F.abs(high) < 10**9)
    whole = (high.try_cast("decimal(9, 0)") * F.lit(10**12).cast("decimal(13, 0)")).cast(MONEY)
    exact = whole + F.coalesce(low, F.lit(0).cast(MONEY))
    zero = F.lit(0.0)
    about = F.coalesce(far, zero) + F.coalesce(high.cast("double"), zero) * 1e12 + F.coalesce(low.cast("double"), zero)
    return short, exact.cast(MONEY), about


def parts_as_double(parts: Column) -> Column:
    """A sum kept in parts as a double; null over no amounts."""
    short, exact, about = _joined(parts)
    only_low = parts["amount_high"].isNull() & parts["amount_far"].isNull()
    return F.when(only_low, parts["amount_low"].cast("double")).when(short, exact.cast("double")).otherwise(about)


def parts_as_money(parts: Column) -> Column:
    """A sum kept in parts as an exact decimal to compare with limits; beyond 10^21 it stays there."""
    short, exact, about = _joined(parts)
    only_low = parts["amount_high"].isNull() & parts["amount_far"].isNull()
    end = F.when(about < 0, F.lit(-1e21)).otherwise(F.lit(1e21)).cast(MONEY)
    return F.when(only_low, parts["amount_low"]).when(short, exact).otherwise(end)


def as_double(c: Column) -> Column:
    return c.cast("double")


def amount_parses(raw: Column) -> Column:
    """True when a delivered amount is empty or a plain decimal number."""
    return raw.isNull() | raw.rlike(AMOUNT_PATTERN)


def ts_parses(raw: Column) -> Column:
    """True when a delivered sale time is empty or a real local time."""
    return raw.isNull() | (raw.rlike(TS_PATTERN) & raw.try_cast("timestamp_ntz").isNotNull())


def parse_amount(raw: Column) -> Column:
    """The nearest double to a delivered amount, null when empty or unparseable."""
    return F.when(raw.rlike(AMOUNT_PATTERN), raw.try_cast("double"))


def parse_ts(raw: Column) -> Column:
    """A delivered sale time as local time (``timestamp_ntz``)."""
    return F.when(raw.rlike(TS_PATTERN), raw.try_cast("timestamp_ntz"))


def file_day(file_name: Column, pattern: str = COUNTING_FILE_PATTERN) -> Column:
    """The trading day a file name carries, or null if the name does not carry a real date."""
    text = F.regexp_extract(file_name, pattern, 1)
    return F.when(file_name.rlike(pattern), F.try_to_date(text, "yyyy-MM-dd"))


def day_text(dt: Column) -> Column:
    """A date as ``YYYY-MM-DD`` text."""
    return F.date_format(dt, "yyyy-MM-dd")


def hours_after_close(dt: Column, at: Column) -> Column:
    """Hours from midnight ending ``dt`` to the time ``at`` (negative when earlier)."""
    close = F.date_add(dt, 1).cast("timestamp_ntz")
    seconds = (at - close).cast("interval second").cast("decimal(20, 6)")
    return seconds.cast("double") / F.lit(3600.0)


def trim_unicode(c: Column) -> Column:
    """Remove leading and trailing white space under Unicode rules (incl. no-break space)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
