"""Column expressions for date label parsing and calendar month arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM, yyyy-MM-dd or yyyy-MM-dd HH:mm:ss. A plain cast would also parse a yearly total's label as January.
_DATED_LABEL = (
    r"\A(?!0000)\d{4}-\d\d(?:-\d\d(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?)?\z"
)

# Month names in Portuguese, the publisher's language.
MONTH_NAMES = "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro".split()
_NAMED_MONTH = r"\A(\p{L}+)[/ -](\d\d|[1-9]\d{3})\z"


def parse_period(label: Column, label_format: str | None = None) -> Column:
    """Parse a column label as a date, preserving the day; return null if it is not a date.

    Each label is parsed independently. ``label_format``, a Spark datetime pattern, overrides the ISO formats.
    """
    if label_format:
        return F.try_to_date(label, label_format)
    return F.when(label.rlike(_DATED_LABEL), label.try_cast("date"))


def parse_month_name(label: Column) -> Column:
    """Parse a label such as ``jan/15`` or ``Março-2015`` as the first day of its month; null for other labels.

    Two-digit years are interpreted as 20xx.
    """
    name, year = (
        F.regexp_extract(F.lower(label), _NAMED_MONTH, group) for group in (1, 2)
    )
    position = F.array_position(
        F.lit([*MONTH_NAMES, *[month[:3] for month in MONTH_NAMES]]), name
    )
    return F.when(
        position > 0,
        F.make_date(
            F.lpad(year, 4, "20").cast("int"), (position - 1) % 12 + 1, F.lit(1)
        ),
    )


def month_number(date: Column) -> Column:
    """Convert a date to a month index in which consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def year_of(month_index: Column) -> Column:
    """Return the calendar year of a ``month_number``."""
    return F.floor(month_index / 12).cast("int")


def first_day(month_index: Column) -> Column:
    """Return the first day of the month for a ``month_number``."""
    return F.make_date(year_of(month_index), month_index % 12 + 1, F.lit(1))
