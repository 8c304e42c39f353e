"""Text expressions."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters.
_WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def phrase_pattern(phrase: str) -> str:
    """Build a case-insensitive regex for ``phrase``. Accents and Unicode normalization form must match."""
    return "(?iu)" + re.escape(phrase)


def contains_phrase(text: Column, phrase: str) -> Column:
    """Check whether ``text`` contains ``phrase``, ignoring case. A length check skips the regex for most values."""
    return (F.octet_length(text) >= len(phrase)) & text.rlike(phrase_pattern(phrase))


def fold_name(name: Column) -> Column:
    """Normalize a name by removing accents, uppercasing, and collapsing and trimming whitespace."""

    @F.arrow_udf("string")
    def decompose(names: pa.Array) -> pa.Array:
        return pc.utf8_normalize(names, "NFD")

    unaccented = F.regexp_replace(decompose(name), r"\p{M}+", "")
    return F.trim(F.regexp_replace(F.upper(unaccented), r"(?U)\s+", " "))


def quote_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, for statements that cannot be parameterized."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
