"""Column expressions that turn landed text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode white-space characters stripped from codes: tab, line feed,
# vertical tab, form feed, carriage return, the separators 0x1C-0x1F, space,
# next line, no-break space, ogham space mark, the spaces U+2000-U+200A, line
# and paragraph separators, narrow no-break space, medium mathematical space
# and ideographic space (the set Python's str.strip() removes).
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")


# Letters that no decimal number has. A plain cast would take the type suffixes
# of '12d' and '7F', and the words NaN and Infinity, for numbers.
NOT_DECIMAL = "[A-DF-Za-df-z]"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Strip leading and trailing Unicode white space; null stays null; case kept."""
    return F.trim(col_of(c).cast("string"), F.lit(WHITESPACE))


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


# Eight bytes hold at most seven decimals. A number of that length fits a decimal
# type that is kept in a long, which is many times faster, without being rounded.
SHORT, SHORT_DECIMAL, LONG_DECIMAL = 8, "DECIMAL(18, 7)", "DECIMAL(38, 20)"


def lenient_int(c) -> Column:
    """Text read as a decimal number, truncated toward zero.

    Null, empty, unparsable ('1,234', free-text remarks, 'n/a'), NaN or a value
    outside the int range all give 0.
    """
    if isinstance(c, str):
        # One parsed SQL expression: cheaper to build than a chain of Column calls.
        text = f"CAST({_sql_name(c)} AS STRING)"
        short, long = (f"try_cast(try_cast({text} AS {x}) AS INT)" for x in (SHORT_DECIMAL, LONG_DECIMAL))
        return F.expr(f"coalesce(CASE WHEN octet_length({text}) <= {SHORT} THEN {short} ELSE {long} END, 0)")
    return F.coalesce(lenient_int_or_null(c), F.lit(0))


def lenient_int_or_null(c) -> Column:
    """As lenient_int but missing or unparsable text stays null."""
    text = col_of(c).cast("string")
    return (F.when(F.octet_length(text) <= SHORT, text.try_cast(SHORT_DECIMAL).try_cast("int"))
            .otherwise(text.try_cast(LONG_DECIMAL).try_cast("int")))


def decimal_or_null(c) -> Column:
    """Text as a double if it is a decimal number, else null."""
    text = col_of(c).cast("string")
    return F.when(~text.rlike(NOT_DECIMAL), text.try_cast("double"))


def flight_date_from_text(c) -> Column:
    """Parse '2024-03-05' or '03/05/2024 12:00:00 AM' into a date; anything else is null.

    The ISO form takes the cheap string-to-date cast; only text with a slash
    goes through the pattern parser.
    """
    text = trim_unicode(c)
    iso = (F.length(text) == 10) & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    return (F.when(iso, text.try_cast("date"))
            .when(text.contains("/"),
                  F.to_date(F.try_to_timestamp(text, F.lit("MM/dd/yyyy hh:mm:ss a")))))


def flight_date_from_parts(year, month, day) -> Column:
    """Date from year, month and day text columns; invalid combinations give null."""
    y, m, d = lenient_int_or_null(year), lenient_int_or_null(month), lenient_int_or_null(day)
    text = F.concat_ws("-", y.cast("string"), m.cast("string"), d.cast("string"))
    return F.to_date(F.try_to_timestamp(text, F.lit("y-M-d")))


def date_id(date_col) -> Column:
    """yyyymmdd integer key of a date.

    The key is null only where the date is, and says so: a filter on the key then
    needs the date once, where it would otherwise work it out for each of its parts.
    """
    d = col_of(date_col)
    return F.when(d.isNotNull(), F.coalesce((F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"), F.lit(0)))


def hhmm_from_minutes(minutes) -> Column:
    """Minutes after midnight to an HHMM clock integer, wrapping at 24 hours."""
    m = col_of(minutes)
    return (F.pmod(F.floor(m / 60), F.lit(24)) * 100 + F.pmod(m, F.lit(60))).cast("int")


def hour_of_clock(c, missing: int = 1200) -> Column:
    """Hour of an HHMM clock value given as text; missing counts as ``missing``; 0-23."""
    v = F.coalesce(decimal_or_null(c), F.lit(float(missing)))
    return F.least(F.greatest(F.floor(v / 100), F.lit(0)), F.lit(23)).cast("int")


def code_label_to_code(label: str | None) -> str | None:
    """Screen labels '<code> - <name>' or '<code> (<city>)' back to the code."""
    if label is None:
        return None
    text = str(label)
    if " - " in text:
        text = text.split(" - ", 1)[0]
    return text.split(" ", 1)[0] if " " in text else text
