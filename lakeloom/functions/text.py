"""Text Column expressions. All are built-in Spark expressions (JVM side, code generated)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Line terminators: CRLF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_present(sep: str, *cols: ColumnOrName) -> Column:
    """Concatenation that skips NULL parts; all NULL gives an empty string."""
    return F.concat_ws(sep, *[_col(c) for c in cols])


def percent_decode(c: ColumnOrName) -> Column:
    """Decode %XX escapes as UTF-8 while keeping a literal '+' (unlike form decoding).

    '+' is first escaped to %2B so that ``url_decode`` turns it back into '+';
    malformed escapes give NULL instead of failing the task.
    """
    return F.try_url_decode(F.replace(_col(c), F.lit("+"), F.lit("%2B")))


def strip_final_line_break(c: ColumnOrName) -> Column:
    """The text without one final CRLF, CR or LF (plain suffix tests, no regular expression)."""
    text = _col(c)
    n = F.length(text)
    return (
        F.when(text.endswith("\r\n"), text.substr(F.lit(1), n - 2))
        .when(text.endswith("\n") | text.endswith("\r"), text.substr(F.lit(1), n - 1))
        .otherwise(text)
    )


def split_lines(c: ColumnOrName) -> Column:
    """Array of the lines of a text, split at CRLF, CR or LF.

    A final terminator does not start an extra empty line, an empty text has
    no lines and a NULL text gives NULL. Texts without a CR are split on LF
    directly (a plain character split); others first have CRLF and CR turned
    into LF.
    """
    text = _col(c)
    body = strip_final_line_break(text)
    unified = F.when(F.instr(body, "\r") > 0, F.regexp_replace(body, "\r\n?", "\n")).otherwise(body)
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(unified, "\n", -1))


def last_line(c: ColumnOrName) -> Column:
    """The last line of a text after removing one final line terminator."""
    text = _col(c)
    unified = F.when(F.instr(text, "\r") > 0, F.regexp_replace(text, "\r\n?", "\n")).otherwise(text)
    return F.substring_index(strip_final_line_break(unified), "\n", -1)


def strip_space(c: ColumnOrName) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def fields(c: ColumnOrName) -> Column:
    """The white-space separated fields of a text, after trimming, as an array."""
    return F.split(strip_space(c), r"\s+", -1)


def field(c: ColumnOrName, n: int) -> Column:
    """Field n (1-based) of a text split on runs of white space after trimming; NULL when absent."""
    return F.try_element_at(fields(c), F.lit(n))


def key_value(c: ColumnOrName, key: str) -> Column:
    """Trimmed value of the first line 'key: value' in a multi-line text; NULL when absent."""
    pattern = r"(?m)^[ \t]*" + _escape(key) + r"[ \t]*:[ \t]*([^\r\n]*?)[ \t]*$"
    found = F.regexp_extract(_col(c), pattern, 1)
    matched = _col(c).rlike(pattern)
    return F.when(matched, found)


def _escape(text: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)
