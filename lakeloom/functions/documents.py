"""Column expressions over semi-structured values: JSON quote bodies and numeric vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.functions.numbers import try_cast

ColumnOrName = Column | str

# Shape of a daily-quote response body: trading day -> field name -> text.
QUOTE_BODY_SCHEMA = "struct<`Time Series (Daily)`: map<string, map<string, string>>>"
QUOTE_SERIES_KEY = "Time Series (Daily)"
QUOTE_CLOSE_FIELD = "4. close"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_series(body: ColumnOrName) -> Column:
    """The daily series of a quote body as a map; NULL for invalid JSON or a body without it.

    The JSON parser stops at the last brace; as the only element of an array,
    a body with text after it is invalid too.
    """
    text = _col(body)
    parsed = F.from_json(text, QUOTE_BODY_SCHEMA, {"mode": "PERMISSIVE"}).getField(QUOTE_SERIES_KEY)
    return F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, parsed)


def quote_close(fields: ColumnOrName) -> Column:
    """The '4. close' text of one day's fields read as a double; text that is not a plain number gives NULL."""
    text = F.trim(F.element_at(_col(fields), F.lit(QUOTE_CLOSE_FIELD)))
    return F.when(text.rlike(NUMBER), try_cast(text, "double"))


def vector_features(vec: ColumnOrName, factor: float = 2.0) -> dict[str, Column]:
    """Length, mean, first element, scaled copy and self-repetition of a numeric array."""
    v = _col(vec)
    dims = F.size(v)
    total = F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double"))
    return {
        "dims": F.when(v.isNotNull(), dims).cast("int"),
        "mean": F.when(dims > 0, total / dims),
        "first": F.try_element_at(v, F.lit(1)).cast("double"),
        "scaled": F.transform(v, lambda x: x.cast("double") * F.lit(factor)),
        "repeated": F.concat(v, v),
    }
