"""Python forms of two row checks, for teams that keep them as user-defined functions.

Both are vectorized pandas UDFs (Arrow batches, not one Python call per
row). They exist for parity with code written as UDFs; the questions use the
native column expressions (``parse_timestamp``/``hour_of_day`` and a
non-zero test on ``parse_number``), which stay inside generated code and let
Spark push filters into the scan. Results are the same; tests check it.

The functions are built inside factories, so Spark pickles them by value and
workers need not import this package.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# The same shapes as farelane.functions.parsing, as Python regular expressions.
NUMBER_REGEX = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
TIMESTAMP_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)?$"


def extract_hour_udf():
    """A pandas UDF: hour 0-23 of timestamp text, NULL when the text does not parse."""

    @pandas_udf("int")
    def extract_hour(text):
        import pandas as pd

        t = text.str.strip(" ")
        shaped = t.str.match(TIMESTAMP_REGEX, na=False)
        parsed = pd.to_datetime(t.where(shaped).str.replace("T", " ", regex=False), errors="coerce", format="mixed")
        return parsed.dt.hour.astype("Int32")

    return extract_hour


def is_valid_coord_udf():
    """A pandas UDF: true when both texts are decimal numbers other than zero."""

    @pandas_udf("boolean")
    def is_valid_coord(lon, lat):
        import pandas as pd

        def nonzero(s):
            t = s.str.strip(" ")
            shaped = t.str.match(NUMBER_REGEX, na=False)
            v = pd.to_numeric(t.where(shaped), errors="coerce")
            return v.notna() & (v != 0)

        return nonzero(lon) & nonzero(lat)

    return is_valid_coord


def extract_hour(text: Column | str) -> Column:
    return extract_hour_udf()(text)


def is_valid_coord(lon: Column | str, lat: Column | str) -> Column:
    return is_valid_coord_udf()(lon, lat)
