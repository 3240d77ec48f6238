"""Loading tables that others deliver as text files, where some values can't be read.

A value that is no value of its column's type becomes NULL and its row stays. Which columns were
blanked so is reported in the row itself, so that a load never stops for one bad value and
none is lost unseen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bankpulse.functions.text import strip_ws
from bankpulse.sources.files import csv_read

UNREADABLE = "unreadable"
#: A cast also takes a lone year or month for a date; a delivered value must name the day.
_WHOLE_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def typed_value(text: Column, kind: T.DataType) -> Column:
    """Text as a value of ``kind``, NULL where it is none; white space around values doesn't matter.

    Text columns come back unchanged. A decimal with more places than its type holds is not rounded
    but unreadable.
    """
    if isinstance(kind, T.StringType):
        return text
    value = strip_ws(text)
    typed = value.try_cast(kind)
    if isinstance(kind, T.DecimalType):
        places = min(38, kind.precision + 12)
        return F.when(value.try_cast(T.DecimalType(places, min(places, kind.scale + 12))) == typed, typed)
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.when(value.rlike(_WHOLE_DATE), typed)
    return typed


def coerce_types(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Give text columns their types, and add ``unreadable``: the columns blanked in a row.

    Several names are joined by commas; NULL means that every value was read. Values delivered as
    NULL, and columns that the delivery lacks, are NULL but not unreadable.
    """
    present = {name.lower() for name in raw.columns}
    text = {f.name: F.col(f.name) if f.name.lower() in present else F.lit(None).cast("string") for f in schema}
    typed = {f.name: typed_value(text[f.name], f.dataType) for f in schema}
    blanked = [F.when(text[name].isNotNull() & typed[name].isNull(), F.lit(name)) for name in typed]
    names = F.concat_ws(",", *blanked)
    return raw.select(*[value.alias(name) for name, value in typed.items()], F.when(names != "", names).alias(UNREADABLE))


def import_text_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read comma-separated files in the dialect of the reports, one row for each delivered row."""
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    return coerce_types(csv_read(spark, path, as_text, mode="PERMISSIVE"), schema)
