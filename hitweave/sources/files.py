"""Delimited text files that round-trip every value.

Text columns may hold quotes, commas, newlines, leading zeros, padding
spaces, non-ASCII text and the literal ``NA``. Written with quoting of
special characters and no whitespace trimming, and read back with an
explicit schema and multi-line records, every value comes back unchanged;
NULL is written as an unquoted empty field and an empty string as ``""``,
and the reader tells the two apart again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as comma-separated text files under ``path``."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", str(header).lower())
    writer.option("quoteAll", "false").option("emptyValue", '""').option("nullValue", "").csv(path)


# Stand-in the reader gives a quoted empty field, so that it is told apart from an
# unquoted empty field (NULL) and turned back into an empty string.
EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: str, header: bool = True) -> DataFrame:
    """Read delimited text written by ``write_csv`` with the declared ``schema``."""
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", EMPTY_MARK)
        .schema(schema)
        .csv(path)
    )
    restored = [
        F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*restored)
