"""CSV in and out, keeping NULL and empty text apart and quoted line breaks whole.

Written files follow RFC 4180: a header row, fields quoted where they hold the
delimiter, quotes or line breaks, quotes doubled, NULL as an empty unquoted field
and empty text as ``""``.  Leading and trailing spaces are kept.

Spark's reader turns a field equal to its ``nullValue`` into NULL after the CSV
parser has already mapped an unquoted empty field to ``nullValue`` and a quoted
empty one to ``emptyValue``.  Reading with a ``nullValue`` that plain text does
not contain (a lone NUL character) therefore keeps the two apart.  A field whose
whole text is one NUL character reads back as NULL; that is the one limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Marker handed to the reader as its null text: unquoted empty fields become it
# and then NULL, while quoted empty fields stay empty text.
_NULL_MARKER = "\u0000"

_COMMON = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv_table(df: DataFrame, path: str, mode: str = "overwrite",
                    least_parts: int = 1) -> None:
    """Write ``df`` as a folder of CSV part files with a header row and no index.

    Each task writes its own part, so the number of files follows the data; a
    reader of the folder reads all parts (each with its own header row).  Only a
    table with fewer than ``least_parts`` partitions is dealt out anew; it should
    be a stored one, since counting the partitions of a plan runs its shuffles.
    """
    if least_parts > 1 and df.rdd.getNumPartitions() < least_parts:
        df = df.repartition(least_parts)
    df.write.mode(mode).options(**_COMMON, nullValue="", emptyValue='""').csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: StructType | str | None = None,
                   multi_line: bool = True) -> DataFrame:
    """Read CSV files with a header, against a declared schema or inferring one.

    ``multi_line`` keeps quoted line breaks inside one record.  Such files cannot
    be split within a file, so each file is read by one task; write many parts.
    A header that differs from the schema and a value that does not parse fail
    the read: neither may change data unseen.  Without a schema the types are
    inferred, which costs an extra pass over the files; declare the schema for
    production reads.
    """
    reader = spark.read.options(**_COMMON, multiLine=multi_line, nullValue=_NULL_MARKER,
                                emptyValue="", mode="FAILFAST", enforceSchema=False)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)
