"""Compare stored tables row by row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of a row; each value goes in with its length, and NULL differs from empty text."""
    texts = [F.col(f"`{c}`").cast("string") for c in df.columns]
    return F.unhex(F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-"))
                                     for t in texts)).cast("binary"), 256))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables of plain columns hold the same rows equally often, in any order.

    Rows meet by digest in one shuffle, so wide texts stay where they are read.
    """
    if [f.dataType for f in a.schema] != [f.dataType for f in b.schema]:
        return False
    signed = [df.select(row_digest(df).alias("row"), F.lit(n).alias("n")) for df, n in ((a, 1), (b, -1))]
    return (signed[0].unionByName(signed[1]).groupBy("row").agg(F.sum("n").alias("n"))
            .where("n != 0").isEmpty())
