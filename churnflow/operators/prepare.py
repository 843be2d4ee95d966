"""Model preparation: typed features, exact median imputation and a repeatable split."""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnflow.functions.hashing import split_hash
from churnflow.operators.ordered import hash_prefix_bucket, with_global_position
from churnflow.operators.quantiles import exact_percentiles
from churnflow.schemas import FEATURE_COLUMNS

KEY = "customer_unique_id"
LABEL = "is_churned"


def as_feature_doubles(features: DataFrame, feature_cols=FEATURE_COLUMNS) -> DataFrame:
    """Features as doubles with NaN and non-numeric text turned into NULL."""
    cols = {}
    for c in feature_cols:
        d = F.col(c).try_cast("double")
        cols[c] = F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)
    return features.withColumns(cols)


def feature_medians(features: DataFrame, feature_cols=FEATURE_COLUMNS,
                    accuracy: int = 20000) -> DataFrame:
    """Exact interpolated median and count of non-missing values, one row per feature.

    The features are unpivoted into (feature, value) and handed to the
    distributed exact percentile, so no column is gathered in one task.
    """
    spark = features.sparkSession
    long = _long_features(as_feature_doubles(features, feature_cols), feature_cols)
    found = {g: (v, m) for g, _, v, m in exact_percentiles(long, "feature", "value", [0.5], accuracy)}
    rows = [(c, *found.get(c, (None, 0))) for c in feature_cols]
    return spark.createDataFrame(rows, "feature string, median double, values bigint")


def _long_features(df: DataFrame, feature_cols) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in feature_cols)
    return df.select(F.expr(f"stack({len(feature_cols)}, {pairs}) as (feature, value)"))


def median_values(medians: DataFrame) -> dict[str, float | None]:
    """The small feature -> median table as a dict (one entry per feature)."""
    return {r["feature"]: r["median"] for r in medians.collect()}


def impute(features: DataFrame, medians: dict[str, float | None],
           feature_cols=FEATURE_COLUMNS) -> DataFrame:
    """Fill each feature's gaps with its median; a feature without a median stays NULL."""
    typed = as_feature_doubles(features, feature_cols)
    return typed.withColumns({
        c: F.coalesce(F.col(c), F.lit(medians.get(c)).cast("double")) for c in feature_cols
    })


def model_frame(features: DataFrame, medians: dict[str, float | None] | None = None,
                feature_cols=FEATURE_COLUMNS) -> DataFrame:
    """Model-ready frame: id, the features as imputed doubles and the integer label.

    Medians default to those over all rows; pass others (e.g. from training rows
    only) to avoid leaking held-out data into the fill values.
    """
    if medians is None:
        medians = median_values(feature_medians(features, feature_cols))
    filled = impute(features, medians, feature_cols)
    return filled.select(KEY, *feature_cols, F.col(LABEL).cast("int").alias(LABEL))


def train_count(n: int, fraction: float) -> int:
    """Training set size: floor(fraction * n), computed exactly."""
    return math.floor(Fraction(str(fraction)) * n)


def with_split(df: DataFrame, key: str = KEY, seed: int = 42, fraction: float = 0.8,
               hash_digits: int = 3) -> DataFrame:
    """``df`` with ``rank`` and ``split``: the first floor(fraction n) rows by rank are 'train'.

    Rows are ranked by the seeded MD5 of their key.  The rank is global and exact, yet
    computed per hash-prefix bucket (``16 ** hash_digits`` of them) plus bucket
    offsets, so no task sees all rows.  The result does not depend on row order or
    partitioning.
    """
    cut = train_count(df.count(), fraction)
    hashed = df.withColumn("_h", split_hash(key, seed))
    ranked = with_global_position(hashed, hash_prefix_bucket("_h", hash_digits),
                                  [F.col("_h").asc(), F.col(key).asc_nulls_last()], "rank")
    return ranked.select(
        *df.columns, F.col("rank").cast("bigint").alias("rank"),
        F.when(F.col("rank") <= cut, F.lit("train")).otherwise(F.lit("test")).alias("split"),
    )


def hash_cuts(df: DataFrame, positions: Callable[[int], list[int]], key: str = KEY, seed: int = 42,
              digits: int = 3, at_once: int = 10_000) -> list[str]:
    """The seeded hashes at some positions of their rising order, found without sorting.

    ``positions`` gets the number of rows and returns positions from 1 on; 0 gives the empty
    text, which stands before every hash.  Rows are counted per hash prefix.  Only the prefixes
    that hold a wanted position are looked at more closely, until at most ``at_once`` rows share
    them; the driver gets those rows' hashes and ``16 ** digits`` counts per position and pass.
    """
    hashes = df.select(split_hash(key, seed).alias("h"))
    length, wanted = 0, None
    while True:
        near, length = hashes.where(_starts_with(wanted, length)) if wanted else hashes, length + digits
        counts = sorted(near.groupBy(F.substring("h", 1, length)).count().collect())
        if wanted is None:
            wanted = [("", position) for position in positions(sum(n for _, n in counts))]
        wanted = [_narrowed(counts, *one) for one in wanted]
        left = {prefix for prefix, _ in wanted}
        if length >= 32 or sum(n for prefix, n in counts if prefix in left) <= at_once:
            break
    if length >= 32:                           # whole hashes: many rows share one key
        return [prefix for prefix, _ in wanted]
    rows = sorted(h for h, in hashes.where(_starts_with(wanted, length)).collect())
    return [[h for h in rows if h.startswith(prefix)][position - 1] if position else ""
            for prefix, position in wanted]


def _starts_with(wanted: list[tuple[str, int]], length: int) -> Column:
    return F.substring("h", 1, length).isin([prefix for prefix, position in wanted if position])


def _narrowed(counts: list[tuple[str, int]], prefix: str, position: int) -> tuple[str, int]:
    """The longer prefix that holds the position, and the position among its rows."""
    for longer, n in counts if position else []:
        if longer.startswith(prefix):
            if position <= n:
                return longer, position
            position -= n
    return prefix, 0


def with_set(df: DataFrame, key: str = KEY, seed: int = 42, fraction: float = 0.8) -> DataFrame:
    """``df`` with the column ``split`` of :func:`with_split`, for models that need no rank.

    The last training hash is a number to compare with, so the rows are neither shuffled nor
    sorted.  Rows that share a key stay in one set.
    """
    cut, = hash_cuts(df, lambda n: [train_count(n, fraction)], key, seed)
    return df.withColumn("split", F.when(split_hash(key, seed) <= cut, "train").otherwise("test"))


def with_folds(df: DataFrame, folds: int, key: str = KEY, seed: int = 42) -> DataFrame:
    """``df`` with a column ``fold``: equal slices 0, 1, ... of the order of the split's hashes."""
    cuts = hash_cuts(df, lambda n: [-(-k * n // folds) for k in range(1, folds)], key, seed)
    h = split_hash(key, seed)
    return df.withColumn("fold", sum((h > cut).cast("int") for cut in cuts) if cuts else F.lit(0))


def train_test_split(df: DataFrame, key: str = KEY, seed: int = 42, fraction: float = 0.8,
                     hash_digits: int = 3) -> DataFrame:
    """``(key, rank, split)`` of every row; see :func:`with_split`."""
    return with_split(df.select(key), key, seed, fraction, hash_digits)


def train_only_frame(labelled: DataFrame, feature_cols=FEATURE_COLUMNS) -> DataFrame:
    """Impute every person of a split table with medians from the training persons only."""
    train = labelled.where(F.col("split") == "train")
    medians = median_values(feature_medians(train, feature_cols))
    filled = impute(labelled, medians, feature_cols)
    return filled.select(KEY, "split", *feature_cols, F.col(LABEL).cast("int").alias(LABEL))
