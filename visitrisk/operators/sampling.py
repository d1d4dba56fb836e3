"""Reproducible random splits, folds and class weights for the rows of a matrix.

Rows are ordered randomly by a seeded hash of ``row_id`` and assigned to parts of exact sizes,
without a global sort. Hashes are uniform, so a histogram of their leading bits shows which bucket
contains each boundary, and only those buckets are ranked. A row's part is then found by comparing
its hash with a few constants, regardless of the table's row order or file layout.
"""

from collections import Counter
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from visitrisk.errors import InputError
from visitrisk.operators.joins import lookup_join
from visitrisk.sources.schemas import quoted
from visitrisk.sources.scratch import materialize, staged

SEED = 46
TRAIN_FRACTION = 0.8
NUM_FOLDS = 5

HISTOGRAM_BITS = 12
COPIES_PER_TASK = 100_000

# Maps the row count of each stratum to the sizes of that stratum's parts.
PartSizes = Callable[[dict[int, int]], dict[int, list[int]]]


def with_split(
    rows: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``train`` for exactly ``floor(train_share * rows)`` rows, else ``test``."""
    return rows.withColumn(
        "split", _assign_split(rows, _random_sort_key("split", seed), train_share)
    )


def with_patient_keys(rows: DataFrame, site_patient_df: DataFrame) -> DataFrame:
    """Join ``patient_id`` from the sites' key files on ``row_id``, and add a ``patient`` key.

    The key is never null: a row without a known patient is treated as a separate patient.
    """
    patient_key = struct(
        isnull("patient_id").alias("unknown"),
        coalesce("patient_id", "row_id").alias("id"),
    )
    return rows.join(
        site_patient_df.select("row_id", "patient_id"), "row_id", "left"
    ).withColumn("patient", patient_key)


def with_patient_split(
    rows: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``train`` for all rows of exactly ``floor(train_share * patients)`` patients.

    Every ``patient`` is selected with equal probability. Rows are never shuffled by patient, so a
    patient with many rows causes no skew.
    """
    sort_key = xxhash64(lit(f"patient:{seed}"), "patient")
    with staged(rows.select("patient").distinct(), rows.sparkSession) as patients_df:
        return rows.withColumn(
            "split", _assign_split(patients_df, sort_key, train_share)
        )


def is_sampled(rows: DataFrame, sample_size: int, seed: int = SEED) -> Column:
    """Return a predicate that selects exactly ``sample_size`` random rows, or all if there are fewer."""

    def get_part_sizes(stratum_counts: dict[int, int]) -> dict[int, list[int]]:
        return {stratum: [sample_size] for stratum in stratum_counts}

    return (
        _assign_stratified_parts(
            rows, _random_sort_key("sample", seed), lit(0), get_part_sizes
        )
        == 0
    )


def with_folds(rows: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED) -> DataFrame:
    """Add a stratified ``fold``; fold sizes differ by at most one row, per outcome and overall."""
    return rows.withColumn(
        "fold", _assign_fold(rows, _random_sort_key("fold", seed), folds)
    )


def with_patient_folds(
    rows: DataFrame, folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add ``fold``, keeping all rows of a ``patient`` in one fold to prevent train/test leakage.

    Fold sizes differ by at most one patient: among those with any positive outcome, among the
    others, and overall. Row counts may differ by much more, since a frequent attender is never split.
    """
    patients_df = materialize(
        rows.groupBy("patient").agg(F.max("outcome").alias("outcome")), "patients"
    )
    sort_key = xxhash64(lit(f"patient fold:{seed}"), "patient")
    patient_folds_df = patients_df.select(
        "patient", _assign_fold(patients_df, sort_key, folds).alias("fold")
    )
    return lookup_join(rows.drop("fold"), patient_folds_df, ["patient"])


def with_balanced_weights(rows: DataFrame) -> DataFrame:
    """Add ``weight`` so that each class has the same total weight and all weights sum to the row count."""
    class_counts = dict(rows.groupBy("outcome").count().collect())
    weight = lit(None).cast("double")
    for outcome, n in class_counts.items():
        class_weight = sum(class_counts.values()) / (len(class_counts) * n)
        weight = when(col("outcome") == outcome, class_weight).otherwise(weight)
    return rows.withColumn("weight", weight)


def with_row_ids(rows: DataFrame, copies_per_task: int = COPIES_PER_TASK) -> DataFrame:
    """Add a ``row_id`` that depends only on the table's content, for files without ids.

    The id is a hash of the row and its index among its duplicates. Duplicates are counted and then
    regenerated in chunks, so that a very common row is not numbered by a single task.
    """
    columns = [quoted(name) for name in rows.columns]
    chunk_starts = sequence(lit(1), col("_copies"), lit(copies_per_task))
    copy_indices = sequence(
        "_first", least(col("_first") + (copies_per_task - 1), "_copies")
    )
    return (
        rows.groupBy(*columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_first", explode(chunk_starts))
        .hint("rebalance")
        .withColumn("_copy", explode(copy_indices))
        .select(xxhash64(*columns, "_copy").alias("row_id"), *columns)
    )


def _assign_split(units_df: DataFrame, sort_key: Column, train_share: float) -> Column:
    if not 0 < train_share < 1:
        raise InputError(
            f"The training share must lie between 0 and 1, not {train_share}"
        )

    def get_part_sizes(stratum_counts: dict[int, int]) -> dict[int, list[int]]:
        train_counts = {
            stratum: int(Fraction(str(train_share)) * n)
            for stratum, n in stratum_counts.items()
        }
        return {
            stratum: [n, stratum_counts[stratum] - n]
            for stratum, n in train_counts.items()
        }

    return when(
        _assign_stratified_parts(units_df, sort_key, lit(0), get_part_sizes) == 0,
        "train",
    ).otherwise("test")


def _assign_fold(units_df: DataFrame, sort_key: Column, folds: int) -> Column:
    def get_part_sizes(stratum_counts: dict[int, int]) -> dict[int, list[int]]:
        # Distribute each outcome's remainder round-robin, continuing where the previous outcome stopped.
        fold_sizes, offset = {}, 0
        for outcome, n in sorted(stratum_counts.items()):
            base_size, remainder = divmod(n, folds)
            fold_sizes[outcome] = [
                base_size + ((fold - offset) % folds < remainder)
                for fold in range(folds)
            ]
            offset += n
        return fold_sizes

    return _assign_stratified_parts(units_df, sort_key, col("outcome"), get_part_sizes)


def _random_sort_key(salt: str, seed: int) -> Column:
    # Hashing a single 64-bit value is a bijection, so distinct ids never collide.
    return xxhash64(lit(f"{salt}:{seed}"), col("row_id").cast("bigint"))


def _assign_stratified_parts(
    rows: DataFrame, sort_key: Column, stratum: Column, get_part_sizes: PartSizes
) -> Column:
    """Return each row's part index, splitting each stratum into the given sizes in ``sort_key`` order."""
    bucketed_df = rows.select(
        stratum.alias("stratum"),
        shiftright(sort_key, 64 - HISTOGRAM_BITS).alias("bucket"),
        sort_key.alias("order"),
    )
    # This collects at most 2**HISTOGRAM_BITS counts per stratum to the driver.
    histogram = sorted(bucketed_df.groupBy("stratum", "bucket").count().collect())
    boundaries = _locate_boundaries(histogram, get_part_sizes)
    if not boundaries:
        return lit(0)

    rank = (
        row_number().over(Window.partitionBy("stratum", "bucket").orderBy("order")) - 1
    )
    candidates_df = (
        bucketed_df.where(col("bucket").isin([bucket for _, bucket, _ in boundaries]))
        .withColumn("rank", rank)
        .where(col("rank").isin([rank for _, _, rank in boundaries]))
    )
    boundary_keys = {
        (row.stratum, row.bucket, row.rank): row.order
        for row in candidates_df.collect()
    }
    boundary_checks = [
        stratum.isin(boundary[0]) & (sort_key >= boundary_keys[boundary])
        for boundary in boundaries
    ]
    return sum(check.cast("int") for check in boundary_checks)


def _locate_boundaries(
    histogram: list[tuple[int, int, int]], get_part_sizes: PartSizes
) -> list[tuple[int, int, int]]:
    """Return the stratum, bucket and in-bucket rank at which each part after the first starts."""
    stratum_counts = Counter()
    for stratum, _, n in histogram:
        stratum_counts[stratum] += n
    part_starts = {
        stratum: list(accumulate(sizes))
        for stratum, sizes in get_part_sizes(stratum_counts).items()
    }
    boundaries, offsets = [], Counter()
    for stratum, bucket, n in histogram:
        ranks = [start - offsets[stratum] for start in part_starts[stratum]]
        boundaries += [(stratum, bucket, rank) for rank in ranks if 0 <= rank < n]
        offsets[stratum] += n
    return boundaries
