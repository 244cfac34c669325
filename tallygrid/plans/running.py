"""Running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallygrid.plans.barriers import block_filter_pushdown
from tallygrid.plans.scratch import materialize_with_metrics

_SAMPLES_PER_SLICE = 20


def running_totals(
    df: DataFrame,
    measures: Mapping[str, Column],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` columns for each named, non-null measure.

    ``running_<name>`` is the cumulative sum within the ``by`` group, including the current row.
    ``overall_<name>`` is the group total. ``order`` is ascending, and ties are summed in arbitrary
    order. Null keys form their own group.

    A plain window would process each group in a single task. Instead, rows are range-partitioned
    into balanced slices at sampled boundaries and shuffled once. Each slice is summed
    independently, and the few groups that span slices are offset by their sums in preceding slices.
    """
    sliced_df, num_slices = _assign_range_slices(df, order, by)
    slice_group_key = F.struct("_slice", *by).alias("_piece")
    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a slice's first and last groups can span slices, so this has at most two rows per slice.
    split_group_totals = (
        block_filter_pushdown(sliced_df, "_is_cut")
        .filter("_is_cut")
        .groupBy("_slice", *by)
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .coalesce(1)
        .select(
            slice_group_key,
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in measures
            ),
            *(
                F.sum(name).over(group_window).alias(f"_overall_{name}")
                for name in measures
            ),
        )
    )

    slice_window = Window.partitionBy(*by, "_slice").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cols = []
    for name, measure in measures.items():
        running = F.coalesce(f"_before_{name}", F.lit(0)) + F.sum(measure).over(
            running_window
        )
        overall = F.coalesce(f"_overall_{name}", F.sum(measure).over(full_window))
        total_cols += [
            running.alias(f"running_{name}"),
            overall.alias(f"overall_{name}"),
        ]
    # Slices are balanced, so each gets its own task. Hash partitioning could cause skew by sending
    # several slices of a group to the same partition.
    return (
        sliced_df.repartitionById(num_slices, "_slice")
        .select("*", slice_group_key)
        .join(F.broadcast(split_group_totals), "_piece", "left")
        .select(*df.columns, *total_cols)
    )


def _assign_range_slices(
    df: DataFrame, order: Sequence[Column | str], by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Assign each row a range ``_slice`` and return the DataFrame and the number of slices.

    The added ``_is_cut`` column flags rows whose group contains a slice boundary.
    """
    result_df, (num_rows,) = materialize_with_metrics(df, F.count("*"))
    group_key = F.struct(F.lit(0).alias("_all"), *by)
    sort_key = F.struct(group_key.alias("group"), F.struct(*order).alias("place"))

    sample_size = _SAMPLES_PER_SLICE * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_df = result_df.select(sort_key.alias("key")).sample(
        min(1.0, sample_size / max(1, num_rows)), 0
    )
    sampled_keys = (
        sample_df.orderBy("key")
        .limit(2 * sample_size)
        .select(F.to_json("key"))
        .collect()
    )
    json_boundaries = [
        key_json for (key_json,) in sampled_keys[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]
    boundaries_schema = ArrayType(sample_df.schema["key"].dataType)
    boundaries = F.sort_array(
        F.from_json(F.lit(f"[{','.join(json_boundaries)}]"), boundaries_schema)
    )

    # Binary search for the number of boundaries less than or equal to the sort key.
    result_df = result_df.withColumns({"_key": sort_key, "_slice": F.lit(0)})
    slice_id = F.col("_slice")
    for step in (
        1 << bit for bit in reversed(range(len(json_boundaries).bit_length()))
    ):
        reaches_boundary = F.get(boundaries, slice_id + step - 1) <= F.col("_key")
        result_df = result_df.withColumn(
            "_slice", F.when(reaches_boundary, slice_id + step).otherwise(slice_id)
        )
    is_split_group = group_key.isin(
        *(F.get(boundaries, index)["group"] for index in (slice_id - 1, slice_id))
    )
    return (
        result_df.withColumn("_is_cut", is_split_group).drop("_key"),
        len(json_boundaries) + 1,
    )
