"""Cluster a versioned table on two columns so that a lookup on either one can skip most files.

Rows are split into equal-sized slices by the first column, then into equal-sized files by the second (Leutenegger et
al., "STR: a simple and efficient algorithm for R-tree packing", ICDE 1997). With N files, a value falls within the
min/max range of about sqrt(N) of them. Ties are broken randomly, so a frequent value spans several files instead of
producing one oversized file.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.sources import files
from footfall.sources.scratch import materialize
from footfall.sources.tables import is_write_complete, read_table, write_table
from footfall.sources.versions import Version, VersionedTable

# Rows sampled per file to estimate split points. These affect only the file layout, never the table contents.
_SAMPLE_PER_FILE = 200


def cluster_table(
    table: VersionedTable, first_col: str, second_col: str, max_files: int
) -> Version:
    """Rewrite an unpartitioned table as a new version clustered into at most ``max_files`` files."""
    current_version = table.resolve(None)
    if current_version.partition_by or max_files < 1:
        raise ValueError(
            "clustering needs at least one file and a table without partition folders"
        )
    rows = table.read(current_version)
    num_slices = isqrt(max_files)
    cells_per_slice = max_files // num_slices

    def with_sort_keys(df: DataFrame) -> DataFrame:
        salted = df.withColumn(
            "_lot", F.xxhash64(F.monotonically_increasing_id())
        ).withColumn("_cell", F.lit(0))
        return salted.withColumns(
            {
                "_across": F.struct(first_col, second_col, "_lot"),
                "_along": F.struct(second_col, first_col, "_lot"),
            }
        )

    fraction = min(1.0, _SAMPLE_PER_FILE * max_files / max(rows.count(), 1))
    sample, bucketed = materialize(
        with_sort_keys(rows.sample(fraction, seed=0))
    ), with_sort_keys(rows)
    for sort_key, num_buckets in (("_across", num_slices), ("_along", cells_per_slice)):
        split_points = F.broadcast(
            materialize(_compute_split_points(sample, sort_key, num_buckets))
        )
        sample, bucketed = (
            _split_cells(df, split_points, sort_key, num_buckets)
            for df in (sample, bucketed)
        )

    clustered = bucketed.select(*rows.columns, "_cell").repartitionById(
        num_slices * cells_per_slice, "_cell"
    )
    new_version = table.write(
        clustered.sortWithinPartitions(first_col, second_col).drop("_cell"),
        loads=current_version.loads,
    )
    for column in (first_col, second_col):
        get_file_ranges(table, column)
    return new_version


def with_data_file(rows: DataFrame) -> DataFrame:
    """Add each row's source file name as ``data_file``. ``rows`` must come from a file scan."""
    return rows.withColumn("data_file", F.col("_metadata.file_name"))


def get_file_ranges(table: VersionedTable, column: str) -> DataFrame:
    """Return the min (``least``) and max (``greatest``) of ``column`` for each ``data_file`` in the current version.

    The statistics are computed once per list of data directories and stored with the table.
    """
    version = table.resolve(None)
    stats_path = files.join(
        table.location, "ranges", files.digest(column, *version.folders)
    )
    if not is_write_complete(table.spark, stats_path):
        bounds = [F.min(column).alias("least"), F.max(column).alias("greatest")]
        write_table(
            with_data_file(table.read(version)).groupBy("data_file").agg(*bounds),
            stats_path,
        )
    return read_table(table.spark, stats_path)


def read_with_file_skipping(
    table: VersionedTable, column: str, value: Column
) -> DataFrame:
    """Read the current rows where ``column`` equals ``value``, skipping files whose min/max range excludes it."""
    candidate_files = (
        get_file_ranges(table, column)
        .filter(value.between(F.col("least"), F.col("greatest")))
        .collect()
    )
    is_candidate_file = F.col("_metadata.file_name").isin(
        [row.data_file for row in candidate_files]
    )
    return table.read().filter(is_candidate_file & (F.col(column) == value))


def _compute_split_points(
    sample: DataFrame, sort_key: str, num_buckets: int
) -> DataFrame:
    """Compute the ``sort_key`` values that split each cell into ``num_buckets`` equal-sized buckets."""
    bucket = F.ntile(num_buckets).over(Window.partitionBy("_cell").orderBy(sort_key))
    lower_bounds = (
        sample.withColumn("_part", bucket)
        .groupBy("_cell", "_part")
        .agg(F.min(sort_key).alias("start"))
    )
    return lower_bounds.groupBy("_cell").agg(
        F.collect_list(F.when(F.col("_part") > 1, F.col("start"))).alias("_cuts")
    )


def _split_cells(
    rows: DataFrame, split_points: DataFrame, sort_key: str, num_buckets: int
) -> DataFrame:
    bucket = F.coalesce(
        F.array_size(
            F.filter("_cuts", lambda split_point: split_point <= F.col(sort_key))
        ),
        F.lit(0),
    )
    return (
        rows.join(split_points, "_cell", "left")
        .withColumn("_cell", F.col("_cell") * num_buckets + bucket)
        .drop("_cuts")
    )
