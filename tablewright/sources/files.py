"""Read and write tables as Parquet and CSV datasets."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count
from pyspark.sql.types import StructType

from tablewright.functions.columns import named
from tablewright.session import concurrently
from tablewright.sources.definitions import Table

# Partition column for incrementally appended datasets.
LOAD_COLUMN = "load"

_WRITE_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Use RFC 4180 quoting for spreadsheet compatibility, and preserve whitespace and line breaks.
_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        # This defaults to NUL, which the reader would then drop from quoted fields.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    }
}


def table_path(data_dir: str, table: Table) -> str:
    """Return the table's path under ``data_dir``."""
    return f"{data_dir}/{dataset_name(table)}"


def dataset_name(table: Table) -> str:
    """Return the name of the table's Parquet file or directory."""
    return f"{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return load(spark, table_path(data_dir, table), table.schema).drop(LOAD_COLUMN)


def load(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a dataset written by :func:`save`. Missing Parquet columns are read as nulls."""
    return spark.read.load(
        path, file_format, schema, **_FORMAT_OPTIONS.get(file_format, {})
    )


def read_external_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read external files, detecting their columns and line endings. CSV values stay strings.

    CSV files are split across tasks unless a quoted field contains a line break.
    """
    options = dict(_FORMAT_OPTIONS.get(file_format, {}))
    if file_format == "csv":
        del options["lineSep"]
        has_unbalanced_quotes = regexp_count("value", lit('"')) % 2 == 1
        options["multiLine"] = (
            not spark.read.text(path).filter(has_unbalanced_quotes).isEmpty()
        )
    return spark.read.load(path, file_format, **options)


def save(
    rows: DataFrame, path: str, file_format: str = "parquet", by: str | None = None
) -> DataFrame:
    """Write rows to ``path`` in overwrite mode and return a DataFrame backed by the new files.

    ``by`` is an optional partition column.
    """
    output_df = _as_csv_cells(rows) if file_format == "csv" else rows
    writer = output_df.write.option(_WRITE_SUCCESS_MARKER, "true")
    writer.save(
        path, file_format, "overwrite", by, **_FORMAT_OPTIONS.get(file_format, {})
    )
    return load(rows.sparkSession, path, rows.schema, file_format)


def _as_csv_cells(df: DataFrame) -> DataFrame:
    """Cast timestamps to strings; a format pattern adds ``.000000``, which spreadsheets misread."""
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns(
        {name: named(name).cast("string") for name in timestamp_columns}
    )


def save_all(
    datasets: Mapping[str, DataFrame], out_dir: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Save datasets concurrently, each to ``<out_dir>/<name>``."""
    spark = next(iter(datasets.values())).sparkSession
    writes = [
        partial(save, df, f"{out_dir}/{name}", file_format)
        for name, df in datasets.items()
    ]
    return dict(zip(datasets, concurrently(spark, writes)))


def save_tables(
    tables: Mapping[Table, DataFrame], data_dir: str
) -> dict[Table, DataFrame]:
    """Save tables to ``data_dir`` in the layout that :func:`read_table` expects."""
    saved_dfs = save_all(
        {dataset_name(table): df for table, df in tables.items()}, data_dir
    )
    return dict(zip(tables, saved_dfs.values()))


def append_idempotently(rows: DataFrame, path: str, load_id: str | int) -> DataFrame:
    """Append rows to a dataset as the partition ``load=<load_id>``, and return that partition.

    Rerunning a load overwrites its own partition, so retries don't create duplicates.
    """
    return save(rows, f"{path}/{LOAD_COLUMN}={load_id}")


def replace_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite only the partitions present in ``rows``. Old data stays until the write commits."""
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partition_column
    )


def publish(rows: DataFrame, path: str) -> None:
    """Replace a dataset that may have active readers via its single partition, ``load=current``."""
    replace_partitions(rows.withColumn(LOAD_COLUMN, lit("current")), path, LOAD_COLUMN)


def partition_values(
    spark: SparkSession, path: str, partition_column: str
) -> list[str]:
    """Return the dataset's partition values, or an empty list if the dataset doesn't exist."""
    fs, fs_path = hadoop_path(spark, path)
    statuses = fs.listStatus(fs_path) if fs.exists(fs_path) else []
    name_parts = (status.getPath().getName().partition("=") for status in statuses)
    return [value for name, _, value in name_parts if name == partition_column]


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{path}/_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, fs_path = hadoop_path(spark, path)
    return fs.exists(fs_path)


def validate_output_paths(
    spark: SparkSession, source: str, targets: Iterable[str]
) -> None:
    """Raise ValueError if a target is the source, which Spark would clear before reading."""

    def qualify_path(path: str) -> str:
        fs, fs_path = hadoop_path(spark, path)
        return fs.makeQualified(fs_path).toString()

    if qualify_path(source) in map(qualify_path, targets):
        raise ValueError(f"The job would overwrite its input {source}")


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path
