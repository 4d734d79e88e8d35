"""Fixed schemas, readers and writers for the seven schedule tables.

Every input is read with a fixed ``StructType``: the columns a job needs are
selected by name and cast to the declared type, so a job never depends on the
types a particular extract happened to carry. Only the selected columns reach
the Parquet scan (``ReadSchema`` in the plan), and filters written later are
pushed down by Catalyst.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WBS_SCHEMA = _schema(
    ("project_code", LongType()),
    ("wbs_code", LongType()),
    ("upper_wbs_code", LongType()),
    ("wbs_short_name", StringType()),
    ("wbs_name", StringType()),
    ("project_node_flag", StringType()),
)

TASK_SCHEMA = _schema(
    ("project_code", LongType()),
    ("task_code_1", LongType()),
    ("wbs_code", LongType()),
    ("task_code", StringType()),
    ("task_name", StringType()),
    ("task_type", StringType()),
    ("target_begin_date", DateType()),
    ("target_end_date", DateType()),
    ("act_begin_date", StringType()),
    ("act_end_date", DateType()),
    ("early_end_date", DateType()),
    ("expect_end_date", DateType()),
    ("total_float_hr_count", DoubleType()),
    ("clndr_code", LongType()),
    ("update_date", TimestampType()),
)

CALENDAR_SCHEMA = _schema(
    ("clndr_code", LongType()),
    ("clndr_name", StringType()),
    ("day_hr_count", DoubleType()),
)

ORG_UNIT_SCHEMA = _schema(
    ("obs_code", DoubleType()),
    ("upper_obs_code", DoubleType()),
    ("number_seq", DoubleType()),
    ("obs_name", StringType()),
)

ORG_PROJECT_SCHEMA = _schema(
    ("obs_code", DoubleType()),
    ("project_code", StringType()),
    ("wbs_code", DoubleType()),
)

SITE_SCHEMA = _schema(
    ("site_code", StringType()),
    ("site_name", StringType()),
    ("region_name", StringType()),
)

REGISTER_SCHEMA = _schema(
    ("project_code", LongType()),
    ("project_name", StringType()),
    ("add_date", DateType()),
    ("creation_date", DateType()),
    ("update_date", DateType()),
)

SCHEMAS: dict[str, StructType] = {
    "wbs": WBS_SCHEMA,
    "task": TASK_SCHEMA,
    "calendar": CALENDAR_SCHEMA,
    "org_unit": ORG_UNIT_SCHEMA,
    "org_project": ORG_PROJECT_SCHEMA,
    "site": SITE_SCHEMA,
    "register": REGISTER_SCHEMA,
}

# File names of the raw extracts inside a table folder.
TABLE_FILES: dict[str, str] = {
    "wbs": "project_wbs.parquet",
    "task": "project_task.parquet",
    "calendar": "work_calendar.parquet",
    "org_unit": "org_unit.parquet",
    "org_project": "org_project.parquet",
    "site": "site_master.parquet",
    "register": "project_register.parquet",
}


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the declared types.

    Casting goes through ``try_cast`` so a malformed value becomes NULL in both
    ANSI and non-ANSI sessions instead of failing the job.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in present:
            raise ValueError(f"input lacks column {field.name!r}")
        c = F.col(field.name)
        if present[field.name] != field.dataType:
            c = c.try_cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a whole Parquet table and conform it to ``schema``."""
    return conform(spark.read.parquet(path), schema)


def read_table_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Read a Parquet folder as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path of ``path`` and the file system that holds it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    place, system = _file_system(spark, path)
    return system.exists(place)


def is_file(spark: SparkSession, path: str) -> bool:
    place, system = _file_system(spark, path)
    return system.exists(place) and system.getFileStatus(place).isFile()


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching ``pattern`` whose write came to its end."""
    marks, system = _file_system(spark, f"{pattern}/_SUCCESS")
    return [f.getPath().getParent().toString() for f in system.globStatus(marks) or []]


def compressed(df: DataFrame) -> DataFrameWriter:
    """The writer of stored tables: slower to write than Spark's default compression, but clearly smaller."""
    return df.write.option("compression", "zstd")


def write_version(df: DataFrame, target: str) -> str:
    """Store ``df`` as the newest version of the table in the folder ``target`` and return its path.

    Each version has a folder of its own, so a reader of an earlier one is not disturbed, and a
    write that stops halfway changes nothing. Old versions stay until their owner removes them.
    """
    path = f"{target.rstrip('/')}/version={time.time_ns():020d}"
    compressed(df).parquet(path)
    return path


def newest_version(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete version of the table that ``write_version`` keeps in ``target``."""
    done = complete_folders(spark, f"{target.rstrip('/')}/version=*")
    if not done:
        raise FileNotFoundError(f"no stored version of a table in {target}")
    return spark.read.parquet(max(done))


def write_bucketed(df: DataFrame, path: str, keys: list[str], buckets: int) -> DataFrame:
    """Store ``df`` under ``path`` in ``buckets`` files by the hash of ``keys``, sorted by them, and return the table.

    Joins with a table bucketed alike and aggregations by these keys need no shuffle.
    Choose keys that no value dominates: a project and a node rather than a project alone."""
    name = f"bucketed_{uuid.uuid4().hex}"
    dealt = df.repartition(buckets, *keys)  # one file for each bucket
    compressed(dealt).format("parquet").option("path", path).bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)
    return df.sparkSession.table(name)


def open_bucketed(spark: SparkSession, path: str, keys: list[str], buckets: int) -> DataFrame:
    """The table that ``write_bucketed`` stored under ``path``, for a session that doesn't know it yet."""
    name, by = f"bucketed_{uuid.uuid4().hex}", ", ".join(f"`{k}`" for k in keys)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    place = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(name)


@dataclass(frozen=True)
class ScheduleTables:
    """The seven raw inputs of the schedule jobs, already conformed."""

    wbs: DataFrame
    task: DataFrame
    calendar: DataFrame
    org_unit: DataFrame
    org_project: DataFrame
    site: DataFrame
    register: DataFrame

    def replace(self, **frames: DataFrame) -> "ScheduleTables":
        values = {name: getattr(self, name) for name in SCHEMAS}
        values.update(frames)
        return ScheduleTables(**values)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{TABLE_FILES[name]}"


def load_tables(spark: SparkSession, base_dir: str) -> ScheduleTables:
    """Bind the seven tables found in ``base_dir`` (lazily; nothing is read yet)."""
    return ScheduleTables(
        **{name: read_table(spark, table_path(base_dir, name), SCHEMAS[name]) for name in SCHEMAS}
    )
