"""Reading landed tables and reading and writing JSON Lines datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.schemas import LANDED


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed Parquet table ``<root>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in LANDED:
        reader = reader.schema(LANDED[name])
    return reader.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan JSON Lines; the schema is inferred (an extra pass) only when none is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_jsonl(df: DataFrame, path: str) -> int:
    """Replace the dataset at ``path`` with UTF-8 JSON Lines and return the number of rows written.

    The count is observed while writing, so the data is computed once. Null fields are written as
    ``null`` so that every line carries every column.
    """
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("encoding", "UTF-8").json(path))
    return int(obs.get["rows"])


def _file_system(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything lies at ``path``, in whatever file system it names."""
    files, place = _file_system(spark, path)
    return files.exists(place)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies directly in a folder; none if there is no such folder."""
    files, place = _file_system(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(place)] if files.exists(place) else []


def full_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, so that two names of one place are equal."""
    files, place = _file_system(spark, path)
    return files.makeQualified(place).toString()
