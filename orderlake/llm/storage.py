"""Tables and files that a job keeps in the cluster's shared work folder."""

from __future__ import annotations

from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_run_folder


def kept(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared work folder and reads it back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered_rows(df: DataFrame, numbers: DataFrame, number: str, most: int = 20_000) -> DataFrame:
    """The rows of ``df`` whose ``number`` is in the column of that name in ``numbers``; numbers come from ``monotonically_increasing_id``.

    These are dense, so a bit for each is broadcast, in up to ``most`` bitmaps of 4 KB, and rows stay where they are. Only beyond that are they joined.
    """
    bits = numbers.groupBy(F.bitmap_bucket_number(number).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("_bits"))
    if bits.limit(most + 1).count() > most:
        return df.join(numbers, number, "left_semi")
    at = F.bitmap_bit_position(number)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    bit = F.call_function("shiftright", byte, (at % 8).cast("int")).bitwiseAND(1)
    return df.join(F.broadcast(bits), F.bitmap_bucket_number(df[number]) == F.col("_bucket")).where(bit == 1).select(*df.columns)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new shared folder for files that tasks write themselves."""
    path = new_run_folder(spark, name)
    where, inner = file_system(path)
    where.create_dir(inner, recursive=True)
    return path


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (a URI or an absolute local path) and the path in it."""
    return fs.FileSystem.from_uri(arrow_name(path))


def arrow_name(path: str) -> str:
    """Arrow's name of a folder that Spark names ``path``: Hadoop has own names for S3 and leaves out empty hosts."""
    scheme, colon, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        return f"s3:{rest}"
    if scheme == "file" and not rest.startswith("//"):
        return f"file://{rest}"
    return path


def renamed_back(df: DataFrame, names: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(df)``, which may add and drop columns called ``names``, with the columns of these names that ``df`` has itself."""
    own = {c: f"_own_{c}" for c in df.columns if c.lower() in names}
    return step(df.withColumnsRenamed(own)).drop(*names).withColumnsRenamed({hidden: c for c, hidden in own.items()}).select(*df.columns)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without columns that would clash with ``names``, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[c] for c in df.columns if c.lower() not in taken])
