"""Parquet sources: dataset snapshot files.

Snapshot files carry the person record's fields as top-level columns. A
column may be missing from a file or stored with another type; such a field
reads as missing (see :class:`segmentry.operators.identity.StructRecord`).
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmentry.operators.identity import StructRecord

LINEAGE = ("dataset_id", "snapshot_id", "file", "row_index")

# Flattened record columns: output name and path in the record.
FLAT_FIELDS = [
    ("birthdate", ("birthdate",)),
    ("country", ("iso_3166_1_country",)),
    ("gender", ("hl7_gender", "gender")),
    ("given_name", ("person_name", "given_name")),
    ("family_name", ("person_name", "family_name")),
    ("uid_type", ("unique_id", "type")),
    ("uid_value", ("unique_id", "value")),
    ("hemail_type", ("hashed_email", "type")),
    ("hemail_value", ("hashed_email", "value")),
    ("sha256_email", ("sha256_hashed_email", "value")),
    ("mobile_id", ("mobile_id_unique_identifier", "value")),
    ("android_id", ("android_advertising_id", "value")),
    ("apple_idfa", ("apple_idfa", "value")),
]


def scan_parquet(rows: DataFrame) -> DataFrame:
    """Flatten snapshot rows: lineage, then each record field unchanged."""
    rec = StructRecord(rows.schema)
    out: list[Column] = [F.col(c) for c in LINEAGE]
    flat = {name: rec.string(*path).alias(name) for name, path in FLAT_FIELDS}
    year_type = rec._find(("birth_year",))
    year = (F.col("birth_year").cast("bigint") if isinstance(year_type, (T.LongType, T.IntegerType))
            else rec.integral("birth_year"))
    out.append(flat.pop("birthdate"))
    out.append(year.alias("birth_year"))
    out.extend(flat.values())
    return rows.select(*out)


def _with_lineage(df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    return (df.withColumn("path", path).withColumn("file", F.regexp_extract(path, r"([^/]+)$", 1))
            .withColumn("row_index", F.col("_metadata.row_index")))


def read_snapshot_files(spark: SparkSession, paths: list[str] | str) -> list[DataFrame]:
    """Read snapshot Parquet files with their lineage, one frame per schema.

    Files of a snapshot may disagree on columns. They are grouped by their own schema,
    whose footers are read in tasks, and each group is one scan; callers
    normalise each frame (see :func:`segmentry.operators.identity.normalize_struct_members`)
    and union the results. Every frame carries the full ``path``, the name ``file`` and ``row_index``
    (the row's 0-based position in its file).
    """
    files = _list_files(spark, [paths] if isinstance(paths, str) else list(paths))
    if not files:
        return []

    def schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch.column("path").to_pylist():
                system, name = FileSystem.from_uri(quote(path, safe="/:@"))
                with system.open_input_file(name) as file:
                    found.append(str(parquet.read_schema(file).remove_metadata()))
            yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(found, pa.string())], names=["path", "columns"])

    tasks = min(len(files), 10 * spark.sparkContext.defaultParallelism)
    listed = spark.createDataFrame([(f,) for f in files], "path string").repartition(tasks)
    groups = listed.mapInArrow(schemas, "path string, columns string").groupBy("columns").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    return [_with_lineage(spark.read.parquet(*group.paths)) for group in groups.orderBy("columns").collect()]


def _list_files(spark: SparkSession, paths: list[str]) -> list[str]:
    """Parquet data files under the given files or folders."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        it = fs.listFiles(path, True)
        while it.hasNext():
            name = it.next().getPath()
            base = name.getName()
            if base.endswith(".parquet") and not base.startswith(("_", ".")):
                text = name.toString()
                out.append("file://" + text.removeprefix("file:") if text.startswith("file:/") and not text.startswith("file://") else text)
    return sorted(out)
