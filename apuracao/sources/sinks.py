"""CSV outputs and restartable staging areas.

Each result is one comma-separated UTF-8 file with one header line.  Spark
writes the rows in parts; the file system then copies the parts, in order,
behind the header.  Rows pass neither Python nor one task.
"""

from __future__ import annotations

import csv
import hashlib
import io
import uuid

from pyspark.sql import DataFrame, SparkSession

from apuracao.session import ensure_checkpoint_dir


BYTE_ORDER_MARK = "\ufeff"


def write_csv(df: DataFrame, path: str, bom: bool = False,
              headers: list[str] | None = None) -> str:
    """Writes ``df`` as the one CSV file ``path``, replacing it, and returns the path.

    ``headers`` renames the columns for the file only; ``bom`` begins it with a
    byte-order mark.  Values are written as they are: quotes escaped by
    doubling, no trimming.  The rows of a sorted ``df`` keep their order.
    """
    first = io.StringIO()
    csv.writer(first, lineterminator="\n").writerow(headers or df.columns)
    parts = f"{path}.parts-{uuid.uuid4().hex}"
    (df.write.option("header", False).option("sep", ",").option("encoding", "UTF-8")
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(parts))
    join_parts(df.sparkSession, parts, path, (BYTE_ORDER_MARK * bom + first.getvalue()).encode())
    return path


def join_parts(spark: SparkSession, parts: str, path: str, first: bytes = b"") -> None:
    """Joins the part files that this run wrote to ``parts`` into the file ``path``, after ``first``, and deletes them."""
    fs, folder = _fs(spark, parts)
    copy = spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes
    out = fs.create(_fs(spark, path)[1], True)
    try:
        out.write(bytearray(first))
        for part in sorted((s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")),
                           key=lambda p: p.getName()):
            source = fs.open(part)
            copy(source, out, 1 << 16, False)
            source.close()
    finally:
        out.close()
    fs.delete(folder, True)


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs inside the session's checkpoint folder."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/outputs/{label}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def first_line(spark: SparkSession, path: str) -> str:
    """First line of a UTF-8 text file, a byte-order mark included (Spark's own readers drop it)."""
    fs, p = _fs(spark, path)
    java = spark.sparkContext._jvm.java.io
    reader = java.BufferedReader(java.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def input_key(df: DataFrame) -> str:
    """A name for the files that ``df`` reads: it changes when one is added, removed or rewritten."""
    states = [(f, *_fs(df.sparkSession, f)) for f in sorted(df.inputFiles())]
    marks = [f"{f} {fs.getFileStatus(p).getLen()} {fs.getFileStatus(p).getModificationTime()}" for f, fs, p in states]
    return hashlib.sha256("\n".join(marks).encode()).hexdigest()[:16]
