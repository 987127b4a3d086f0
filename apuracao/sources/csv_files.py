"""Generic reading of ``;``-separated, Latin-1 delimited files with a header.

Every column is read as text under its header name and then cast by name, so
a file whose columns come in another order is never read by position.  A value
that doesn't fit its column's type fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apuracao.sources.delivered import HEADER_NAMES


def scan_csv(spark: SparkSession, paths: list[str] | str, sep: str = ";",
             encoding: str = "ISO-8859-1", columns: list[str] | None = None,
             types: dict[str, str] | None = None) -> DataFrame:
    """Reads delimited files with a header, all as text, then selects and casts by name.

    Files passed together must share one header layout (read layouts apart,
    then ``unionByName``).  Known header spellings become the standard names;
    ``columns`` keeps those columns (a missing one raises ``KeyError``);
    ``types`` casts by name, and a value that does not parse stops the job with
    an error naming it.  ``source_file`` carries each row's file path.
    """
    df = (spark.read.option("header", True).option("sep", sep).option("encoding", encoding)
          .option("quote", '"').option("escape", '"').option("inferSchema", False)
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("enforceSchema", False).csv(paths))
    df = df.withColumn("source_file", F.col("_metadata.file_path"))
    known = {c: HEADER_NAMES[c] for c in df.columns if HEADER_NAMES.get(c, c) not in df.columns}
    df = df.withColumnsRenamed(known)
    if columns is not None:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise KeyError(f"columns missing from the files: {missing}")
        df = df.select(*columns, "source_file")
    for name, kind in (types or {}).items():
        value = F.expr(f"try_cast(`{name}` AS {kind})")
        wrong = F.raise_error(F.concat(F.lit(f"{name} is not of type {kind}: "), F.col(name)))
        df = df.withColumn(name, F.when(value.isNull() & F.col(name).isNotNull(), wrong).otherwise(value))
    return df


def scan_csv_glob(spark: SparkSession, folder: str, pattern: str, exclude_suffix: str | None = None,
                  **options) -> DataFrame:
    """Every file of ``folder`` matching ``pattern``, minus names ending in ``exclude_suffix``."""
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    fs = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    paths = sorted(str(s.getPath().toString()) for s in (fs.globStatus(glob) or []))
    if exclude_suffix:
        paths = [p for p in paths if not p.endswith(exclude_suffix)]
    if not paths:
        raise FileNotFoundError(f"no file matches {folder}/{pattern}")
    return scan_csv(spark, paths, **options)
