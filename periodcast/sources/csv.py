"""CSV reader and writer for feed tables.

Files carry a header row; nulls are empty fields, timestamps ISO text with zone, and quotes
within quoted values doubled.
Writes always replace the target's earlier contents. The writer is parallel by default;
``single_file=True`` coalesces to one task so the target holds one data file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
#: A quote within a quoted value is doubled, and a backslash is an ordinary sign.
QUOTING = {"quote": '"', "escape": '"'}


def quoted(name: str) -> Column:
    """The column of exactly this name, whatever signs are in it."""
    return F.col("`" + name.replace("`", "``") + "`")


def read_feed_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, multiline: bool = False
) -> DataFrame:
    """Read a folder or file of CSV with a header.

    With ``schema``, columns are found by their names in the header, whatever their order, and
    take its types; one that the header lacks is null, and further columns follow as text. Text
    that does not fit its type is null. Without ``schema`` the types are inferred from the text
    (an extra pass over the data): integers, doubles, dates and timestamps, anything else or an
    all-empty column as string. Blanks around values are kept. ``multiline`` allows quoted values
    spanning lines, at the cost of reading each file in one task.
    """
    reader = (
        spark.read.options(header=True, **QUOTING)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multiline)
    )
    if schema is None:
        return reader.option("inferSchema", True).option("preferDate", True).csv(path)
    text = reader.csv(path)

    def typed(name: str, kind: DataType) -> Column:
        if name not in text.columns:
            return F.lit(None).cast(kind).alias(name)
        return quoted(name).try_cast(kind).alias(name)

    further = [quoted(name) for name in text.columns if name not in schema.names]
    return text.select(*[typed(field.name, field.dataType) for field in schema], *further)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV file or folder in the order of its header."""
    return spark.read.options(header=True, **QUOTING).csv(path).columns


def write_csv(df: DataFrame, path: str, single_file: bool = False, num_files: int | None = None) -> None:
    """Write ``df`` as CSV with a header to folder ``path``, replacing earlier contents.

    The target is always a folder so the write works on any Hadoop file system. With
    ``single_file`` it holds exactly one part file; ``num_files`` repartitions to that many.
    Blanks around values are written as they are, so labels such as 'Month ' survive.
    """
    out = df
    if single_file:
        out = df.coalesce(1)
    elif num_files is not None:
        out = df.repartition(num_files)
    (
        out.write.mode("overwrite")
        .options(header=True, **QUOTING)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def in_single_lines(df: DataFrame) -> DataFrame:
    """Write each line break in a text column as a blank, so that every row is one line of CSV.

    Such files are read in parallel, without ``multiline``.
    """
    return df.withColumns(
        {f.name: F.translate(quoted(f.name), "\n\r", "  ") for f in df.schema if f.dataType.typeName() == "string"}
    )


def empty_text_as_null(df: DataFrame) -> DataFrame:
    """Read empty text fields as null in every string column, as CSV cannot tell them apart
    reliably across readers."""
    return df.withColumns(
        {f.name: F.when(quoted(f.name) != F.lit(""), quoted(f.name)) for f in df.schema.fields if f.dataType.typeName() == "string"}
    )
