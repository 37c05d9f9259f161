"""File formats: delimited text, Parquet and saved JSON documents.

CSV defaults lose data (the writer trims spaces and escapes quotes with a backslash),
so these helpers set the options that make a table survive a round trip: quotes are
doubled, spaces kept, embedded line breaks read back, dates written as YYYY-MM-DD.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Delimited file types and the separators they default to.
FILE_TYPES = {"csv": ",", "txt": "|"}

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def check_file_type(file_type: str) -> str:
    if file_type not in FILE_TYPES:
        raise ValueError(f"unsupported file type {file_type!r}: use one of {sorted(FILE_TYPES)}")
    return FILE_TYPES[file_type]


def write_csv_table(df: DataFrame, folder: str, sep: str = ",") -> None:
    """Write a table as CSV with a header line; NULL is an empty field."""
    df.write.mode("errorifexists").options(**_CSV_OPTIONS).option("sep", sep).csv(folder)


def read_csv_table(spark: SparkSession, folder: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Read back a CSV folder written by ``write_csv_table`` with the table's schema."""
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("sep", sep)
        .option("multiLine", "true")
        .schema(schema)
        .csv(folder)
    )


def scan_delimited(spark: SparkSession, path: str, file_type: str = "csv", sep: str | None = None) -> DataFrame:
    """Read a delimited text file with a header line, detecting column types.

    ``file_type`` is ``csv`` or ``txt`` (anything else is refused); ``sep`` defaults to
    the type's separator. Quoted separators, quotes, line breaks and outer spaces inside
    fields survive; an empty field reads as NULL; integer columns become 64-bit.
    """
    default_sep = check_file_type(file_type)
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("sep", sep or default_sep)
        .option("multiLine", "true")
        .option("inferSchema", "true")
        .option("preferDate", "false")
        .csv(path)
        .transform(_widen_ints)
    )


def _widen_ints(df: DataFrame) -> DataFrame:
    """Detected integer columns as 64-bit integers."""
    return df.select(
        *[
            F.col(f"`{f.name}`").cast("bigint").alias(f.name)
            if f.dataType.typeName() in ("integer", "short", "byte")
            else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def convert_to_parquet(
    spark: SparkSession, source: str, target: str, file_type: str = "csv", sep: str | None = None
) -> DataFrame:
    """Convert a delimited text file to zstd-compressed Parquet and read the result back.

    Unknown file types are refused; any failure raises.
    """
    df = scan_delimited(spark, source, file_type, sep)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(target)
    return spark.read.parquet(target)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder as stored; column names (spaces included) are kept."""
    return spark.read.parquet(path)


# Fields of a saved statement document that ``scan_statement_documents`` reads.
STATEMENT_DOCUMENT = (
    "symbol string, quarterlyReports array<struct<fiscalDateEnding:string,reportedCurrency:string>>"
)


def scan_statement_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of saved, pretty-printed statement documents, one row per file.

    Each file is one multi-line JSON document named ``<doc_id>.json``. The whole folder
    is read in one scan; fields a document lacks are NULL.
    """
    docs = spark.read.schema(STATEMENT_DOCUMENT).option("multiLine", "true").json(folder)
    name = F.element_at(F.split(F.col("_metadata.file_name"), r"\."), 1)
    return docs.select(name.cast("bigint").alias("doc_id"), "symbol", "quarterlyReports")
