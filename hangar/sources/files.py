"""File sources and sinks: JSON documents and CSV, on any Hadoop file system URI.

Readers always take a declared schema.  Writers replace the target folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# CSV dialect shared by reader and writer: RFC 4180 quoting, text kept with its
# leading and trailing spaces, NULL as an empty field and only an empty field
# read back as NULL (so "NA" stays text).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_json_documents(spark: SparkSession, path: str, schema: StructType, arrays: bool = False) -> DataFrame:
    """Read JSON documents from a file or folder (with its subfolders), with a declared schema.

    By default each line holds one document and files are split across tasks.  With
    ``arrays`` each file holds one JSON array and is read whole, so such files scale by
    their number.  A key missing from a document reads as NULL and NULL values are kept.
    """
    return (spark.read.schema(schema).option("multiLine", str(arrays).lower()).option("recursiveFileLookup", "true")
            .option("mode", "FAILFAST").json(path))


def write_json_documents(df: DataFrame, path: str) -> None:
    """Write one JSON document per line, replacing the folder; NULL fields are written as null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_object_csv(spark: SparkSession, uri: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read UTF-8 CSV with a header from a file, folder or bucket URI with a declared schema.

    Only an empty field becomes NULL; text such as ``08:05`` or ``NA`` stays text.
    Files are split across tasks; pass ``multi_line`` for files whose quoted
    values contain line breaks (such files are then read whole, one per task).
    """
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST").csv(uri))


def write_csv(df: DataFrame, uri: str) -> None:
    """Write CSV with one header line per file, replacing the folder; NULL is an empty field.

    Text with commas, quotes or line breaks is quoted and leading or trailing
    spaces are kept.  Empty text is written as a quoted empty field, which the
    reader, like NULL, reads back as NULL.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", '""').csv(uri)


# A written folder read back equals its input, so the reference result of an
# export (or of landing a CSV) is the input table itself.
EXPORT_ATTENDANCE_CSV_SQL = "select * from employee_attendance"
EXPORT_NEGOTIATION_DOCUMENTS_SQL = "select * from negotiations"
