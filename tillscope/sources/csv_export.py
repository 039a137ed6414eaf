"""Lossless reader and writer for the CSV dialect used by database exports.

Quotes are escaped by doubling, a null is an empty field and an empty string is `""`. Records end
with CRLF or LF. Files with a `.gz` extension are gzip-compressed.

With a two-character line separator, Spark's CSV reader and writer also rewrite newlines embedded in
values. To avoid this, records are written as plain text and parsed with a one-character separator.
"""

import uuid
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillscope.sources.files import Location

CRLF = "\r\n"

_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": True,
    "dateFormat": "yyyy-MM-dd",
    "enableDateTimeParsingFallback": False,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "columnNameOfCorruptRecord": "_malformed",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_MIN_ROWS_PER_FILE = 50_000
_MAX_ROWS_PER_FILE = 2_000_000
_MAX_HEADER_BYTES = 4096


def _format_field(field: StructField) -> Column:
    text = col(field.name).cast("string")
    if isinstance(field.dataType, StringType):
        text = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return coalesce(text, lit(""))


def write_csv(
    df: DataFrame, path: str, line_sep: str = CRLF, gzip: bool = False
) -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header.

    Multiline CSV is not splittable, so rows per file are capped to give each core a file to read.
    Compressing with `gzip` therefore does not reduce read parallelism.
    """
    spark = df.sparkSession
    row_count = df.count()
    header = ",".join(df.columns)
    rows_per_core = row_count // spark.sparkContext.defaultParallelism + 1
    rows_per_file = min(max(rows_per_core, _MIN_ROWS_PER_FILE), _MAX_ROWS_PER_FILE)
    # The lower 33 bits of the ID are the row index within a partition. `coalesce` merges no
    # partitions here, but stops Spark from assigning IDs to a local relation before distributing it.
    df = df.coalesce(2**31 - 1)
    is_first_in_file = monotonically_increasing_id() % 2**33 % rows_per_file == 0
    record = concat_ws(",", *map(_format_field, df.schema))
    lines_df = df.select(concat_ws(line_sep, when(is_first_in_file, header), record))
    if not row_count:
        lines_df = spark.range(1, numPartitions=1).select(lit(header))
    writer = lines_df.toDF("line").write.options(
        maxRecordsPerFile=rows_per_file, **(_GZIP_OPTIONS if gzip else {})
    )
    writer.text(path, lineSep=line_sep)


def _read_leading_bytes(file: Location) -> bytes:
    head = file.read_bytes(0, _MAX_HEADER_BYTES)
    if str(file).endswith(".gz"):
        return zlib.decompressobj(wbits=zlib.MAX_WBITS | 16).decompress(
            head, _MAX_HEADER_BYTES
        )
    return head


def _has_crlf_line_endings(spark: SparkSession, path: str) -> bool:
    heads = map(_read_leading_bytes, Location(spark, path).outer_files())
    for head in filter(None, heads):
        return head.partition(b"\n")[0].endswith(b"\r")
    raise FileNotFoundError(f"{path} has no file with a header")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export whose first column is an ID. Fail on a header mismatch or malformed record.

    All files must use the same line endings as the first. CRLF files are split on CR, and the
    remaining LF is stripped from the next record's ID.
    """
    is_crlf, (key_field, *value_fields) = _has_crlf_line_endings(spark, path), schema
    read_schema = StructType(
        [StructField(key_field.name, StringType()), *value_fields]
    ).add("_malformed", "string")
    # The reader converts any value equal to `nullValue` to null, even if quoted. Use a sentinel
    # that never occurs in the data so that only unquoted empty fields become null.
    reader = spark.read.schema(read_schema).options(
        **_CSV_OPTIONS, nullValue=uuid.uuid4().hex
    )
    df = reader.csv(path, lineSep="\r" if is_crlf else "\n")

    raw_key = col(key_field.name)
    if is_crlf:
        raw_key = regexp_replace(
            nullif(raw_key, lit("\n")), r'(?s)\A\n("?)(.*)\1\z', "$2"
        )
        df = df.filter(col("_malformed").isNull() | col("_malformed").rlike(r"[^\r\n]"))
    parsed_key = raw_key.try_cast(key_field.dataType)
    malformed_text = coalesce("_malformed", when(parsed_key.isNull(), raw_key))
    parse_error = raise_error(
        concat(lit(f"MALFORMED record in {path}: "), malformed_text)
    )
    validated_key = (
        when(malformed_text.isNull(), parsed_key)
        .otherwise(parse_error)
        .alias(key_field.name)
    )
    return df.select(validated_key, *(field.name for field in value_fields))
