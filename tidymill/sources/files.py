"""File I/O for text, CSV and JSON."""

from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidymill.functions.columns import string_array
from tidymill.functions.text import null_if_empty
from tidymill.operators.ranking import first_k_per_group

# Quotes inside a field are escaped by doubling, and backslashes are literal.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default, Spark infers the line separator from a file's first line break and rewrites quoted ones. With these
# options LF ends a record, empty CRLF lines are skipped, and a record's trailing CR stays in its last field.
_ANY_LINE_END = {"lineSep": "\n", "comment": "\r"}

# The parser allocates a buffer per file, and the default of a million characters is excessive for small files.
_CSV_BUFFER_CHARS = 1 << 15

# CSV with quoted line breaks is not splittable, so keep output files small enough for one task to read.
_CSV_RECORDS_PER_FILE = 2_000_000

# Most CSV readers support gzip. On repetitive text, its fastest level compresses as well as the default.
FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Spark accepts single quotes and NaN by default, but neither is valid JSON.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

CORRUPT_RECORD_COLUMN = "malformed_text"

_BYTE_ORDER_MARK = "\ufeff"
_HEADER_METADATA_KEY = "heading"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files under ``path`` as one ``line_text`` row per line (LF, CR or CRLF). Large files are split."""
    return spark.read.text(path, recursiveFileLookup=True).select(
        F.col("value").alias("line_text")
    )


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file under ``path`` as one row, with its full path in ``file_name`` and its UTF-8 text in ``body``.

    A leading byte order mark is stripped. Spark returns no row for a zero-byte file.
    """
    text = F.col("value")
    body = F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        _file_name(), body.alias("body")
    )


def count_files(scan: DataFrame) -> int:
    """Count a scan's input files without fetching their names from the JVM."""
    return len(scan._jdf.inputFiles())


def read_csv(
    spark: SparkSession, path: str, multiline: bool = True, **options
) -> DataFrame:
    """Read CSV files that share a header, with all columns as strings and empty fields as null.

    A mismatched header fails the job instead of populating the wrong columns. If no value contains
    a line break, ``multiline=False`` lets Spark split large files across tasks. Columns with an empty
    or duplicate (case-insensitive) header get a unique name; see :func:`get_original_headers`.
    """
    try:
        df = _csv_reader(spark, multiline, **{"enforceSchema": False, **options}).csv(
            path
        )
    except AnalysisException as error:
        if error.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
    else:
        # Spark renames columns with empty or duplicate headers by appending their position.
        base_names = [
            name.removesuffix(str(i)).lower()
            for i, name in enumerate(df.columns)
            if name.endswith(str(i))
        ]
        if "_c" not in base_names and len(set(base_names)) == len(base_names):
            return df
    return _read_csv_by_position(spark, path, multiline=multiline, **options)


def get_original_headers(df: DataFrame) -> dict[str, str]:
    """Map each column to its original CSV header, falling back to the column name."""
    return {
        field.name: field.metadata.get(_HEADER_METADATA_KEY, field.name)
        for field in df.schema
    }


def read_csv_headers(spark: SparkSession, path: str, **options) -> DataFrame:
    """Return the ``file_name`` and ``header`` (raw first record, or null) of every file under ``path``."""
    # A record with multiple fields does not match this schema, so Spark keeps its raw text as a corrupt record.
    reader = _csv_reader(spark, **options).options(
        **_ANY_LINE_END, header=False, columnNameOfCorruptRecord="text"
    )
    scan = reader.csv(path, "first string, text string", recursiveFileLookup=True)
    quoted_field = F.concat_ws(
        "", F.lit('"'), F.replace("first", F.lit('"'), F.lit('""')), F.lit('"')
    )
    header = F.coalesce("text", quoted_field).alias("header")
    line_id = F.monotonically_increasing_id().alias("line")
    records = scan.select(_file_name(), header, line_id).unionByName(
        _list_input_files(scan), allowMissingColumns=True
    )
    # Sorting by a numeric hash is faster than sorting by long paths.
    hashed_records = records.withColumn("hash", F.xxhash64("file_name"))
    return first_k_per_group(
        hashed_records, ["hash", "file_name"], [F.asc_nulls_last("line")], 1
    ).select("file_name", "header")


def read_csv_records(
    spark: SparkSession, path: str, n_columns: int, **options
) -> DataFrame:
    """Return the ``file_name`` and first ``n_columns`` ``values`` of each non-header record under ``path``.

    Headers and line endings may vary. Records are streamed, so files can be of any size and may be compressed.
    """
    # With one extra column pruned, Spark selects fields by position and does not treat ragged records as errors.
    names = [f"c{position}" for position in range(n_columns + 1)]
    schema = ", ".join(f"{name} string" for name in names)
    scan = (
        _csv_reader(spark, **options)
        .options(**_ANY_LINE_END)
        .csv(path, schema, recursiveFileLookup=True)
    )

    def strip_trailing_cr(value: Column) -> Column:
        return F.when(
            value.endswith("\r"), null_if_empty(F.left(value, F.length(value) - 1))
        ).otherwise(value)

    return scan.select(
        _file_name(),
        F.transform(string_array(names[:n_columns]), strip_trailing_cr).alias("values"),
    )


def write_csv(df: DataFrame, path: str, **options) -> None:
    """Write a new directory of CSV files with headers, in a format that round-trips through :func:`read_csv`.

    The job fails if the directory exists. As usual with CSV, empty strings are read back as null.
    """
    timestamp_options = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    writer_options = {
        **_CSV_DIALECT,
        **timestamp_options,
        "maxRecordsPerFile": _CSV_RECORDS_PER_FILE,
        **options,
    }
    df.write.mode("errorifexists").options(**writer_options).csv(path)


def read_json(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read one row per JSON file, which may be multiline. A malformed file's text goes in ``CORRUPT_RECORD_COLUMN``.

    A top-level array yields one row per object. Without a ``schema``, one is inferred in an extra
    pass over all files, and includes the corrupt record column only if it is needed.
    """
    if schema is not None:
        base_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        schema = StructType(
            [*base_schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]
        )
    reader = spark.read.options(
        **STRICT_JSON_OPTIONS,
        multiLine=True,
        mode="PERMISSIVE",
        recursiveFileLookup=True,
    )
    return reader.json(path, schema, columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN)


def _file_name() -> Column:
    return F.col("_metadata.file_path").alias("file_name")


def _list_input_files(scan: DataFrame) -> DataFrame:
    """Return Spark's file listing for a scan, including zero-byte files, which produce no rows."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    paths = jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toList()
    paths_rdd = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(paths)
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).select(
        F.regexp_replace("value", "^([^/]*):///", "$1:/").alias("file_name")
    )


def _csv_reader(
    spark: SparkSession, multiline: bool = True, **options
) -> DataFrameReader:
    reader_options = {
        **_CSV_DIALECT,
        "multiLine": multiline,
        "inputBufferSize": _CSV_BUFFER_CHARS,
        **options,
    }
    if reader_options["escape"] == '"':
        # Unless this option is set, the parser drops NUL from quoted fields. U+FFFF is a Unicode noncharacter.
        reader_options.setdefault("charToEscapeQuoteEscaping", "\uffff")
    return spark.read.options(**reader_options)


def _read_csv_by_position(spark: SparkSession, path: str, **options) -> DataFrame:
    records = _csv_reader(spark, **options).csv(path, header=False)
    if count_files(records) > 1:
        file_headers = (
            read_csv_headers(spark, path, **options)
            .select(F.btrim("header", F.lit("\r\n")))
            .dropna()
        )
        if file_headers.distinct().count() > 1:
            raise ValueError(f"a CSV header does not conform to the others in {path}")
    raw_headers = [header or "" for header in records.first()]
    header_counts = Counter(header.lower() for header in raw_headers)
    names = [
        (
            header
            if header and header_counts[header.lower()] == 1
            else f"{header} (column {i})"
        )
        for i, header in enumerate(raw_headers, 1)
    ]
    fields = [
        StructField(name, StringType(), metadata={_HEADER_METADATA_KEY: header})
        for name, header in zip(names, raw_headers)
    ]
    return _csv_reader(spark, **options).csv(path, StructType(fields))
