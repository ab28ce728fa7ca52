"""Read and write edge tables as Parquet, CSV or whitespace-delimited text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tightknit.plans.folders import resolve_hadoop_path
from tightknit.plans.staging import stage

FORMATS = ("parquet", "csv", "text")
EDGE_SCHEMA = "src bigint, dst bigint"

# Line types in a text edge list. Only ASCII space and tab are field delimiters.
BLANK_LINE_PATTERN = r"^[ \t]*+\r?\z"
COMMENT_LINE_PATTERN = r"^[ \t]*+#"
EDGE_LINE_PATTERN = r"^[ \t]*+(-?[0-9]++)[ \t]++(-?[0-9]++)(?:[ \t]|\r?\z)"


def parse_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column, adding ``status``, ``src`` and ``dst``.

    The status is ``edge`` if the first two fields are signed 64-bit integers. Otherwise it is ``blank``,
    ``comment`` or ``malformed``, and both ids are null.
    """
    line = F.col("line")
    ids = [
        F.regexp_extract(line, EDGE_LINE_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    ]
    fields = F.inline(
        F.array(F.struct(ids[0].alias("first_id"), ids[1].alias("second_id")))
    )
    is_edge = F.col("first_id").isNotNull() & F.col("second_id").isNotNull()
    status = (
        F.when(is_edge, "edge")
        .when(line.rlike(BLANK_LINE_PATTERN), "blank")
        .when(line.rlike(COMMENT_LINE_PATTERN), "comment")
        .otherwise("malformed")
    )
    return lines.select("*", fields).select(
        *lines.columns,
        status.alias("status"),
        F.when(is_edge, F.col("first_id")).alias("src"),
        F.when(is_edge, F.col("second_id")).alias("dst"),
    )


def line_rejection_reason() -> Column:
    """Return the reason to quarantine a parsed line, or null if it is valid."""
    return F.when(F.col("status") == "malformed", "malformed")


def stage_edge_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and stage the result for reuse. The raw text is kept only for malformed lines."""
    return stage(
        parse_edge_lines(lines).withColumn(
            "line", F.when(line_rejection_reason().isNotNull(), F.col("line"))
        )
    ).df


def read_edges(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read ``(src, dst)`` as bigints, failing on a missing column, a type mismatch or a malformed line."""
    _check_format(file_format)
    if file_format == "parquet":
        check_edge_columns(spark.read.parquet(path))
        return spark.read.schema(EDGE_SCHEMA).parquet(path).select("src", "dst")
    if file_format == "csv":
        return spark.read.csv(
            path, EDGE_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
        )
    lines = parse_edge_lines(spark.read.schema("line string").text(path, lineSep="\n"))
    parse_error = F.raise_error(F.concat(F.lit("malformed edge line: "), F.col("line")))
    is_edge = F.when(
        line_rejection_reason().isNull(), F.col("status") == "edge"
    ).otherwise(parse_error)
    return lines.where(is_edge).select("src", "dst")


def write_edges(
    edges: DataFrame,
    path: str,
    file_format: str = "parquet",
    mode: str = "errorifexists",
) -> None:
    """Write ``(src, dst)`` in a format that ``read_edges`` can read back."""
    _check_format(file_format)
    check_edge_columns(edges)
    if file_format == "parquet":
        edges.select("src", "dst").write.parquet(path, mode)
    elif file_format == "csv":
        edges.select("src", "dst").write.csv(path, mode, header=True)
    else:
        line = F.concat(
            F.col("src").cast("string"), F.lit("\t"), F.col("dst").cast("string")
        )
        null_endpoint_error = F.raise_error("a text edge list cannot hold a null end")
        edges.select(F.coalesce(line, null_endpoint_error)).write.mode(mode).text(path)


def check_edge_columns(edges: DataFrame) -> None:
    """Raise ``ValueError`` unless ``src`` and ``dst`` are integer columns."""
    column_types = {field.name: field.dataType for field in edges.schema}
    for name in ("src", "dst"):
        if name not in column_types:
            raise ValueError(
                f"the edge table has no column {name!r}; its columns are {edges.columns}"
            )
        if not isinstance(column_types[name], IntegralType):
            raise ValueError(
                f"column {name!r} must be an integer column, not {column_types[name].simpleString()}"
            )


def write_graph_folders(
    lines: DataFrame, folder: str, mode: str = "errorifexists"
) -> None:
    """Export ``(graph_name, file_name, line)`` as text, partitioned by graph and file. Unsafe names are hashed."""
    line = F.col("line")
    # Text readers strip a byte-order mark at the start of a file; a leading space keeps it part of its field.
    padded = F.when(
        line.startswith("\N{BYTE ORDER MARK}"), F.concat(F.lit(" "), line)
    ).otherwise(line)
    export_df = lines.select(
        _safe_name("graph_name").alias("graph"),
        _safe_name("file_name").alias("file"),
        padded,
    )
    export_df.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(
        "graph", "file"
    ).text(folder)


def read_graph_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files as ``(folder, file_name, line)`` from a folder that has one subfolder per graph.

    Both names are URI-encoded, and ``file_name`` is the path relative to the subfolder.
    """
    lines = spark.read.schema("line string").text(
        folder, lineSep="\n", recursiveFileLookup=True
    )
    fs, root = resolve_hadoop_path(spark, folder)
    path_pattern = f"^[^/]*+(?://[^/]*+)?(?:/[^/]++){{{fs.makeQualified(root).depth()}}}/([^/]++)/?(.*)"
    subfolder, file_name = (
        F.regexp_extract("_metadata.file_path", path_pattern, group) for group in (1, 2)
    )
    return lines.select(subfolder.alias("folder"), file_name.alias("file_name"), "line")


def decode_folder_name(column: str) -> Column:
    """Decode a URI-encoded name from ``read_graph_folders`` to the name used on the file system."""
    return F.url_decode(F.replace(F.col(column), F.lit("+"), F.lit("%2B")))


def build_export_name_mapping(lines: DataFrame) -> DataFrame:
    """Map each ``(graph_name, file_name)`` to the ``folder`` and ``subfolder`` it is exported to."""
    partition_dirs = {
        "folder": F.concat(F.lit("graph="), _safe_name("graph_name")),
        "subfolder": F.concat(F.lit("file="), _safe_name("file_name")),
    }
    return (
        lines.select("graph_name", "file_name").distinct().withColumns(partition_dirs)
    )


def _safe_name(column: str) -> Column:
    """Return the name unchanged if it is portable across file systems, otherwise its SHA-256 hash."""
    name = F.col(column)
    return F.when(name.rlike(r"^[a-z0-9_-]{1,63}\z"), name).otherwise(F.sha2(name, 256))


def _check_format(file_format: str) -> None:
    if file_format not in FORMATS:
        raise ValueError(f"unknown edge format {file_format!r}; choose from {FORMATS}")
