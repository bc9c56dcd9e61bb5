"""CSV folders: typed reads with null tokens, and lossless writes.

Values are read as text and cast by column *name* to the declared types, so
a file whose columns are in another order, or that carries extra columns,
still loads correctly; unknown columns are kept as text.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that a CSV export uses for a missing value (the tokens pandas treats
# as missing by default).  The empty field is missing too.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
               "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# File starts opened at the same time to read headers.
HEADER_THREADS = 32


# Text that counts as a whole number or as a number with a decimal point.
# Numbers with a needless leading zero are codes and stay text.
WHOLE_NUMBER = r"^-?(0|[1-9]\d*)\z"
POINT_NUMBER = r"^-?(0|[1-9]\d*)\.\d+([eE][+-]?\d+)?\z"


def null_tokens_to_null(col: Column, tokens: list[str] | None = None) -> Column:
    return F.when(~col.isin(NULL_TOKENS if tokens is None else tokens), col)


def column_facts(text: DataFrame) -> DataFrame:
    """One row per text column: ``column_name``, ``column_position``,
    ``missing_values`` and ``inferred_type``, the narrowest type that holds
    every value present.

    The types form a chain: bigint, then double, then string.  A column
    without any value is a double.  What is kept of each value is whether it
    fits a type, so all files and rows are read in one pass and their order
    does not matter.
    """
    aggregates = []
    for at, name in enumerate(text.columns):
        c = F.col(f"`{name}`")
        whole = c.isNull() | (c.rlike(WHOLE_NUMBER) & c.try_cast("bigint").isNotNull())
        aggregates += [F.count_if(c.isNull()).alias(f"m{at}"), F.count_if(~whole).alias(f"w{at}"),
                       F.count(c).alias(f"v{at}"), F.count_if(~(whole | c.rlike(POINT_NUMBER))).alias(f"n{at}")]
    kind = "CASE WHEN n{0} > 0 THEN 'string' WHEN w{0} > 0 OR v{0} = 0 THEN 'double' ELSE 'bigint' END"
    columns = [F.struct(F.lit(name).alias("column_name"), F.lit(at + 1).cast("long").alias("column_position"),
                        F.col(f"m{at}").alias("missing_values"), F.expr(kind.format(at)).alias("inferred_type"))
               for at, name in enumerate(text.columns)]
    return text.agg(*aggregates).select(F.inline(F.array(*columns)))


def infer_types(text: DataFrame) -> dict[str, str]:
    """Column types by name, as :func:`column_facts` finds them."""
    return {r["column_name"]: r["inferred_type"] for r in column_facts(text).collect()}


def apply_types(df: DataFrame, types: dict[str, str] | None, tokens: list[str] | None = None) -> DataFrame:
    """Map null tokens to null and cast declared columns by name.

    Declared columns come first in declared order (missing ones are null),
    unknown columns follow as text in file order.
    """
    cleaned = {c: null_tokens_to_null(F.col(f"`{c}`"), tokens) for c in df.columns}
    if not types:
        return df.select(*[v.alias(c) for c, v in cleaned.items()])
    declared = [(cleaned[c] if c in cleaned else F.lit(None)).try_cast(t).alias(c) for c, t in types.items()]
    extras = [cleaned[c].alias(c) for c in df.columns if c not in types]
    return df.select(*declared, *extras)


def read_csv(spark: SparkSession, path: str | list[str], types: dict[str, str] | None = None,
             multiline: bool = True, glob: str | None = None, null_tokens: list[str] | None = None,
             infer: bool = False) -> DataFrame:
    """Read header CSV files as text, then apply :func:`apply_types`.

    ``multiline`` keeps quoted line breaks inside a value; it makes each file
    one split, so large tables should arrive as many files.  Quotes are
    escaped by doubling, and outer spaces of values are kept.  ``null_tokens``
    replaces the texts that count as missing; with ``infer``, columns get the
    narrowest type that fits all their values when no types are declared.
    """
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
              .option("inferSchema", False).option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    # Spark applies one header to all files of a read, so files are grouped
    # by their header and the groups joined by column name.
    text = None
    for paths in _files_by_header(spark, path, glob):
        part = reader.csv(paths)
        text = part if text is None else text.unionByName(part, allowMissingColumns=True)
    if text is None:
        text = reader.csv(path)
    typed = apply_types(text, types, null_tokens)
    return apply_types(typed, infer_types(typed), []) if infer and not types else typed


def _files_by_header(spark: SparkSession, path: str | list[str], glob: str | None) -> list[list[str]]:
    """The files of a read, grouped by their first line.  Spark lists the
    files; only the start of each is opened, many at a time."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(encoded: str) -> tuple[str, str]:
        file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(encoded))
        stream = file.getFileSystem(conf).open(file)
        codec = codecs.getCodec(file)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(
            codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return lines.readLine() or "", file.toString()
        finally:
            lines.close()

    files = (spark.read.text(path, pathGlobFilter=glob) if glob else spark.read.text(path)).inputFiles()
    groups: dict[str, list[str]] = {}
    with ThreadPoolExecutor(HEADER_THREADS) as pool:
        for header, file in pool.map(first_line, sorted(files)):
            groups.setdefault(header, []).append(file)
    return sorted(groups.values())


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV folder ``path``: header, quoted where needed, nulls as
    empty fields, outer spaces kept, times as ``yyyy-MM-dd HH:mm:ss``."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT).option("timestampFormat", TIMESTAMP_FORMAT)
     .option("dateFormat", "yyyy-MM-dd").csv(path))


def list_files(spark: SparkSession, folder: str, glob: str) -> DataFrame:
    """Paths of the files in ``folder`` matching ``glob`` (not recursive)."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path")


def read_csv_dir(spark: SparkSession, folder: str, types: dict[str, dict[str, str]] | None = None,
                 glob: str = "*.csv") -> dict[str, DataFrame]:
    """Each CSV file directly inside ``folder`` as its own table, named by the
    file name without its extension.

    Only the file paths reach the driver (one short string per file); every
    table is then an ordinary distributed :func:`read_csv` scan, typed by
    ``types[name]`` when given.
    """
    paths = sorted(r["path"] for r in list_files(spark, folder, glob).collect())
    tables = {}
    for path in paths:
        name = path.rstrip("/").rsplit("/", 1)[-1].rsplit(".", 1)[0]
        tables[name] = read_csv(spark, path, (types or {}).get(name))
    return tables
