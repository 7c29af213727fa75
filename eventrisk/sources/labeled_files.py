"""Reading labeled series from CSV files by column name.

Collaborators deliver one file per case, named ``labeled_<case>.csv`` (any name
works: the case is the file name without a leading ``labeled_`` and the
extension). Files may order their columns differently, name share columns
``01`` or ``root_01``, or lack some columns. Spark's CSV reader takes the column
names of one header for all the files of a read, so the files are read in one
group per distinct header and the groups are stacked by name.

A missing number is an empty field or ``NaN`` and becomes NULL. Any other text
that is not a number, and any date that is missing or not ``yyyy-mm-dd``, is a
problem: it sets the whole file aside in a folder of deliveries, and stops the
job when a single stored series is read. Other columns are left out.
"""

from __future__ import annotations

import csv
import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrisk.functions.codes import nan_to_null
from eventrisk.schema import ROOT_CODES

NUMBERS = [*ROOT_CODES, "is_anomaly"]
_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|[+-]?(Infinity|inf)|[nN]a[nN])\s*$"
_DAY = r"^\s*\d{4}-\d{1,2}-\d{1,2}([ T]00:00(:00(\.0+)?)?)?\s*$"


def _reader(spark: SparkSession):
    return spark.read.options(header=True, multiLine=True, escape='"')


def column_key(name: str) -> str:
    """Header names matched without case, outer blanks or a ``root_`` prefix."""
    key = re.sub(r"^root_", "", name.strip().strip("\ufeff").lower())
    return key.zfill(2) if key.isdigit() else key


def _typed(raw: DataFrame, header: list[str], *keep: Column) -> DataFrame:
    """``keep``, date, 01..20 and is_anomaly of texts with this header, and ``problem``: the first unreadable cell or NULL."""
    named = {}
    for name, column in zip(header, raw.columns):
        named.setdefault(column_key(name), F.col(f"`{column}`"))
    if "date" not in named:
        nothing = [F.lit(None).cast("date").alias("date"), *(F.lit(None).cast("double").alias(c) for c in NUMBERS)]
        return raw.select(*keep, *nothing, F.lit("no date column").alias("problem"))
    day = F.when(named["date"].rlike(_DAY), F.trim(named["date"]).try_cast("date"))
    values, problems = [], [F.when(day.isNull(), F.concat(F.lit("date: "), F.coalesce(named["date"], F.lit("missing"))))]
    for c in NUMBERS:
        text = named.get(c, F.lit(None).cast("string"))
        values.append(nan_to_null(F.when(text.rlike(_NUMBER), F.trim(text).try_cast("double"))).alias(c))
        unreadable = (F.trim(text) != "") & ~text.rlike(_NUMBER)
        problems.append(F.when(unreadable, F.concat(F.lit(f"{c}: "), text)))
    return raw.select(*keep, day.alias("date"), *values, F.coalesce(*problems).alias("problem"))


def _headers(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """(source, header): the first line of every file in ``folder``."""
    lines = spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True).text(folder).select(
        F.col("_metadata.file_path").alias("source"), "value", F.monotonically_increasing_id().alias("line")
    )
    return lines.groupBy("source").agg(F.min_by("value", "line").alias("header"))


def parse_labeled_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """source, date, 01..20, is_anomaly and ``problem`` for the rows of all files in ``folder``.

    A file with a header alone gives one row that says so; Spark's readers pass
    over files of no bytes. Only the file names and the distinct headers go
    through Spark's driver.
    """
    groups = _headers(spark, folder, pattern).groupBy("header").agg(F.collect_list("source").alias("sources")).collect()
    source = F.col("_metadata.file_path").alias("source")
    nothing = spark.createDataFrame([], ", ".join(["source string", "date date", *(f"`{c}` double" for c in NUMBERS), "problem string"]))
    parts = [nothing]
    for header, sources in groups:
        # A path is a pattern to Spark's readers, so its special characters are escaped.
        paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(s)) for s in sources]
        names = next(csv.reader([header]), [])
        texts = ", ".join(f"_c{i} string" for i in range(max(1, len(names))))
        rows = _typed(_reader(spark).schema(texts).csv(paths), names, source)
        files = spark.createDataFrame([(s,) for s in sources], "source string")
        empty = files.join(rows.select("source").distinct(), "source", "left_anti")
        problem = "no rows" if "date" in map(column_key, names) else "no date column"
        parts += [rows, empty.withColumn("problem", F.lit(problem))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def case_from_source(source: Column) -> Column:
    """``.../labeled_kyr_taj.csv`` -> ``kyr_taj``."""
    name = F.url_decode(F.replace(F.element_at(F.split(source, "/"), -1), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(F.regexp_replace(name, r"(?<=.)\.[^.]*$", ""), "^labeled_", "")


def read_labeled_folder(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """case_id, date, 01..20, is_anomaly and source of the folder's readable files.

    A file with any problem is left out as a whole. ``rejects_path`` receives
    one row for each such file: source, case_id, its number of unreadable rows
    and one of its problems.
    """
    parsed = parse_labeled_folder(spark, folder).withColumn("case_id", case_from_source(F.col("source")))
    rejected = parsed.where("problem IS NOT NULL").groupBy("source", "case_id").agg(
        F.count("*").alias("rows"), F.min("problem").alias("error")
    )
    if rejects_path:
        rejected.write.mode("overwrite").parquet(rejects_path)
    return parsed.join(rejected.select("source"), "source", "left_anti").select("case_id", "date", *NUMBERS, "source")


def read_stored_series(spark: SparkSession, path: str) -> DataFrame:
    """case_id, date, 01..20 and is_anomaly of one series stored as CSV, one row per stored row.

    ``case_id`` is taken as it is written; an empty field is the empty text. A
    missing file, a missing date column or an unreadable cell stops the job.
    """
    raw = _reader(spark).csv(path)
    if "date" not in map(column_key, raw.columns):
        raise ValueError(f"no date column in {path}: {raw.columns}")
    case = F.coalesce("case_id", F.lit("")) if "case_id" in raw.columns else F.lit(None).cast("string")
    rows = _typed(raw, raw.columns, case.alias("case_id"))
    # A condition on the rows holds whichever of their columns are read.
    readable = F.when(F.col("problem").isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("unreadable "), F.col("problem"))).cast("boolean")
    )
    return rows.where(readable).drop("problem")
