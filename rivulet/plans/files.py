"""File outputs read back: delimited round trips, single-file text exports and split outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.messages import run_user_gender_split
from rivulet.plans.orders import run_order_parity_split
from rivulet.plans.users import formatted_user_lines
from rivulet.session import work_dir
from rivulet.sources.tables import read_table

STUDENTS_SCHEMA = "id bigint, name string, password string, age int"

STUDENTS_SQL = """
SELECT id, name, password, age FROM students"""

# Null is written as the conventional marker \N and the empty string as a quoted "" field, so the
# two stay distinct on read. A text that looks like the marker gets one more backslash.
NULL_MARKER = "\\N"


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({name: change(F.col(f"`{name}`")) for name, kind in df.dtypes if kind == "string"})


def write_delimited(df: DataFrame, out_dir: str, sep: str = ",") -> str:
    """Comma-separated text with a header, quoting only where needed (separators, quotes, new lines)."""
    marked = _texts(df, lambda c: F.regexp_replace(c, r"^(\\+N)$", r"\\$1"))
    (
        marked.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(out_dir)
    )
    return out_dir


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read delimited files written by :func:`write_delimited` with an explicit schema."""
    rows = (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", NULL_MARKER)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _texts(rows, lambda c: F.regexp_replace(c, r"^\\(\\+N)$", "$1"))


def students_csv_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Students written as delimited files and read back with the table's schema."""
    out_dir = out_dir or work_dir(spark, "students_csv")
    write_delimited(read_table(spark, root, "students").select("id", "name", "password", "age"), out_dir)
    return read_delimited(spark, out_dir, STUDENTS_SCHEMA)


def write_single_text_file(lines: DataFrame, out_dir: str) -> str:
    """Overwrite ``out_dir`` with exactly one text file holding every line.

    A single file means a single writing task; the rows stream through it and are never held
    together in memory. Use a plain ``write.text`` when one file is not required.
    """
    lines.coalesce(1).write.mode("overwrite").text(out_dir)
    return out_dir


def formatted_user_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Export the formatted user lines to one text file (overwriting) and read the file back."""
    out_dir = out_dir or work_dir(spark, "formatted_user_export")
    write_single_text_file(formatted_user_lines(spark, root), out_dir)
    return spark.read.text(out_dir, lineSep="\n").select(F.col("value").alias("line"))


def order_parity_split(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write odd and even orders to their own outputs, then read both back."""
    paths = run_order_parity_split(spark, root, out_dir or work_dir(spark, "order_parity_split"))
    schema = "order_no string, order_status int, tag string"
    return spark.read.schema(schema).parquet(paths["odd"]).unionByName(spark.read.schema(schema).parquet(paths["even"]))


def user_gender_split(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the male and female branches to their own outputs, then read both back."""
    paths = run_user_gender_split(spark, root, out_dir or work_dir(spark, "user_gender_split"))
    schema = "partition int, offset bigint, gender string, tag string"
    return spark.read.schema(schema).parquet(paths["male"]).unionByName(spark.read.schema(schema).parquet(paths["female"]))
