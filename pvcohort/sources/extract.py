"""Parsing of raw '$'-delimited extract files.

Each file starts with a header naming its columns; files of one entity may list their
columns in different orders, so fields are matched to columns **by name**.  A field that
starts with a double quote runs to the next quote followed by '$' or the line end, and a
doubled quote inside it stands for one quote; elsewhere quotes are ordinary characters.
A data line is well formed when every quoted field closes and it has as many fields as
its header.  Malformed lines are set aside with a reason instead of being dropped
silently, and the set of parsed rows never depends on which fields a later step reads.

Input is a table of lines ``(file_name, line_no, line)``.  Headers (one per file) are
joined to the data lines as a broadcast table after a size check; beyond that size the
join is salted so that no file's lines gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvcohort.sources.sinks import materialize_table

# One field and its terminating '$' (a '$' is appended to every line): a quoted field up
# to the first quote followed by '$', an unquoted field not starting with a quote, or an
# empty field.  Atomic groups keep the first closing quote, as the quoting rule states.
FIELD_PATTERN = r'(?s)\G(?>"(.*?)"(?=\$)|[^"$][^$]*|)\$'
LINE_PATTERN = r'(?s)^(?>(?>"(.*?)"(?=\$)|[^"$][^$]*|)\$)*\z'
MAX_BROADCAST_HEADERS = 100_000
SALT_BUCKETS = 64


def _strip_cr(c):
    return F.regexp_replace(c, r"\r\z", "")


def _prepared(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.upper(F.substring("file_name", 1, 4)).alias("entity"), "file_name", "line_no", "line",
        _strip_cr(F.col("line")).alias("text"))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its column names, from line 1."""
    return (lines.where(F.col("line_no") == 1)
            .select("file_name", F.split(_strip_cr(F.col("line")), r"\$", -1).alias("header")))


def _attach_per_file(data: DataFrame, per_file: DataFrame, spread: str,
                     keys: tuple[str, ...] = ("file_name",)) -> DataFrame:
    """Join one row per file (or per ``keys``) from ``per_file`` to the file's lines.

    Up to ``MAX_BROADCAST_HEADERS`` rows the per-file table is broadcast; above that, lines
    are spread over salt buckets by the integer column ``spread`` and each per-file row is
    replicated once per bucket, so even a file holding most lines is split across tasks.
    """
    n_files = per_file.count()
    if n_files <= MAX_BROADCAST_HEADERS:
        return data.join(F.broadcast(per_file), list(keys))
    salted = data.withColumn("_salt", F.pmod(F.col(spread), F.lit(SALT_BUCKETS)))
    reps = per_file.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    return salted.join(reps, [*keys, "_salt"]).drop("_salt")


def _with_headers(data: DataFrame, hdr: DataFrame) -> DataFrame:
    """Attach each file's header (one short row per file) to its data lines."""
    return _attach_per_file(data, hdr, "line_no")


def header_columns(split: DataFrame) -> DataFrame:
    """Distinct (entity, column name) pairs over the headers of files with a well-formed
    line.  One header per file is kept before exploding, so the work is per file, not per
    line."""
    per_file = split.where("ok").groupBy("entity", "file_name").agg(F.first("header").alias("header"))
    return per_file.select("entity", F.explode("header").alias("c")).distinct()


def split_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty data line with its entity, header, raw fields and verdict.

    Columns: entity, file_name, line_no, line, header, values (NULL for empty fields),
    ok (well formed) and reason (NULL when ok).
    """
    prepared = _prepared(lines)
    data = prepared.where((F.col("line_no") > 1) & (F.col("text") != ""))
    joined = _with_headers(data, headers(lines))
    sentinel = F.concat(F.col("text"), F.lit("$"))
    raw_fields = F.regexp_extract_all(sentinel, F.lit(FIELD_PATTERN), 0)

    def unquote(f):
        body = F.substring(f, 1, F.length(f) - 1)  # drop the terminating '$'
        quoted = F.startswith(body, F.lit('"'))
        inner = F.regexp_replace(F.substring(body, 2, F.greatest(F.length(body) - 2, F.lit(0))), '""', '"')
        value = F.when(quoted, inner).otherwise(body)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    closes = sentinel.rlike(LINE_PATTERN)
    n_quotes = F.length(F.col("text")) - F.length(F.regexp_replace(F.col("text"), '"', ""))
    out = joined.select(
        "entity", "file_name", "line_no", "line", "header",
        F.transform(raw_fields, unquote).alias("values"), closes.alias("_closes"), n_quotes.alias("_quotes"))
    n_fields = F.size("values")
    n_header = F.size("header")
    ok = F.col("_closes") & (n_fields == n_header)
    reason = (F.when(ok, F.lit(None).cast("string"))
              .when(F.col("_quotes") % 2 == 1, F.lit("unclosed_quote"))
              .when(n_fields < n_header, F.lit("too_few_fields"))
              .otherwise(F.lit("too_many_fields")))
    return out.select("entity", "file_name", "line_no", "line", "header", "values",
                      ok.alias("ok"), reason.alias("reason"))


def parse_extract_lines(lines: DataFrame) -> DataFrame:
    """Well-formed data lines as (entity, file_name, line_no, fields name -> value)."""
    s = split_lines(lines)
    return (s.where("ok")
            .select("entity", "file_name", F.col("line_no").cast("bigint").alias("line_no"),
                    F.map_from_arrays("header", "values").alias("fields")))


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Non-empty data lines that cannot be parsed, with the reason and the raw text."""
    s = split_lines(lines)
    return (s.where(~F.col("ok"))
            .select("file_name", F.col("line_no").cast("bigint").alias("line_no"), "reason", "line"))


def entity_table(parsed: DataFrame, entity: str, columns: list[str]) -> DataFrame:
    """One entity's string table with the given columns, taken from fields by name."""
    return (parsed.where(F.col("entity") == entity)
            .select(*[F.col("fields")[c].alias(c) for c in columns],
                    F.concat(F.substring("file_name", 1, 8), F.lit(".txt")).alias("src_file")))


def scan_delimited(spark: SparkSession, paths: str | list[str], copy: str) -> DataFrame:
    """Read raw extract text files into the ``(file_name, line_no, line)`` line table.

    Only a line feed ends a line.  ``line_no`` is the line's position in its file, from 1.  Files
    are read as splits in parallel; a line's number is its place in the split plus the lines of
    the file's earlier splits, which takes one row per split.  The lines are first written to
    ``copy``: numbering reads them twice, and files may be cut into other splits on a second
    read when executors have come or gone since.
    """
    raw = (spark.read.text(paths, lineSep="\n")
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"), F.col("value").alias("line"),
                   F.monotonically_increasing_id().alias("_pos")))
    raw = materialize_table(raw, copy)
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = (raw.groupBy("file_name", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines"))
    return (_attach_per_file(raw, splits, "_pos", ("file_name", "_block"))
            .select("file_name", (F.col("_before") + F.col("_pos") - F.col("_first") + 1).alias("line_no"), "line"))
