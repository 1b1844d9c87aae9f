"""Delivered CSV files: write them and read a folder of them back.

A delivered file has a banner line, a header line naming its columns in any
order, then one record per data row. Values that hold commas (thousands
separators), quotes or line breaks are quoted, so a record may span lines.

Spark's CSV parser finds the records of each file; its columns are then placed by
that file's own header. Any number of header layouts may share a folder. A file is
read by one task from its first line to its last, since only its beginning tells
where records and columns lie, and is never held in memory as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpisentry.config import EXPORT_HEADER_NAMES, KPI_COLUMNS

EXPORT_COLUMNS = ("line_no", "hour_key", "site", "cell", "region", *KPI_COLUMNS, "received_at")
_DIALECT = {"quote": '"', "escape": '"', "emptyValue": "", "lineSep": "\n"}
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# One header cell: quoted (holding doubled quotes) or plain.
_HEADER_CELL = r'(?:^|,)("(?:[^"]|"")*"|[^,]*)'


def csv_field(c: Column) -> Column:
    """A CSV field: null as empty, quoted (quotes doubled) where a comma, a quote or a line break asks for it."""
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    special = reduce(Column.__or__, [text.contains(mark) for mark in ',"\r\n'])
    return F.coalesce(F.when(special, quoted).otherwise(text), F.lit(""))


def write_csv_files(lines: DataFrame, out_dir: str, header: Column, distinct_places: bool = False) -> None:
    """Write one CSV file per ``source_file`` below ``out_dir`` (``source_file=<name>/part-*``).

    ``lines`` holds ``source_file``, a sortable ``place`` in the file and the finished
    line ``value``; ``header`` is the file's header line, made from the columns of its
    first line. All lines of a file go to one task, where banner and header are put
    before the first one. With ``distinct_places``, lines at the same place of a file
    are copies, of which one is written.
    """
    spark = lines.sparkSession
    # A fixed number of partitions: Spark would merge them by their bytes, but creating the files takes the time.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    in_file = Window.partitionBy("source_file").orderBy("place")
    banner = F.concat(F.lit("KPI export "), F.col("source_file"))
    lines = lines.repartition(parts, "source_file").withColumn("number", F.row_number().over(in_file))
    if distinct_places:
        copy = (F.col("number") > 1) & F.col("before").eqNullSafe(F.col("place"))
        lines = lines.withColumn("before", F.lag("place").over(in_file)).where(~copy)
    (
        lines.select("source_file", F.when(F.col("number") == 1, F.concat_ws("\n", banner, header, "value")).otherwise(F.col("value")).alias("value"))
        .write.mode("overwrite")
        .partitionBy("source_file")
        .text(out_dir)
    )


def write_export_csv(export_rows: DataFrame, out_dir: str, headers: dict[str, str] | None = None) -> None:
    """Write export rows as CSV files, one per source_file with its distinct lines in line_no order.

    ``headers`` maps the columns to write to their header names (default: all
    columns under their own names). Exporters differ in column order, so each
    file rotates its KPI columns by a hash of its name.
    """
    headers = headers or {c: c for c in EXPORT_COLUMNS}
    kpis, others = [c for c in headers if c in KPI_COLUMNS], [c for c in headers if c not in KPI_COLUMNS]
    values = {c: F.col(c) for c in headers}
    if "received_at" in values:
        values["received_at"] = F.date_format("received_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    turn = F.pmod(F.xxhash64("source_file"), F.lit(len(kpis))).cast("int")

    def line(cell: dict[str, Column]) -> Column:
        block = F.array(*[cell[c] for c in kpis])
        turned = F.concat(F.slice(block, turn + 1, len(kpis)), F.slice(block, 1, turn))
        return F.array_join(F.concat(F.array(*[cell[c] for c in others]), turned), ",")

    # Finished lines are shuffled and sorted at less cost than rows of many columns.
    write_csv_files(
        export_rows.select(
            "source_file",
            F.col("line_no").alias("place"),
            line({c: csv_field(v) for c, v in values.items()}).alias("value"),
        ),
        out_dir,
        header=line({c: csv_field(F.lit(h)) for c, h in headers.items()}),
        distinct_places=True,
    )


@contextmanager
def _listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """While this is open, Spark lists a folder's many small parts in few tasks; by default each part gets its own."""
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def _files_in(batch: pa.RecordBatch) -> Iterator[tuple[str, int, int]]:
    """The files that a batch's rows come from, in order: ``path``, first row and the row after the last."""
    runs = pc.run_end_encode(batch.column("path"))
    ends = runs.run_ends.to_pylist()
    return zip(runs.values.to_pylist(), [0, *ends], ends)


def header_names(spark: SparkSession, folder: str) -> tuple[list[str], int]:
    """Every column name in the headers of a folder of delivered files, and the width of the widest header."""
    with _listing_in_few_tasks(spark):
        lines = spark.read.text(folder, lineSep="\n")
    lines = lines.where("_metadata.file_block_start = 0").select(F.col("_metadata.file_path").alias("path"), "value")

    def second_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, seen = None, 0
        for batch in batches:
            at = []
            for value, lo, hi in _files_in(batch):
                if value != path:
                    path, seen = value, 0
                if seen < 2 <= seen + hi - lo:
                    at.append(lo + 1 - seen)
                seen += hi - lo
            yield batch.select(["value"]).take(pa.array(at, pa.int64()))

    heads = lines.mapInArrow(second_lines, "value string")
    cells = F.regexp_extract_all(F.rtrim("value", F.lit("\r")), F.lit(_HEADER_CELL), F.lit(1))
    found = heads.select(cells.alias("cells")).select(F.explode("cells").alias("cell"), F.size("cells").alias("width"))
    names = found.groupBy("cell").agg(F.max("width").alias("width")).collect()
    return sorted({header_name(r.cell) for r in names} - {""}), max([r.width for r in names], default=0)


def header_name(cell: str | None) -> str:
    """The column name in a header cell: without quotes, byte order mark and white space around it."""
    cell = (cell or "").strip("\ufeff \t\r\n")
    return cell[1:-1].replace('""', '"').strip() if len(cell) > 1 and cell[0] == cell[-1] == '"' else cell


def read_export_csv(
    export_dir: str, spark: SparkSession, expected: tuple[str, ...] = (), merged: dict[str, tuple[str, ...]] = {}
) -> DataFrame:
    """Read a folder of delivered CSV files, placing columns by header name.

    Returns ``source_file`` (the partition folder's name when present, else the
    file's) and every column that any file has, as text. A column that a file
    lacks is null there; empty text is null. ``expected`` columns exist even if no
    file has them. ``merged`` maps a new column to headers of which each file has
    one; ``<column>_header`` then says which. Banners and headers never appear as
    rows, files without data give none.
    """
    found, width = header_names(spark, export_dir)
    one_of = {h: new for new, headers in merged.items() for h in headers}
    extra = [c for new in merged for c in (new, f"{new}_header")]
    # Like Spark's own, column names ignore case: the expected spelling wins, then the first.
    spelt = {n.lower(): n for n in reversed([*expected, *found]) if n not in one_of and n.lower() != "source_file"}
    names = [*spelt.values(), *extra]
    cells = [f"c{i}" for i in range(max(1, width))]
    with _listing_in_few_tasks(spark):
        records = spark.read.csv(export_dir, schema=", ".join(f"{c} string" for c in cells), multiLine=True, **_DIALECT)
    file_name = F.col("source_file").cast("string") if "source_file" in records.columns else F.col("_metadata.file_name")
    records = records.select(F.col("_metadata.file_path").alias("path"), file_name.alias("source_file"), *cells)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, seen, columns, strip = None, 0, None, False
        for batch in batches:
            for value, lo, hi in _files_in(batch):
                if value != path:
                    path, seen, columns = value, 0, None
                part = batch.slice(lo, hi - lo)
                while columns is None and len(part):
                    # The parser skips a banner without text; the header is then the first record.
                    cells_here = [part.column(c)[0].as_py() for c in cells]
                    known = [header_name(c) for c in cells_here]
                    if seen or (any(known) and all(n in found for n in known if n)):
                        columns = {spelt.get(n.lower(), n): c for c, n in reversed(list(zip(cells, known)))}
                        ends = [c for c in cells_here if c]
                        strip = ends[-1].endswith("\r") if ends else False
                    part, seen = part.slice(1), seen + 1
                if len(part):
                    yield aligned(part, columns, strip)

    def aligned(part: pa.RecordBatch, columns: dict[str, str], strip: bool) -> pa.RecordBatch:
        nothing = pa.nulls(len(part), pa.string())
        last = max(columns.values(), key=lambda c: int(c[1:]), default=None)
        columns = {**columns, **{one_of[h]: c for h, c in columns.items() if h in one_of}}
        origin = {f"{one_of[h]}_header": pa.array([h] * len(part), pa.string()) for h in columns if h in one_of}
        out = [part.column("source_file")]
        for name in names:
            column = part.column(columns[name]) if name in columns else origin.get(name, nothing)
            out.append(pc.utf8_rtrim(column, "\r") if strip and columns.get(name) == last else column)
        return pa.RecordBatch.from_arrays(out, schema=pa.schema([("source_file", pa.string()), *[(n, pa.string()) for n in names]]))

    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("source_file", *names)])
    return records.mapInArrow(place, schema)


def canonical_names(df: DataFrame, names: dict[str, str] = EXPORT_HEADER_NAMES) -> DataFrame:
    """Rename exporter headers to the names used here; headers a file does
    not have are ignored, other columns pass through."""
    present = {old: new for old, new in names.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union all frames by column name; a column a frame lacks is null there
    and duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_kpi_csv(export_dir: str, spark: SparkSession, expected: tuple[str, ...] = ()) -> DataFrame:
    """Read a folder of exporter CSV files into export rows: banner skipped,
    columns placed by header and renamed to the names used here, every value
    kept as text. See :func:`read_export_csv` for ``expected``."""
    return canonical_names(read_export_csv(export_dir, spark, expected))


def export_csv_roundtrip(spark: SparkSession, export_rows: DataFrame, out_dir: str) -> DataFrame:
    """Write export rows as CSV files and read the folder back; one row per
    distinct (source_file, line_no) with the KPI text as written."""
    write_export_csv(export_rows, out_dir)
    back = read_kpi_csv(out_dir, spark, EXPORT_COLUMNS)
    return back.select("source_file", F.col("line_no").cast("long").alias("line_no"), "hour_key", "site", *KPI_COLUMNS)
