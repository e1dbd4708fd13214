"""What the text operators share: words, stable row keys, batch functions, staged tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.session import shared_dir

#: A word: a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD_PATTERN)

#: Columns that identify one row of a stored table, whatever its own columns hold.
#: Names that begin with ``_place_`` are the operators' own; any other may occur in a table.
ROW_KEY = ("_place_file", "_place_row")


#: Where the tables stored by :func:`staged` are listed while :func:`listed` is active.
STORED: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the cluster's shared folder and read it back.

    Later steps then read one fixed copy: a lost executor costs a reread, not
    a recomputation that could number or sample rows differently.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    if STORED.get() is not None:
        STORED.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def listed(paths: list[str]) -> Iterator[None]:
    """Add the paths of all tables stored meanwhile to ``paths``, for :func:`remove_stored`."""
    before = STORED.set(paths)
    try:
        yield
    finally:
        STORED.reset(before)


def remove_stored(spark: SparkSession, paths: list[str], docs: DataFrame) -> None:
    """Remove listed tables, but for those that ``docs`` still reads."""
    read = docs.inputFiles() if paths else []
    jvm, settings = spark._jvm, spark._jsc.hadoopConfiguration()
    for path in [p for p in paths if not any(p.rsplit("/", 1)[1] in file for file in read)]:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(settings).delete(folder, True)
        paths.remove(path)


def column(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_of(df: DataFrame) -> list[Column]:
    return [column(c) for c in df.columns]


def is_scan(df: DataFrame) -> bool:
    """Whether every row of ``df`` is a row of a file of its own: a scan, with columns and rows chosen at most."""
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter", "SubqueryAlias"):
        node = node.children().head()
    return "Relation" in node.nodeName() and "_metadata" not in df.columns


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``ROW_KEY``, which tells even equal rows apart and survives recomputation.

    The key is the row's place in its Parquet file. A DataFrame whose rows have
    no place of their own (from a join or ``explode``, local rows) is stored first.
    """
    if ROW_KEY[0] in docs.columns:
        return docs
    if not is_scan(docs):
        docs = staged(docs, "rows")
    meta = docs.metadataColumn("_metadata")
    return docs.withColumns({ROW_KEY[0]: F.xxhash64(meta["file_path"]), ROW_KEY[1]: meta["row_index"]})


def with_copies(keyed: DataFrame, copies: DataFrame, most: int) -> DataFrame:
    """Repeat each row of ``keyed`` as often as ``copies`` says: ``ROW_KEY`` and ``copies``, from 0 to ``most``.

    Rows it does not name go. What is joined are bitmaps, one for each number of
    copies and run of 32,768 rows of a file, so the texts need no shuffle.
    """
    run, place = F.call_function("bitmap_bucket_number", ROW_KEY[1]), F.call_function("bitmap_bit_position", F.col(ROW_KEY[1]))
    bits = [F.call_function("bitmap_construct_agg", F.when(F.col("copies") >= k, place)).alias(f"_place_bits{k}") for k in range(1, most + 1)]
    marks = staged(copies.where("copies > 0").groupBy(ROW_KEY[0], run.alias("_place_run")).agg(*bits), "copy-marks")
    byte = lambda k: F.conv(F.hex(F.substring(f"_place_bits{k}", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    times = sum(F.getbit(byte(k), (place % 8).cast("int")).cast("int") for k in range(1, most + 1))
    joined = join_measured(keyed.withColumn("_place_run", run), marks, [ROW_KEY[0], "_place_run"], "inner", most=5_000)
    return joined.withColumn("_place_copy", F.explode(F.array_repeat(F.lit(0), times))).select(columns_of(keyed))


def map_texts(
    df: DataFrame,
    columns: dict[str, Column | str],
    schema: str,
    make: Callable[[], Callable[[list[str]], list[list]]],
    text: Column | None = None,
    most: int | None = None,
) -> DataFrame:
    """Run a batch function over the texts of ``df``, next to some of its columns.

    ``make`` is called once per task and returns a function from a list of
    texts (null read as empty) to one list of values per column of ``schema``.
    ``text`` names another input than the column ``text``.
    With ``most`` a call gets texts of about that many bytes at most (or one longer text),
    for functions whose results are as long as their texts.
    The result has ``columns`` (name to expression) and then those of ``schema``,
    which take the place of others of the same name.
    """
    added = StructType.fromDDL(schema)
    taken = {name.lower() for name in added.names}
    columns = {name: column(c) if isinstance(c, str) else c for name, c in columns.items() if name.lower() not in taken}
    # Plain names on the way, as Spark's Arrow functions do not take dots.
    kept = df.select(*[c.alias(f"_place_{k}") for k, c in enumerate(columns.values())], (F.coalesce("text", F.lit("")) if text is None else text).alias("_place_text"))
    out = StructType([*kept.schema.fields[:-1], *added.fields])
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        types = [arrow_type(f.dataType.simpleString()) for f in added.fields]
        for batch in batches if most is None else (part for b in batches for part in portions(b, most)):
            values = function(batch.column(batch.num_columns - 1).to_pylist())
            arrays = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *arrays], names=names)

    return kept.mapInArrow(run, out).toDF(*columns, *added.names)


def portions(batch: pa.RecordBatch, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose last column, of texts, holds about ``most`` bytes."""
    ends = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False), dtype="int64")
    cuts = [0, *(np.flatnonzero(np.diff(ends // most)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield batch.slice(start, end - start)


def arrow_type(name: str) -> pa.DataType:
    """The Arrow type of a simple Spark type or an array of one."""
    if name.startswith("array<"):
        return pa.list_(arrow_type(name[6:-1]))
    simple = {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    return simple[name]


def join_measured(big: DataFrame, small: DataFrame, on: list[str], how: str, most: int = 500_000) -> DataFrame:
    """Join with a stored table of narrow rows, sent to all executors only if it has at most ``most`` rows.

    A larger one meets ``big`` in a shuffle.
    """
    return big.join(F.broadcast(small) if small.count() <= most else small, on, how)


def without_lines(text: Column, lines: Column) -> Column:
    """A text without the lines of the given numbers, counted from 0."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(lines, i)), "\n")


def full_lines(text: Column) -> Column:
    """How many lines of a text are not blank."""
    return F.size(F.filter(F.split(text, "\n", -1), lambda x: F.trim(x) != ""))


def drop_lines(docs: DataFrame, dropped: DataFrame, how: str = "left") -> DataFrame:
    """Take lines out of the texts of keyed ``docs`` and set ``n_chars`` anew.

    ``dropped`` has ``ROW_KEY`` and ``lines``, an array of numbers of lines with
    text, from 0, or null. Documents it does not name stay as they are, or go if
    ``how`` is ``inner``. Documents that lose all their lines with text go as
    well. The key columns are removed.
    """
    joined = docs.join(dropped.select(*ROW_KEY, F.col("lines").alias("_place_lines")), list(ROW_KEY), how)
    whole = F.col("_place_lines").isNull()
    joined = joined.where(whole | (F.size("_place_lines") < full_lines(F.col("text"))))
    kept = without_lines(F.col("text"), F.col("_place_lines"))
    changes = {"text": F.when(whole, F.col("text")).otherwise(kept)}
    if "n_chars" in docs.columns:
        changes["n_chars"] = F.when(whole, F.col("n_chars")).otherwise(F.length(kept).cast(docs.schema["n_chars"].dataType))
    return joined.withColumns(changes).select([column(c) for c in docs.columns if c not in ROW_KEY])
