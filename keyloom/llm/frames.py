"""DataFrame helpers for batched text UDFs, chunked fetching and joins with minimal shuffling."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keyloom.functions.names import unique_column_name
from keyloom.llm.arrays import split_by_size
from keyloom.operators.joins import fits_broadcast, salted_join
from keyloom.runtime import repartition_small_input

# To bound memory use, batch functions receive about this much text per call, or one longer text.
CHUNK_BYTES = 2 << 20

# Maximum number of 64-bit words in the join pre-filter bitmap: 8 MB including their indices.
BITMAP_WORDS = 1 << 19

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

TextBatchFunction = Callable[..., Sequence[object]]


def prepare_arrow_text(docs: DataFrame) -> Column:
    """Return the ``text`` column as UTF-8 bytes for an Arrow UDF, treating null as empty.

    Also lowers the session's Arrow batch size limit to ``CHUNK_BYTES``. Otherwise, several copies
    of a whole partition's text would be held outside the executor's heap.
    """
    spark = docs.sparkSession
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > CHUNK_BYTES:
        spark.conf.set(_BATCH_BYTES_SETTING, CHUNK_BYTES)
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def with_text_results(
    docs: DataFrame,
    batch_fn: TextBatchFunction,
    schema: str,
    *extra_cols: Column,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``docs``, replacing existing columns of the same name.

    ``batch_fn`` takes a chunk of the ``text`` column as a list of UTF-8 bytes, followed by the same
    rows of ``extra_cols`` as Arrow arrays, and returns one sequence per output column.
    """
    result_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_schema))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        texts, *extra_arrays = columns
        results = [pa.array([], pa.struct(fields))]
        for chunk in split_by_size(pc.binary_length(texts).to_numpy(), chunk_bytes):
            outputs = batch_fn(
                texts[chunk].to_pylist(), *(array[chunk] for array in extra_arrays)
            )
            arrays = [
                pa.array(col, field.type)
                for col, field in zip(outputs, fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    batch_udf = F.arrow_udf(apply_in_chunks, result_schema).asNondeterministic()
    result_col = unique_column_name("result", docs)
    text = prepare_arrow_text(docs)
    result_df = repartition_small_input(docs).withColumn(
        result_col, batch_udf(text, *extra_cols)
    )
    return (
        result_df.drop(*result_schema.names)
        .select("*", f"{result_col}.*")
        .drop(result_col)
    )


def fetch_in_chunks(df: DataFrame, total_bytes: int) -> Iterator[Row]:
    """Stream all rows to the driver, about ``CHUNK_BYTES`` at a time and in no particular order.

    Spark runs a job for each partition it fetches, even an empty one, and each job uses megabytes
    of driver heap. The partition count thus comes from ``total_bytes``, not the session config.
    """
    return df.repartition(total_bytes // CHUNK_BYTES + 1).toLocalIterator()


def sparse_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``left`` to a materialized table ``right`` when few left rows have a match.

    If ``right`` is too large to broadcast, a bitmap of its join key hashes is broadcast instead.
    Only rows that pass this pre-filter are shuffled, with hot keys salted. The bitmap has a fixed
    size, so more keys mean more false positives and a larger shuffle.
    """
    if fits_broadcast(right):
        return left.join(right, key, how)
    word_col = unique_column_name(f"{key}_word", left)
    bits_col = unique_column_name("bits", left)
    key_hash = F.xxhash64(F.col(key).cast(left.schema[key].dataType))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS)).alias(word_col)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = right.groupBy(word_index).agg(F.bit_or(bit_mask).alias(bits_col))
    probed = left.select("*", word_index).join(F.broadcast(bitmap), word_col, "left")
    may_match = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) != 0
    joined = salted_join(
        probed.where(may_match).drop(word_col, bits_col), right, [key], how
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        probed.where(~may_match).drop(word_col, bits_col), allowMissingColumns=True
    )
