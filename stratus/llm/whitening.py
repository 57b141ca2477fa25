"""Whitening of embeddings: uncorrelated components of unit variance.

Each distinct vector counts once. Its centred rows form the blocks of a
``BlockMatrix``; the matrix times its transpose gives the scatter, whose
eigenvectors, scaled, are the whitening matrix that the blocks are multiplied
by. Only sums, scatter and whitening matrix, whose size depends on the length
of a vector alone, pass through the driver.

Rows whose vector is null or has null, infinite or NaN entries are left out,
and so are vectors of another length than most. Equal vectors get equal
results, in however many rows. A component without variance has null values.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.session import scratch_path

BLOCK_ROWS = 1024
#: Blocks that one task multiplies, so that a task's share stays the same at every size.
TASK_BLOCKS = 32
#: Eigenvalues below this share of all variance are rounding errors.
LEAST_SHARE = 1e-12
RESULT = "struct<component:int,vectors:long,deviation:decimal(38,0),whitened:double,explained:double,identity_error:double>"


@dataclass
class Components:
    """The strongest components: eigenvectors as columns, and the share of variance each explains."""

    whitening: np.ndarray
    explained: np.ndarray

    @classmethod
    def of(cls, covariance: np.ndarray, count: int) -> Components:
        values, vectors = np.linalg.eigh(covariance)
        values, vectors = values[::-1][:count], vectors[:, ::-1][:, :count]
        varied = values > LEAST_SHARE * np.trace(covariance)
        return cls(vectors[:, varied] / np.sqrt(values[varied]), values[varied] / np.trace(covariance))


def whole_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """The usable rows with their vector as whole numbers in ``x`` and its 128-bit hash."""
    entries = F.col(vector)
    finite = F.forall(entries, lambda entry: entry.isNotNull() & ~F.isnan(entry) & (F.abs(entry) != float("inf")))
    usable = rows.where(entries.isNotNull() & (F.size(entries) > 0) & finite)
    x = F.transform(entries, lambda entry: F.floor(entry.cast("double") * scale).cast("long"))
    return usable.withColumn("x", x).withColumn("hash", F.struct(F.xxhash64("x").alias("a"), F.xxhash64(F.lit("second"), "x").alias("b")))


def centred_blocks(vectors: DataFrame, mean: np.ndarray) -> RDD:
    """Numbered blocks of up to 1,024 centred vectors, as ``((hashes, values), number)``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                values = part["x"].flatten().to_numpy().reshape(part.num_rows, len(mean)) - mean
                hashes = np.stack([part[name].to_numpy() for name in ("a", "b")], axis=1)
                yield pa.RecordBatch.from_pydict({"hashes": [hashes.tobytes()], "values": [values.tobytes()]})

    return vectors.select("hash.*", "x").mapInArrow(blocks, "hashes binary, values binary").rdd.zipWithIndex()


def block_matrix(blocks: RDD, columns: int) -> BlockMatrix:
    """The blocks as one matrix; rows that a block lacks are zero, which changes no product."""

    def dense(values: bytes) -> DenseMatrix:
        block = np.zeros((BLOCK_ROWS, columns))
        rows = np.frombuffer(values).reshape(-1, columns)
        block[: len(rows)] = rows
        return DenseMatrix(BLOCK_ROWS, columns, block.ravel(order="F"))

    return BlockMatrix(blocks.map(lambda block: ((block[1], 0), dense(block[0]["values"]))), BLOCK_ROWS, columns)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, summed over many tasks.

    Python's ``multiply`` lacks the argument that splits the long dimension
    and would gather all rows in one task, so the Scala method is called.
    """
    splits = -(-matrix.numRows() // (BLOCK_ROWS * TASK_BLOCKS))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitened_vectors(blocks: RDD, whitened: BlockMatrix) -> DataFrame:
    """The whitened values of every vector by its hash."""

    def rows(block: tuple[int, tuple[np.ndarray, bytes]]) -> Iterator[tuple[tuple[int, int], list[float]]]:
        values, hashes = block[1]
        for key, row in zip(np.frombuffer(hashes, np.int64).reshape(-1, 2).tolist(), values.tolist()):
            yield tuple(key), row

    values = whitened.blocks.map(lambda block: (block[0][0], block[1].toArray()))
    joined = values.join(blocks.map(lambda block: (block[1], bytes(block[0]["hashes"]))))
    return joined.flatMap(rows).toDF("hash struct<a:long,b:long>, values array<double>")


def squared_deviation(vectors: int, sums: list[int]) -> Column:
    """Squared distance of ``x`` from the mean, times the squared number of vectors, exactly."""
    differences = F.zip_with("x", F.lit(sums), lambda entry, total: (entry * vectors - total).cast("decimal(19,0)"))
    start = F.lit(0).cast("decimal(38,0)")
    return F.aggregate(differences, start, lambda total, entry: (total + entry * entry).cast("decimal(38,0)"))


def whiten(rows: DataFrame, vector: str = "embedding", scale: int = 256, count: int = 4) -> DataFrame:
    """``rows`` once for each of their ``count`` strongest components, in the struct ``whitening``.

    Entries are taken as whole multiples of 1 / ``scale``, rounded down. The
    struct replaces a column of its name; it holds ``component`` from 1,
    ``vectors`` (distinct ones), ``deviation`` (of the row's vector from the
    mean, exact), ``whitened``, ``explained`` (share of variance) and
    ``identity_error`` (how far the whitened covariance is from the identity).
    """
    spark = rows.sparkSession
    others = [name for name in rows.columns if name != "whitening"]
    usable = whole_vectors(rows.select(F.struct(*others).alias("row"), F.col(vector).alias("vector")), "vector", scale)
    path = scratch_path(spark, "distinct-vectors")
    usable.select("x", "hash").dropDuplicates(["x"]).write.parquet(path)
    distinct = spark.read.parquet(path)
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return rows.select(*others, F.lit(None).cast(RESULT).alias("whitening")).where("false")
    length, vectors = lengths
    distinct = distinct.where(F.size("x") == length)
    entries = distinct.select(F.posexplode("x").alias("position", "entry"))
    sums = [total for _, total in sorted(entries.groupBy("position").agg(F.sum("entry")).collect())]

    blocks = centred_blocks(distinct, np.array(sums, dtype=np.float64) / vectors)
    matrix = block_matrix(blocks, length)
    components = Components.of(scatter(matrix) / vectors, count)
    kept = len(components.explained)
    if kept:
        whitening = DenseMatrix(length, kept, components.whitening.ravel(order="F"))
        whitened = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), whitening)], 1), length, kept))
        error = float(np.abs(scatter(whitened) / vectors - np.eye(kept)).max())
        values = whitened_vectors(blocks, whitened)
    else:
        error, values = None, distinct.select("hash", F.array().cast("array<double>").alias("values"))

    described = usable.where(F.size("x") == length).select("row", "hash", squared_deviation(vectors, sums).alias("deviation"))
    number = F.explode(F.sequence(F.lit(1), F.lit(min(count, length)))).alias("component")
    explained = F.lit([float(share) for share in components.explained]).cast("array<double>")
    result = F.struct(
        "component",
        F.lit(vectors).cast("long").alias("vectors"),
        "deviation",
        F.get("values", F.col("component") - 1).alias("whitened"),
        F.get(explained, F.col("component") - 1).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
    return described.join(values, "hash").select("*", number).select("row.*", result.alias("whitening"))
