"""Whitening of embeddings along their strongest principal components.

The covariance matrix is never built. A block of trial directions Q is multiplied
by it in passes over the centred vectors, XᵀXQ, each summed in Spark. A Chebyshev
polynomial of such products damps the directions of small variance and lifts the
others; QR and a Rayleigh-Ritz step then turn the block into components. This repeats
until the residual of every component is at the limit of double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.sources.storage import stored
from ratewise.sources.tables import read_table

COMPONENTS = 32
#: Further directions beside the wanted ones; they speed up convergence.
GUARD = 16
DEGREE = 12
LANCZOS_STEPS = 10
MAX_FILTERS = 60
#: Largest residual of a component, and least eigenvalue that counts, as parts of the largest eigenvalue.
PRECISION = 1e-13
BLOCK_ROWS = 8192

FINITE = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
SCALE, SHIFT = 64, 1_000_000

SCHEMA = "vec_id long, component int, n long, deviation decimal(38, 0), whitened double, explained double, identity_error double"


def _packed(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of vectors, (n_rows, ids, matrix), of which a pass reads only the matrices."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                matrix = part.column("vector").flatten().to_numpy().astype("<i8")
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, pa.schema([("vec_id", pa.int64())])) as writer:
                    writer.write_batch(part.select(["vec_id"]))
                yield pa.record_batch(
                    {
                        "n_rows": pa.array([len(part)], pa.int64()),
                        "ids": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                        "matrix": pa.array([matrix.tobytes()], pa.binary()),
                    }
                )

    rows = vectors.where(F.size("vector") == size).select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return stored(rows.mapInArrow(pack, "n_rows long, ids binary, matrix binary"), "vectors")


def _matrices(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    return (np.frombuffer(matrix.as_py(), "<i8").reshape(-1, size) for matrix in batch.column("matrix"))


def _summed(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over all matrices; one small array per task is shuffled and only the sum reaches the caller."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for matrix in _matrices(batch, size):
                value = part(matrix)
                total = value if total is None else total + value
        if total is not None:
            yield pa.record_batch({"cell": pa.array(np.arange(total.size), pa.int64()), "value": pa.array(total.ravel())})

    cells = blocks.select("matrix").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    table = cells.toArrow()
    return table.column("value").to_numpy()[np.argsort(table.column("cell").to_numpy())]


def _least_eigenvalue(product: Callable[[np.ndarray], np.ndarray], size: int, rng: np.random.Generator) -> float:
    """A value close to the least eigenvalue, mostly below it, from some steps of Lanczos."""
    basis = [rng.standard_normal(size)]
    basis[0] /= np.linalg.norm(basis[0])
    diagonal, beside = [], []
    for _ in range(min(size, LANCZOS_STEPS)):
        rest = product(basis[-1][:, None])[:, 0]
        diagonal.append(float(basis[-1] @ rest))
        known = np.stack(basis)
        rest = rest - known.T @ (known @ rest)
        rest -= known.T @ (known @ rest)
        beside.append(float(np.linalg.norm(rest)))
        if beside[-1] <= PRECISION * max(diagonal):
            beside[-1] = 0.0
            break
        basis.append(rest / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:-1], 1) + np.diag(beside[:-1], -1))
    return max(0.0, float(values[0] - beside[-1] * abs(vectors[-1, 0])))


def principal_components(product: Callable[[np.ndarray], np.ndarray], size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies a matrix of ``size`` rows by a symmetric positive
    semidefinite matrix. Fails if the eigenvectors do not settle.
    """
    rng = np.random.default_rng(20240517)
    least = _least_eigenvalue(product, size, rng) if wanted + GUARD < size else 0.0
    block = np.linalg.qr(rng.standard_normal((size, min(size, wanted + GUARD))))[0]
    previous = np.inf
    for _ in range(MAX_FILTERS):
        image = product(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:wanted].max()
        # At the limit of rounding the residual stops falling.
        if residual <= PRECISION * values[0] or (residual <= 100 * PRECISION * values[0] and residual > previous / 2):
            return values[:wanted], block[:, :wanted]
        previous = residual
        # The polynomial stays small between ``least`` and the block's least value and grows fast above.
        cut = max(values[-1], least + 1e-9 * values[0])
        centre, half = (cut + least) / 2, (cut - least) / 2
        scale = first = half / (values[0] - centre)
        before, block = block, (image - centre * block) * (scale / half)
        for _ in range(DEGREE - 1):
            following = 1 / (2 / first - scale)
            before, block = block, (product(block) - centre * block) * (2 * following / half) - scale * following * before
            scale = following
        block = np.linalg.qr(block)[0]
    raise ArithmeticError("the principal components did not settle")


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates along the strongest components, each with variance 1.

    ``vectors`` has vec_id and vector, an array of whole numbers without nulls. One
    row for each vector and component: vec_id, component (from 1, by falling
    variance), n (number of vectors), deviation (sum over the dimensions of
    (n·x − total)², exact), whitened, explained (the component's part of the
    variance) and identity_error (how far the coordinates' covariance is from the
    identity at most).

    Rows with a null or empty vector are left out, and so are vectors whose length
    is not the most frequent one. Repeated rows and ids count and return each time.
    Components without variance are left out, so equal vectors, a single one or an
    empty table give no rows. Other columns are ignored.
    """
    spark = vectors.sparkSession
    sizes = vectors.where("size(vector) > 0").groupBy(F.size("vector").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], SCHEMA)
    size, n = common
    blocks = _packed(vectors, size)
    totals = _summed(blocks, size, lambda x: x.sum(0), "long")
    centred = lambda x: (n * x - totals) / n  # whole numbers up to the division
    trace = float(_summed(blocks, size, lambda x: np.square(centred(x)).sum(0)).sum()) / n
    if trace == 0:
        return spark.createDataFrame([], SCHEMA)

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            z = centred(x)
            return z.T @ (z @ block)

        return _summed(blocks, size, part).reshape(block.shape) / n

    values, directions = principal_components(product, size, min(components, size))
    counted = values > PRECISION * values[0]
    values, directions = values[counted], directions[:, counted]
    weights = directions / np.sqrt(values)
    identity_error = float(np.abs(weights.T @ product(weights) - np.eye(len(values))).max())
    explained = values / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for ids, matrix in zip(batch.column("ids"), _matrices(batch, size)):
                ids = pa.ipc.open_stream(ids.as_py()).read_all().column("vec_id").combine_chunks()
                off = n * matrix - totals
                small = int(np.abs(off).max()) ** 2 * size < 2**63
                deviation = np.square(off if small else off.astype(object)).sum(1)
                deviation = pa.array(deviation.tolist(), pa.decimal128(38, 0))
                whitened = (off / n) @ weights
                each = np.repeat(np.arange(len(ids)), k)
                yield pa.record_batch(
                    {
                        "vec_id": ids.take(pa.array(each)),
                        "component": pa.array(np.tile(np.arange(1, k + 1), len(ids)), pa.int32()),
                        "n": pa.array(np.full(len(each), n), pa.int64()),
                        "deviation": deviation.take(pa.array(each)),
                        "whitened": pa.array(whitened.ravel()),
                        "explained": pa.array(np.tile(explained, len(ids))),
                        "identity_error": pa.array(np.full(len(each), identity_error)),
                    }
                )

    return blocks.mapInArrow(project, SCHEMA)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings, scaled to whole numbers, along their 32 strongest components."""
    vector = F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE) + SHIFT)
    vectors = read_table(spark, data_dir, "embeddings").where(FINITE).select("vec_id", vector.alias("vector"))
    return whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))
