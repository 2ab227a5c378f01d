"""Whitening of embeddings: components of unit variance that do not correlate.

Tables of embeddings hold many equal vectors. They are grouped first; the fit works on the
distinct vectors, each weighted by its number of rows (or by one), and each distinct vector
is whitened once and then joined back to its rows. Vectors of different lengths cannot be
compared and are fitted apart, all in the same jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.llm.stored import stored
from chanlake.llm.vector_search import whole_vectors
from chanlake.sources.tables import read_table

COMPONENTS = 8
# Added to every whole coordinate of an embedding, so that it is positive.
OFFSET = 100_000
# A component with a smaller share of the variance holds nothing but rounding errors.
LEAST_SHARE = 1e-12

PRODUCTS_DDL = "length long, place long, products array<double>"
FITS_DDL = ("length long, n long, sums array<{}>, variances array<double>, "
            "explained array<double>, identity_error double")


class Moments(NamedTuple):
    """Weighted number, sum and covariance of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


class Whitening(NamedTuple):
    """Components as columns, by falling variance, and the moments they were fitted on."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
    """The vectors of each ``length`` in a batch as a matrix, with their rows."""
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        for length in np.unique(lengths).tolist():
            rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
            flat = rows.column("vector").flatten().to_numpy(zero_copy_only=False)
            yield length, flat.reshape(rows.num_rows, -1), rows


def _add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and sum of a task's vectors."""
    found: dict[int, tuple[int, np.ndarray]] = {}
    for length, x, rows in _matrices(batches):
        weights = rows.column("weight").to_numpy()
        n, sums = found.get(length, (0, 0))
        found[length] = n + int(weights.sum()), sums + weights @ x
    for length, (n, sums) in found.items():
        same = [np.full(len(sums), v) for v in (length, n)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (same[0], np.arange(len(sums)), same[1], sums)],
            ["length", "place", "n", "sum"])


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean; whole numbers are subtracted before they are divided."""
    return (x * n - sums) / n


def _multiply(sums: dict[int, tuple[int, np.ndarray]]):
    """Weighted products of a task's centred vectors, a row for each row of the matrix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for length, x, rows in _matrices(batches):
            centred = _centred(x, *sums[length])
            weighted = centred * rows.column("weight").to_numpy()[:, None]
            found[length] = found.get(length, 0) + weighted.T @ centred
        for length, products in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(products), length)), pa.array(np.arange(len(products))),
                 pa.array(list(products), pa.list_(pa.float64()))], ["length", "place", "products"])
    return run


def _add_products(group: pa.Table) -> pa.Table:
    total = np.sum(group["products"].to_pylist(), axis=0)
    return group.slice(0, 1).set_column(
        2, "products", pa.array([total], pa.list_(pa.float64())))


def _by_length(rows: list) -> dict[int, np.ndarray]:
    """The last values of (length, place, value) rows in the order of their places."""
    found: dict[int, list] = {}
    for length, _, value in sorted((r[:3] for r in rows), key=lambda r: r[:2]):
        found.setdefault(length, []).append(value)
    return {length: np.array(values) for length, values in found.items()}


def moments(vectors: DataFrame) -> dict[int, Moments]:
    """Moments of ``vector``, counted ``weight`` times, for every value of ``length``.

    Tasks add up their own vectors. The driver gets the sums over all tasks: d numbers for
    vectors of d coordinates, and then d x d.
    """
    kind = vectors.schema["vector"].dataType.elementType.simpleString()
    totals = vectors.mapInArrow(_add_vectors, f"length long, place long, n long, sum {kind}") \
        .groupBy("length", "place").agg(F.sum("sum"), F.sum("n")).collect()
    count = {row[0]: row[3] for row in totals}
    sums = {length: (count[length], s) for length, s in _by_length(totals).items()}
    products = _by_length(vectors.mapInArrow(_multiply(sums), PRODUCTS_DDL).groupBy(
        "length", "place").applyInArrow(_add_products, PRODUCTS_DDL).collect())
    return {length: Moments(n, s, products[length] / n) for length, (n, s) in sums.items()}


def fit(found: Moments, components: int = COMPONENTS) -> Whitening:
    """The first ``components`` principal components; fewer, if the vectors are shorter."""
    variances, vectors = np.linalg.eigh(found.covariance)
    first = np.argsort(-variances, kind="stable")[:components]
    trace = np.trace(found.covariance)
    explained = variances[first] / trace if trace > 0 else np.zeros(len(first))
    return Whitening(found.n, found.sums, vectors[:, first], variances[first], explained)


def _project(fits: dict[int, Whitening]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, x, rows in _matrices(batches):
            model = fits[length]
            there = model.explained > LEAST_SHARE
            scale = np.where(there, 1 / np.sqrt(np.where(there, model.variances, 1)), 0)
            whitened = _centred(x, model.n, model.sums) @ model.components * scale
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(list(whitened), pa.list_(pa.float64()))],
                [*rows.schema.names, "whitened"])
    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS,
           count_copies: bool = True) -> tuple[DataFrame, DataFrame]:
    """Whitened coordinates of all vectors, and the fits.

    ``vectors`` has the columns ``id`` and ``vector``. The first result adds ``length`` (of
    the vector) and ``whitened``, by falling variance; a component without variance has the
    coordinate 0. The fit counts a vector as often as it occurs, or once without
    ``count_copies``. The second result has for each length the number and sums of the
    fitted vectors, the components' variances, their shares of the whole variance, and how
    far the whitened vectors' covariance is from the identity (components without variance
    left out). Null and empty vectors take no part; an empty table gives empty results.
    """
    spark, kind = vectors.sparkSession, vectors.schema["vector"].dataType.elementType
    kind = "bigint" if isinstance(kind, T.IntegralType) else "double"
    known = vectors.select("id", F.col("vector").cast(f"array<{kind}>")).where("size(vector) > 0")
    weight = F.count(F.lit(1)) if count_copies else F.first(F.lit(1)).cast("long")
    distinct = stored(known.groupBy("vector").agg(weight.alias("weight")).withColumn(
        "length", F.size("vector").cast("long")), "distinct-vectors")
    fits = {length: fit(found, components) for length, found in moments(distinct).items()}
    whitened = stored(distinct.mapInArrow(_project(fits), T.StructType(
        [*distinct.schema.fields, *T.StructType.fromDDL("whitened array<double>").fields])),
        "whitened-vectors")
    errors = {}
    for length, found in moments(whitened.select(
            "length", "weight", F.col("whitened").alias("vector"))).items():
        there = fits[length].explained > LEAST_SHARE
        errors[length] = float(np.abs(found.covariance - np.eye(len(there)))[there][:, there].max(
            initial=0))
    table = spark.createDataFrame(
        [(length, f.n, f.sums.tolist(), f.variances.tolist(), f.explained.tolist(), errors[length])
         for length, f in fits.items()], FITS_DDL.format(kind))
    return known.join(whitened.drop("weight"), "vector"), table


def whitened_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened coordinates of every embedding, in whole numbers before.

    One row for each usable row of ``embeddings`` and component: n, the exact ``deviation``
    of the vector from the mean (squared, times n squared), the coordinate, the component's
    share of the variance and the whitened vectors' ``identity_error``.
    """
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    # Spark may also add to vectors that it then leaves out, so an overflow must not fail here.
    whitened, fits = whiten(vectors.select(
        "id", F.transform("vector", lambda x: F.try_add(x, F.lit(OFFSET))).alias("vector")))
    apart = F.zip_with("vector", "sums", lambda x, s: (F.col("n") * x - s) * (F.col("n") * x - s))
    found = whitened.join(F.broadcast(fits), "length").select(
        F.col("id").alias("vec_id"), "n", "explained", "identity_error",
        F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: total + x).alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", "place").alias("explained"), "identity_error")
