"""Whitening of embeddings along the leading components of their covariance.

The components come from slicing the spectrum. The signs in an LDL' factorisation of the covariance less a
shift tell how many eigenvalues lie above that shift, so halving intervals isolates one eigenvalue after
another. Rayleigh quotient iteration then converges on it cubically, and two more counts
certify that it is the one with the wanted number.

Spark reduces the vectors to their sums and products; only a square matrix with one row for each
dimension comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.tables import read_table, save

COMPONENTS = 8
# Entries are turned into whole numbers: so many steps to one, from this offset.
STEPS, OFFSET = 1024, 100_000
# Whole numbers up to here are exact as 64-bit floats.
LARGEST = float(1 << 53)
# Eigenvalues at most this share of the largest apart count as equal; smaller ones than this share as zero.
SAME = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` are larger than ``shift``.

    By Sylvester's law as many as there are positive pivots in an LDL' factorisation of the
    shifted matrix. Pivots are the largest entries left; one off the diagonal makes a block of two,
    with one eigenvalue of each sign.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        size = np.abs(rest)
        row = int(np.argmax(np.diagonal(size)))
        i, j = divmod(int(size.argmax()), len(rest))
        if not size[i, j]:
            break
        # This share bounds the growth of what is left (Bunch and Parlett).
        pivots = [row] if size[row, row] >= 0.6404 * size[i, j] else [i, j]
        block = rest[np.ix_(pivots, pivots)]
        above += len(pivots) == 2 or rest[row, row] > 0
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
        rest = (rest + rest.T) / 2
    return above


def _without(vector: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    """The unit vector along the part of ``vector`` that is at right angles to those ``found``."""
    for _ in range(2):
        for other in found:
            vector = vector - (other @ vector) * other
        vector = vector / np.linalg.norm(vector)
    return vector


def _converge(matrix: np.ndarray, start: float, found: list[np.ndarray], scale: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``start`` and its unit vector, by Rayleigh quotient iteration."""

    def step(shift: float, vector: np.ndarray) -> np.ndarray:
        shifted = matrix - shift * np.eye(len(matrix))
        try:
            return _without(np.linalg.solve(shifted, vector), found)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            return _without(np.linalg.solve(shifted + scale * 1e-15 * np.eye(len(matrix)), vector), found)

    vector = _without(np.random.default_rng(len(found)).standard_normal(len(matrix)), found)
    for _ in range(3):  # towards the eigenvalue next to the start
        vector = step(start, vector)
    best, error = vector, np.inf
    for _ in range(20):
        value = vector @ matrix @ vector
        left = np.linalg.norm(matrix @ vector - value * vector)
        if left >= error:
            break
        best, error = vector, left
        vector = step(value, vector)
    return float(best @ matrix @ best), best


def leading_components(matrix: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues of a covariance, falling, and their unit vectors, one row each.

    Fewer are returned if fewer are positive. Equal eigenvalues get vectors at right angles.
    """
    scale = float(np.abs(matrix).sum(axis=1).max()) if len(matrix) else 0.0
    values, found = [], []
    for number in range(1, min(count, len(matrix)) + 1):
        low, high = SAME * scale, scale * 1.01
        if not scale or count_above(matrix, low) < number:
            break
        while True:
            # low has ``number`` eigenvalues or more above it, high fewer.
            middle = (low + high) / 2
            if count_above(matrix, middle) >= number:
                low = middle
            else:
                high = middle
            close = high - low <= SAME * scale
            alone = count_above(matrix, low) == number and count_above(matrix, high) == number - 1
            if close or (alone and high - low < 0.01 * low):
                value, vector = _converge(matrix, (low + high) / 2, found, scale)
                margin = SAME * scale
                certified = count_above(matrix, value - margin) >= number > count_above(matrix, value + margin)
                if certified or close:
                    break
        values.append(value)
        found.append(vector)
    return np.array(values), np.array(found).reshape(len(found), len(matrix))


def whole_vectors(table: DataFrame) -> DataFrame:
    """``(vec_id, x)``: each vector's entries as whole numbers, ``floor(1024 * entry) + 100000``.

    Rows without a vector, or with null or non-finite entries, are left out, as are
    those with entries too large for exact whole numbers. Repeated rows stay.
    """
    entries = table.select("vec_id", F.col("embedding").cast("array<double>").alias("e")).where("size(e) > 0")
    usable = F.forall("e", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST / STEPS / 2))
    return entries.where(usable).select("vec_id", F.transform("e", lambda c: F.floor(c * STEPS) + OFFSET).alias("x"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.vstack(vectors.to_numpy())


def covariance(vectors: DataFrame) -> tuple[int, list[int], np.ndarray]:
    """The number of ``vectors`` (column ``x``), the sum in each dimension, and their covariance."""
    sums = vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i")
    sums = sums.agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).orderBy("i").collect()
    if len({r["n"] for r in sums}) > 1:
        raise ValueError("the vectors differ in length")
    if not sums:
        return 0, [], np.empty((0, 0))
    n, totals = sums[0]["n"], [int(r["total"]) for r in sums]
    # Centred by the whole number next to the mean, products are whole numbers: their sums are
    # exact, whatever the order. What the mean is off by is taken away at the end.
    centre = np.array([t // n for t in totals])

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = np.zeros((len(centre), len(centre)))
        for batch in batches:
            if len(batch):
                off = (_matrix(batch["x"]) - centre).astype(np.float64)
                products += off.T @ off
        yield pd.DataFrame({"i": np.arange(len(centre)), "products": list(products)})

    parts = vectors.select("x").mapInPandas(multiply, "i INT, products ARRAY<DOUBLE>")
    places = parts.select("i", F.posexplode("products").alias("j", "p")).groupBy("i", "j").agg(F.sum("p").alias("p"))
    matrix = np.zeros((len(centre), len(centre)))
    for row in places.toLocalIterator():
        matrix[row["i"], row["j"]] = row["p"] / n
    off = np.array([(t - n * int(c)) / n for t, c in zip(totals, centre)])
    return n, totals, matrix - np.outer(off, off)


def whiten(table: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector of ``table`` (``vec_id``, ``embedding``) along the leading components of them all.

    Returns ``(vec_id, component, n, deviation, whitened, explained, identity_error)``, one row for each
    vector and component. ``whitened`` has mean 0, variance 1 and no correlation between components;
    ``identity_error`` is the largest departure from that, measured on the result. ``explained`` is a component's share
    of all variance. ``deviation`` is the exact squared distance from the mean, in whole numbers scaled by ``n``; null where it
    outgrows 64 bits. Vectors that :func:`whole_vectors` leaves out have no rows. Components without variance are left
    out, so equal vectors, a single one or an empty table give no rows. Vectors of different lengths are refused.
    """
    vectors = save(whole_vectors(table), "whole-vectors")
    n, totals, matrix = covariance(vectors)
    values, directions = leading_components(matrix, components)
    # Differences in whole numbers first, then the part of the mean after the point: nothing is lost to rounding.
    centre = np.array([t // n for t in totals], np.int64)
    below = [t % n for t in totals]
    scaled = (directions / np.sqrt(values)[:, None]).T if len(values) else np.empty((len(totals), 0))

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                off = _matrix(batch["x"]) - centre
                apart = off.astype(object) * n - np.array(below, object)
                yield pd.DataFrame(
                    {
                        "vec_id": batch["vec_id"],
                        "deviation": [str(d) for d in (apart * apart).sum(axis=1)],
                        "whitened": list((off - np.array([b / n for b in below])) @ scaled),
                    }
                )

    vec_id = table.schema["vec_id"].dataType.simpleString()
    found = save(vectors.mapInPandas(project, f"vec_id {vec_id}, deviation STRING, whitened ARRAY<DOUBLE>"), "whitened")
    count = len(values)
    error = None
    if count:
        pairs = [(i, j) for i in range(count) for j in range(i, count)]
        measured = found.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(measured, pairs))
    explained = F.array(*[F.lit(float(v / np.trace(matrix))) for v in values]).cast("array<double>")
    return found.select("vec_id", F.col("deviation").try_cast("bigint").alias("deviation"), F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`whiten` of the embeddings table along its eight leading components."""
    return whiten(read_table(spark, tables_dir, "embeddings"))
