"""Compute the leading eigenvector of the Gram matrix of sparse vectors.

The matrix is never materialized. It is a sum of one outer product per step, so the cells are
grouped by step once, and each iteration multiplies the matrix by a few trial vectors within those
partitions. Restarted block Lanczos iteration chooses the trial vectors. Only vectors with one entry
per member are collected to the driver.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.keyed import skew_safe_lookup
from tickloom.operators.tiles import PreparedVectors
from tickloom.storage import materialize

# Maximum total entries in one iteration's trial vectors, which bounds the broadcast size.
MAX_TRIAL_VECTOR_ENTRIES = 2**21

_MAX_TRIAL_VECTORS = 16
_PASSES_PER_RESTART = 12
_RELATIVE_RESIDUAL = 1e-11
_MAX_PASSES = 500


def leading_eigenvector(vectors: PreparedVectors) -> tuple[float, DataFrame]:
    """Return the largest eigenvalue and its unit eigenvector, as one ``entry`` per ``member``.

    The vectors must belong to one family. The sign is chosen so the entries' sum is non-negative.
    """
    if vectors.largest_family == 0:
        return 0.0, vectors.members.select("member", F.lit(0.0).alias("entry"))
    if vectors.largest_family > MAX_TRIAL_VECTOR_ENTRIES:
        raise ValueError(
            f"Cannot solve for more than {MAX_TRIAL_VECTOR_ENTRIES} members."
        )
    spark = vectors.cells.sparkSession
    members = vectors.members.select("member").toArrow().sort_by("member")["member"]
    member_indices = spark.createDataFrame(
        pa.table({"member": members, "place": np.arange(len(members))})
    )
    indexed_cells = skew_safe_lookup(
        vectors.cells, member_indices, ["member"], spread_by="step"
    )
    steps = indexed_cells.groupBy("step").agg(
        F.collect_list(F.struct("place", "value")).alias("cells")
    )
    steps = materialize(steps.select("cells.place", "cells.value"), "steps")

    eigenvalue, entries = block_lanczos(
        lambda trial_vectors: _multiply(steps, trial_vectors), len(members)
    )
    eigenvector = pa.table(
        {"member": members, "entry": entries * np.copysign(1, entries.sum())}
    )
    return eigenvalue, spark.createDataFrame(eigenvector)


def _multiply(steps: DataFrame, trial_vectors: np.ndarray) -> np.ndarray:
    """Multiply the Gram matrix by each row of ``trial_vectors``."""
    broadcast_vectors = steps.sparkSession.sparkContext.broadcast(trial_vectors)
    columns = [f"image_{i}" for i in range(len(trial_vectors))]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros_like(broadcast_vectors.value)
        for batch in batches:
            step_indices = pc.list_parent_indices(batch["place"]).to_numpy()
            member_indices, values = (
                column.flatten().to_numpy() for column in batch.columns
            )
            for vector, product in zip(broadcast_vectors.value, products):
                dot_products = np.bincount(
                    step_indices, values * vector[member_indices]
                )
                product += np.bincount(
                    member_indices, values * dot_products[step_indices], len(product)
                )
        nonzero_indices = np.flatnonzero(products.any(axis=0))
        yield pa.record_batch(
            [nonzero_indices, *products[:, nonzero_indices]], ["place", *columns]
        )

    schema = ", ".join(["place BIGINT", *(f"{name} DOUBLE" for name in columns)])
    totals = steps.mapInArrow(multiply_partition, schema).groupBy("place").sum(*columns)
    member_indices, *sums = totals.toArrow().columns
    broadcast_vectors.unpersist()
    products = np.zeros_like(trial_vectors)
    products[:, member_indices.to_numpy()] = [column.to_numpy() for column in sums]
    return products


def _orthonormalize_candidates(
    candidates: np.ndarray, basis: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return orthonormal rows spanning the candidates' components orthogonal to the basis."""
    for threshold in (tolerance, 0.5):
        residuals = candidates - candidates @ basis.T @ basis
        _, singular_values, singular_vectors = np.linalg.svd(
            residuals, full_matrices=False
        )
        candidates = singular_vectors[singular_values > threshold]
    return candidates


def block_lanczos(
    multiply: Callable[[np.ndarray], np.ndarray], dimension: int
) -> tuple[float, np.ndarray]:
    """Return the largest eigenvalue and its eigenvector for the symmetric operator ``multiply``."""
    block_size = min(
        _MAX_TRIAL_VECTORS, dimension, MAX_TRIAL_VECTOR_ENTRIES // dimension
    )
    basis = products = np.empty((0, dimension))
    trial_vectors = _orthonormalize_candidates(
        np.random.default_rng(0).normal(1, 1, (block_size, dimension)), basis, 0
    )
    for _ in range(_MAX_PASSES):
        basis = np.vstack([basis, trial_vectors])
        products = np.vstack([products, multiply(trial_vectors)])
        ritz_values, coefficients = np.linalg.eigh(basis @ products.T)
        ritz_values = ritz_values[-2 * block_size :]
        coefficients = coefficients[:, -2 * block_size :].T
        ritz_vectors = coefficients @ basis
        ritz_products = coefficients @ products
        residuals = (ritz_products - ritz_values[:, None] * ritz_vectors)[-block_size:]
        tolerance = _RELATIVE_RESIDUAL * ritz_values[-1]
        if np.linalg.norm(residuals[-1]) <= tolerance:
            return float(ritz_values[-1]), ritz_vectors[-1]
        if len(basis) >= _PASSES_PER_RESTART * block_size:
            basis, products = ritz_vectors, ritz_products
        trial_vectors = _orthonormalize_candidates(residuals, basis, tolerance / 10)
    raise RuntimeError(f"The eigenvector did not settle within {_MAX_PASSES} passes.")
