"""Whitened principal components of embeddings, without ever forming their covariance matrix.

The eigenvectors come from a Jacobi-Davidson iteration. All it asks of the data is the product
of the centred covariance with a few vectors, which Spark adds up over blocks of rows; what it
holds on the driver are some dozen vectors as long as one embedding. Each step takes the best
approximations in a small subspace (Rayleigh-Ritz), locks those whose residual is down to
rounding errors, and widens the subspace by corrections for the rest: solutions of the
eigenvalue equation projected away from what is known, by a few steps of MINRES.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import by_batch
from roadwatch.session import new_run_dir

COMPONENTS = 4
SCALE = 256
#: Residuals count as rounding errors below this share of the largest eigenvalue.
PRECISION = 64 * np.finfo(float).eps
INNER_STEPS = 2
NEIGHBOURS = 3
MOST_STEPS = 200

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Fit:
    """What whitening needs: size and sums of the fit list, unit vectors (in columns), their variances and the total."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def scaled_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the entries times 256 rounded down, of every vector that is whole.

    Vectors go that are null, hold a null, NaN or infinity or an entry too large for a long,
    or have another length than most (of equally frequent lengths the smallest counts).
    """
    entry = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < 2.0 ** 55)
    whole = vectors.filter(F.coalesce(F.forall("embedding", lambda c: F.coalesce(entry(c), F.lit(False))), F.lit(False)) & (F.size("embedding") > 0))
    length = whole.agg(F.mode(F.size("embedding"), True)).first()[0]
    return whole.filter(F.size("embedding") == F.lit(length)).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * SCALE)).alias("x"))


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def _summed(blocks: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], dtype: str) -> np.ndarray:
    """Apply a function to every block of rows and add up the resulting arrays, all of one shape."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows, width in zip(batch.column("rows"), batch.column("width")):
                found = of_block(np.frombuffer(rows.as_py(), np.int64).reshape(-1, width.as_py()))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "value"])

    rows = blocks.mapInArrow(partial, f"at long, value {dtype}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    values = np.zeros(len(rows), dtype=np.int64 if dtype == "long" else float)
    values[[r["at"] for r in rows]] = [r["value"] for r in rows]
    return values


def fit(scaled: DataFrame, components: int = COMPONENTS) -> Fit | None:
    """The leading components of the distinct vectors of ``scaled``; None if it has no rows.

    There are fewer than ``components`` where the vectors vary in fewer directions.
    """
    def pack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = matrix(batch.column("x")).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary()), pa.array([rows.shape[1]], pa.int32())], names=["rows", "width"])

    path = new_run_dir(scaled.sparkSession, "fit_list")
    scaled.select("x").distinct().transform(by_batch(pack, "rows binary, width int")).write.parquet(path)
    blocks = scaled.sparkSession.read.schema("rows binary, width int").parquet(path).filter("length(rows) > 0")
    sums = _summed(blocks, lambda x: np.append(x.sum(axis=0), len(x)), "long")
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]
    mean = sums / n
    total = _summed(blocks, lambda x: np.array([np.square(x - mean).sum()]), "double")[0] / n

    def product(vectors: np.ndarray) -> np.ndarray:
        def centred(x: np.ndarray) -> np.ndarray:
            x = x - mean
            return x.T @ (x @ vectors)
        return _summed(blocks, centred, "double").reshape(vectors.shape) / n

    values, found = leading_eigenvectors(product, len(sums), min(components, len(sums)))
    varies = values > total * PRECISION
    values, found = values[varies], found[:, varies]
    error = 0.0
    if len(values):
        covariance = found.T @ product(found) / np.sqrt(np.outer(values, values))
        error = float(np.abs(covariance - np.eye(len(values))).max())
    return Fit(n, sums, found, values, float(total), error)


def leading_eigenvectors(product: Product, size: int, wanted: int, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products only."""
    # A product costs much the same for one vector or some dozen, so neighbours of the wanted ones are improved too.
    block = min(size, NEIGHBOURS * wanted)
    widest = min(size, 4 * block)
    basis = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, block)))[0]
    image = product(basis)
    for _ in range(MOST_STEPS):
        small = basis.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        ritz, ritz_image = basis @ turn, image @ turn
        found, value = ritz[:, :block], values[:block]
        residual = ritz_image[:, :block] - found * value
        active = np.linalg.norm(residual, axis=0) > PRECISION * max(values[0], np.finfo(float).tiny)
        if not active[:wanted].any() or basis.shape[1] == size:
            return value[:wanted], found[:, :wanted]
        if basis.shape[1] + active.sum() > widest:
            basis, image = ritz[:, :2 * block], ritz_image[:, :2 * block]
        # Locked vectors and all current ones are projected out, so corrections bring in new directions only.
        away = lambda t: t - found @ (found.T @ t)
        shift = value[active]
        correction = minres(lambda t: away(product(away(t)) - away(t) * shift), -away(residual[:, active]), INNER_STEPS)
        for _ in range(2):
            correction = correction - basis @ (basis.T @ correction)
            correction, scale = np.linalg.qr(correction)
        new = correction[:, np.abs(np.diag(scale)) > 0.5]
        if not new.shape[1]:
            return value[:wanted], found[:, :wanted]
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError("the eigenvectors did not settle")


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column, that share each product."""
    safe = lambda a, b: np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b != 0)
    beta = np.linalg.norm(right, axis=0)
    before, now = np.zeros_like(right), safe(right, beta)
    solution, way_before, way = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    left, coupling = beta, np.zeros_like(beta)
    cos_before = cos = np.ones_like(beta)
    sin_before = sin = np.zeros_like(beta)
    for _ in range(steps):
        then = product(now) - coupling * before
        alpha = (now * then).sum(axis=0)
        then = then - alpha * now
        beta = np.linalg.norm(then, axis=0)
        diagonal = cos * alpha - cos_before * sin * coupling
        second, third = sin * alpha + cos_before * cos * coupling, sin_before * coupling
        length = np.hypot(diagonal, beta)
        cos_before, sin_before, cos, sin = cos, sin, safe(diagonal, length), safe(beta, length)
        way_before, way = way, safe(now - third * way_before - second * way, length)
        solution = solution + cos * left * way
        left = -sin * left
        before, now, coupling = now, safe(then, beta), beta
    return solution


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every embedding on the leading components of all distinct ones, scaled to variance 1.

    ``vectors`` needs vec_id and embedding; other columns are ignored. See :func:`scaled_vectors`
    for what counts as a vector. Returns a row per vector and component: vec_id, component (from
    1), n (distinct vectors), deviation (sum over all dimensions of ``(n * x - sum)**2``, null if
    beyond a long), whitened, explained (share of the total variance) and identity_error (how far
    the covariance of the whitened vectors is from the identity). Components without variance have
    no rows, so vectors that are all equal, and an empty table, give none.
    """
    scaled = scaled_vectors(vectors)
    fitted = fit(scaled, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fitted is None or not len(fitted.variances):
        return scaled.sparkSession.createDataFrame([], schema)

    def project(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows, count = matrix(batch.column("x")), len(fitted.variances)
        wide = float(fitted.n) * np.abs(rows).max(initial=0) + np.abs(fitted.sums.astype(float)).max() > np.sqrt(2.0 ** 62 / rows.shape[1])
        apart = rows.astype(object if wide else np.int64) * fitted.n - fitted.sums
        deviation = [d if d < 1 << 63 else None for d in np.square(apart).sum(axis=1).tolist()]
        whitened = apart.astype(float) / fitted.n @ fitted.vectors / np.sqrt(fitted.variances)
        each = np.repeat(np.arange(len(rows)), count)
        same = lambda value: pa.array(np.full(len(each), value))
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows))), same(fitted.n),
             pa.array(deviation, pa.int64()).take(pa.array(each)), pa.array(whitened.ravel()),
             pa.array(np.tile(fitted.variances / fitted.total, len(rows))), same(fitted.identity_error)], names=[c.split()[0] for c in schema.split(", ")])

    return scaled.transform(by_batch(project, schema))
