"""Whitening of embeddings: uncorrelated components of unit variance, exactly determined.

Components are eigenvectors of the vectors' covariance. Vectors are turned into integers,
so their scatter matrix is exact. Its characteristic polynomial is computed modulo many
primes, one Hessenberg reduction each, and put together by Chinese remaindering. As all
roots are real, sign changes of the shifted polynomial count the roots above any number,
which isolates them to high precision, repeated ones included. Each component then comes
from inverse iteration close to its root. No step depends on how far apart or how small
the eigenvalues are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from math import comb, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .vectors import matrix

#: Vectors are scaled by SCALE, rounded down and moved by OFFSET, which leaves covariances alone.
SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 16
#: Largest absolute component that is turned into an integer.
LARGEST = 2.0 ** 44
#: Bits to which roots are known beyond their size, and bits of working precision beyond that.
ROOT_BITS, GUARD_BITS = 96, 64
#: Integer products are summed in float64 as long as they stay below this, and in pieces else.
EXACT = 2.0 ** 53
PIECE_BITS = 20


@dataclass
class Scatter:
    """n vectors, the sums of their components, and n squared times their covariance."""

    n: int
    sums: list[int]
    matrix: list[list[int]]


@dataclass
class Whitening:
    """What turns a vector into its components."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and ``y``, the integer components without OFFSET, of vectors that take part."""
    whole = vectors.selectExpr("cast(vec_id as bigint) vec_id", "cast(embedding as array<double>) embedding")
    whole = whole.where(f"forall(embedding, c -> c is not null and abs(c) <= {LARGEST!r}D)")
    return whole.select("vec_id", F.transform("embedding", lambda c: F.floor(c * SCALE)).alias("y"))


def pieces(y: np.ndarray) -> list[np.ndarray]:
    """Matrices of small integers that add up to ``y`` when weighted by powers of 2**PIECE_BITS."""
    parts = []
    while len(parts) == 0 or y.any():
        low = ((y + (1 << PIECE_BITS - 1)) & ((1 << PIECE_BITS) - 1)) - (1 << PIECE_BITS - 1)
        parts.append(low.astype(float))
        y = (y - low) >> PIECE_BITS
    return parts


def products(y: np.ndarray) -> np.ndarray:
    """Sums of products of each two columns, as integers of any size."""
    rows = int(EXACT) >> 2 * PIECE_BITS - 2
    total = np.zeros((y.shape[1], y.shape[1]), object)
    for start in range(0, len(y), rows):
        parts = pieces(y[start:start + rows])
        for i, a in enumerate(parts):
            for j, b in enumerate(parts):
                total += (a.T @ b).astype(np.int64).astype(object) << PIECE_BITS * (i + j)
    return total


def scatter(vectors: DataFrame, width: int) -> Scatter:
    """Sums over the distinct vectors (``y``), merged from one row per task and matrix row."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, squares = 0, np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            y = matrix(batch.column("y"), width)
            n, sums, squares = n + len(y), sums + y.astype(object).sum(axis=0), squares + products(y)
        if n:
            rows = [[n, *sums], *squares]
            yield pa.RecordBatch.from_arrays([pa.array(range(width + 1)), pa.array([[str(x) for x in row] for row in rows])],
                                             ["line", "numbers"])

    parts = vectors.select("y").distinct().mapInArrow(summed, "line bigint, numbers array<string>")
    lines = (parts.select("line", F.posexplode("numbers").alias("at", "number"))
             .groupBy("line", "at").agg(F.sum(F.col("number").cast("decimal(38,0)")).alias("total")).collect())
    table = [[0] * (width + 1) for _ in range(width + 1)]
    for row in lines:  # width squared numbers, however many vectors
        table[row["line"]][row["at"]] = int(row["total"])
    n, sums = table[0][0], table[0][1:]
    return Scatter(n, sums, [[n * table[i + 1][j] - sums[i] * sums[j] for j in range(width)] for i in range(width)])


def primes_below(limit: int, count: int) -> list[int]:
    """The ``count`` largest odd primes below ``limit``, largest first."""
    divisors = np.arange(3, isqrt(limit) + 1, 2)
    candidates = range(limit - 1 - limit % 2, 3, -2)
    return list(islice((n for n in candidates if (n % divisors[divisors < n]).all()), count))


def polynomial_modulo(a: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(x - a) modulo a prime below 2**31, lowest power first.

    The matrix is brought to Hessenberg form by similarity transformations; the polynomials
    of its leading parts then follow from each other.
    """
    h, size = a % prime, len(a)
    for k in range(size - 2):
        pivot = k + 1 + int(np.argmax(h[k + 1:, k] != 0))
        if not h[pivot, k]:
            continue
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factors = h[k + 2:, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2:] = (h[k + 2:] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2:] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for k in range(size):
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - h[k, k] * leading[k]) % prime
        below = 1
        for i in range(k - 1, -1, -1):
            below = below * int(h[i + 1, i]) % prime
            leading[k + 1] = (leading[k + 1] - below * int(h[i, k]) % prime * leading[i]) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, a: list[list[int]]) -> list[int]:
    """Coefficients of det(x - a) for a matrix with non-negative eigenvalues, lowest power first.

    The coefficient of x**(size - k) is at most comb(size, k) * (trace / size)**k, which
    says how many primes are needed. The primes are shared out among tasks.
    """
    size, trace = len(a), sum(a[i][i] for i in range(len(a)))
    largest = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_below(2 ** 31, (2 * largest).bit_length() // 30 + 1)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("prime").to_pylist()
            rows = [polynomial_modulo(np.array([[x % p for x in row] for row in a], np.int64), p).tolist() for p in own]
            yield pa.RecordBatch.from_arrays([batch.column("prime"), pa.array(rows, pa.list_(pa.int64()))], ["prime", "rests"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rests = (spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(tasks)
             .mapInArrow(reduce, "prime bigint, rests array<bigint>").collect())
    everything = prod(primes)
    weights = [(others := everything // row["prime"]) * pow(others, -1, row["prime"]) for row in rests]
    sums = [sum(w * row["rests"][k] for w, row in zip(weights, rests)) % everything for k in range(size + 1)]
    return [x - everything if 2 * x > everything else x for x in sums]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above an integer, repeated ones counted as often, if all are real.

    These are the sign changes among the coefficients of the polynomial in x - point.
    """
    shifted = list(polynomial)
    for k in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, k - 1, -1):
            shifted[i] += point * shifted[i + 1]
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> tuple[list[tuple[int, int]], int]:
    """The largest positive roots, falling, each with the number of times it occurs, and a power.

    Roots are integers in units of 2**-power. Those that agree in ROOT_BITS bits count as one.
    """
    size = len(polynomial) - 1
    zeros = next((k for k, x in enumerate(polynomial) if x), size)
    polynomial = polynomial[zeros:]  # without the roots that are 0
    size -= zeros
    if not size:
        return [], 0
    # The sum of all roots bounds the largest, the sum of their reciprocals the smallest.
    high_bits = abs(polynomial[-2]).bit_length() + 1
    power = ROOT_BITS + max(0, abs(polynomial[1]).bit_length() - abs(polynomial[0]).bit_length() + 1)
    scaled = [x << power * (size - k) for k, x in enumerate(polynomial)]
    found: list[tuple[int, int]] = []
    waiting = [(0, 1 << high_bits + power, size, 0)]  # low, high, roots above low, roots above high
    while waiting and sum(times for _, times in found) < count:
        low, high, above_low, above_high = waiting.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if high - low <= max(1, low >> ROOT_BITS):
            found.append((high, inside))
        elif inside == 1:
            found.append((single_root(scaled, low, high), 1))
        else:
            middle = (low + high) // 2
            above = roots_above(scaled, middle)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found, power


def single_root(polynomial: list[int], low: int, high: int) -> int:
    """The only root above ``low`` and up to ``high``, by halving."""
    def sign(x: int) -> bool:
        value = 0
        for coefficient in reversed(polynomial):
            value = value * x + coefficient
        return value > 0

    if (at_high := sign(high)) == sign(low):
        return high
    while high - low > max(1, low >> ROOT_BITS):
        middle = (low + high) // 2
        low, high = (low, middle) if sign(middle) == at_high else (middle, high)
    return high


def null_space(a: list[list[int]], root: int, power: int, times: int) -> np.ndarray:
    """Unit vectors that span the eigenvectors of a root, one per time that it occurs.

    Inverse iteration with fixed-point integers: systems with a - root are solved for
    ``times`` starting vectors at once, and the solutions made orthogonal.
    """
    size, bits = len(a), power + ROOT_BITS + GUARD_BITS + max(abs(x) for row in a for x in row).bit_length()
    one = 1 << bits
    system = np.array([[x << bits for x in row] for row in a], object)
    # Slightly beside the root, by less than it is known to, so that no pivot is zero.
    beside = (root << bits - power) + (root << bits - power >> ROOT_BITS - 8) + 1
    system[np.diag_indices(size)] -= beside
    start = np.random.default_rng(0).integers(-1000, 1000, (size, times)).astype(object)
    vectors = start * one
    order = list(range(size))
    factors = []
    for k in range(size):
        pivot = max(range(k, size), key=lambda i: abs(system[i, k]))
        system[[k, pivot]] = system[[pivot, k]]
        order[k], order[pivot] = order[pivot], order[k]
        for f in factors:
            f[[k, pivot]] = f[[pivot, k]]
        factor = np.zeros(size, object)
        if system[k, k] == 0:
            system[k, k] = 1
        factor[k + 1:] = (system[k + 1:, k] << bits) // system[k, k]
        system[k + 1:] -= factor[k + 1:, None] * system[k] >> bits
        factors.append(factor)
    for _ in range(2):
        x = vectors[order]
        for k, factor in enumerate(factors):
            x = x - (factor[:, None] * x[k] >> bits)
        for k in range(size - 1, -1, -1):
            x[k] = (x[k] - (system[k, k + 1:, None] * x[k + 1:]).sum(axis=0) // one << bits) // system[k, k]
        vectors = orthonormal(x, bits)
    return np.array([[v / one for v in row] for row in vectors.tolist()]).T


def orthonormal(x: np.ndarray, bits: int) -> np.ndarray:
    """Columns of unit length at right angles, in units of 2**-bits."""
    done: list[np.ndarray] = []
    for column in x.T:
        for _ in range(2):
            for other in done:
                column = column - (other * ((column * other).sum() >> bits) >> bits)
            column = (column << bits) // max(1, isqrt(int((column * column).sum())))
        done.append(column)
    return np.stack(done, axis=1)


def fit(spark: SparkSession, vectors: DataFrame, width: int, count: int = COMPONENTS) -> Whitening:
    """The whitening of vectors with ``width`` components (``y``); without variance it has none."""
    sums = scatter(vectors, width)
    trace = sum(sums.matrix[i][i] for i in range(width))
    roots, power = largest_roots(characteristic_polynomial(spark, sums.matrix), count) if trace else ([], 0)
    axes = [(root, axis) for root, times in roots for axis in null_space(sums.matrix, root, power, times)][:count]
    if not axes:
        return Whitening(sums.n, np.array(sums.sums, object), np.zeros((0, width)), np.zeros(0), 0.0)
    # Eigenvalues of the scatter are n squared times those of the covariance.
    sizes = np.array([root / (1 << power) for root, _ in axes])
    components = np.array([axis for _, axis in axes]) * (sums.n / np.sqrt(sizes))[:, None]
    # The whitened vectors' covariance, in integers, so that it shows the components' errors only.
    unit = 1 << 100
    fixed = np.array([[int(x * float(unit)) for x in row] for row in components.tolist()], object)
    covariance = fixed @ np.array(sums.matrix, object) @ fixed.T
    error = max(abs(x / (sums.n * unit) ** 2 - (i == j)) for i, row in enumerate(covariance.tolist()) for j, x in enumerate(row))
    return Whitening(sums.n, np.array(sums.sums, object), components, sizes / float(trace), error)


def transform(vectors: DataFrame, model: Whitening) -> DataFrame:
    """A row per vector and component; ``deviation`` is null where it exceeds 64 bits."""
    count = len(model.components)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = matrix(batch.column("y"), model.components.shape[1])
            about = model.n * y.astype(float) - model.sums.astype(float)
            fits = (about ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-12)
            # Products may wrap around 64 bits where the result isn't used.
            exact = np.int64(model.n) * y - np.array([int(s) % 2 ** 64 for s in model.sums], np.uint64).astype(np.int64)
            centred = np.where(np.abs(about).max(axis=1, keepdims=True) < 2.0 ** 62, exact, about) / model.n
            deviation = pa.array((exact ** 2).sum(axis=1), mask=~fits)
            rows = np.repeat(np.arange(len(y)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(y))),
                 pa.array(np.full(len(rows), model.n)), deviation.take(pa.array(rows)),
                 pa.array((centred @ model.components.T).ravel()), pa.array(np.tile(model.explained, len(y))),
                 pa.array(np.full(len(rows), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(whiten, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, "
                                      "explained double, identity_error double")


def whiten(vectors: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whitens embeddings (vec_id, embedding): a row per vector and component, up to ``count``.

    Columns: vec_id; component, from 1 by falling variance; n, the number of distinct
    vectors that the fit rests on; deviation, the squared distance from their mean times n
    squared; whitened, the value; explained, the component's share of all variance;
    identity_error, how far the covariance of the whitened vectors is from the identity.

    Repeated vectors count once in the fit and keep their rows. Left out are null vectors
    and those with null, non-finite or huge components. Vectors of different lengths are
    whitened apart. Directions without variance have no component, so vectors that are all
    alike have no rows.
    """
    spark, known = vectors.sparkSession, usable(vectors)
    widths = sorted(r[0] for r in known.select(F.size("y")).distinct().collect() if r[0])
    result = None
    for width in widths:
        own = known.where(F.size("y") == width)
        part = transform(own, fit(spark, own, width, count))
        result = part if result is None else result.union(part)
    return result if result is not None else transform(known.limit(0), Whitening(
        0, np.zeros(1, object), np.zeros((0, 1)), np.zeros(0), 0.0))
