"""Whitening of embeddings with exactly computed principal components.

Entries become whole numbers, so the scatter matrix is one of whole numbers, too,
and its characteristic polynomial is found exactly: the tasks reduce the matrix to
Hessenberg form modulo many primes, and the remainders together give the
coefficients.  All roots are real, so by Descartes' rule the signs of the shifted
polynomial count the roots above any point; halving intervals isolates the largest
ones to many digits.  Inverse iteration in as many digits gives their components.

The driver only holds matrices of the vectors' width, never vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from itertools import count, islice
from math import comb, gcd, isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.session import new_run_dir
from ratewise.sources.store import write_table
from ratewise.sources.tables import load

COMPONENTS = 32
#: Entries are multiplied by this and rounded down.
SCALE = 64
#: Bits to which a root is isolated, counted from the sum of all roots, and decimal digits for its component.
ROOT_BITS = 192
DIGITS = 70
#: Entries are multiplied in pieces of so many bits, so that sums over so many rows are exact in doubles.
PIECE_BITS = 20
PIECE_ROWS = 1 << 13
#: Primes for which a matrix is reduced at once.
PRIMES_AT_ONCE = 16


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``entries`` (scaled, rounded down) of the vectors that are not null and hold finite entries only."""
    wide = F.col("embedding").cast("array<double>")
    finite = F.forall(wide, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(finite).select("vec_id", F.transform(wide, lambda c: F.floor(c * scale)).alias("entries"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def moments(vectors: DataFrame, width: int) -> np.ndarray:
    """Exact sums over all vectors of the products of any two of (1, entries...), as a matrix of Python integers."""
    size = width + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = np.hstack([np.ones((len(batch), 1), np.int64), _matrix(batch.column("entries"))])
            for start in range(0, len(rows), PIECE_ROWS):
                part = rows[start:start + PIECE_ROWS]
                sign, amount = np.sign(part), np.abs(part).view(np.uint64)
                pieces = [
                    (sign * (amount >> np.uint64(shift) & np.uint64((1 << PIECE_BITS) - 1)).astype(np.int64)).astype(float)
                    for shift in range(0, max(int(amount.max()).bit_length(), 1), PIECE_BITS)
                ]
                for i, a in enumerate(pieces):
                    for j, b in enumerate(pieces):
                        sums[i + j] = sums.get(i + j, 0) + (a.T @ b).astype(np.int64).astype(object)
        for power, matrix in sums.items():
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(size * size, power)), pa.array(np.arange(size * size)),
                pa.array([Decimal(v) for v in matrix.ravel()], pa.decimal128(38, 0)),
            ], ["power", "cell", "value"])

    parts = vectors.select("entries").mapInArrow(run, "power bigint, cell bigint, value decimal(38,0)")
    total = np.zeros(size * size, object)
    for row in parts.groupBy("power", "cell").agg(F.sum("value").alias("value")).toLocalIterator():
        total[row.cell] += int(row.value) << (PIECE_BITS * row.power)
    return total.reshape(size, size)


def _is_prime(n: int) -> bool:
    """Whether an odd n below 3.2e9 is prime (these four bases leave no doubt there)."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, (n - 1) >> twos, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """The characteristic polynomial modulo each of ``primes`` (below 2 ** 31), from the constant term on."""
    size, p = len(matrix), primes.astype(np.int64)
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in p])
    every = np.arange(len(p))
    p1, p2 = p[:, None], p[:, None, None]

    def inverse(x: np.ndarray) -> np.ndarray:
        """x ** (p - 2), which is 0 for 0."""
        result, power = np.ones_like(x), p - 2
        while power.any():
            result = np.where(power & 1, result * x % p, result)
            x, power = x * x % p, power >> 1
        return result

    for k in range(size - 2):
        pivot = k + 1 + np.argmax(h[:, k + 1:, k] != 0, axis=1)
        h[every, k + 1], h[every, pivot] = h[every, pivot], h[every, k + 1].copy()
        h[every, :, k + 1], h[every, :, pivot] = h[every, :, pivot], h[every, :, k + 1].copy()
        factor = h[:, k + 2:, k] * inverse(h[:, k + 1, k])[:, None] % p1
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1, None, :] % p2) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None, :] % p2).sum(axis=2)) % p1

    minors = np.zeros((len(p), size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    minors[:, 0, 0] = 1
    for k in range(size):
        below = np.ones((len(p), k + 1), np.int64)  # products of the entries below the diagonal
        for i in range(k - 1, -1, -1):
            below[:, i] = below[:, i + 1] * h[:, i + 1, i] % p
        weights = below * h[:, :k + 1, k] % p1
        minors[:, k + 1, 1:] = minors[:, k, :-1]
        minors[:, k + 1] = (minors[:, k + 1] - (weights[:, :, None] * minors[:, :k + 1] % p2).sum(axis=1)) % p1
    return minors[:, size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, from the constant term on, for a symmetric matrix of integers without negative roots.

    With such roots no coefficient exceeds that of equal roots of the same sum,
    which tells how many primes are needed.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    largest = max(comb(size, k) * trace ** k // size ** k + 1 for k in range(size + 1))
    needed = (2 * largest).bit_length() // 30 + 1  # each prime has more than 30 bits
    primes = list(islice((n for n in count((1 << 31) - 1, -2) if _is_prime(n)), needed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), PRIMES_AT_ONCE):
                some = batch.column("prime").slice(start, PRIMES_AT_ONCE)
                rows = polynomials_modulo(matrix, some.to_numpy())
                yield pa.RecordBatch.from_arrays([some, pa.array(list(rows), pa.list_(pa.int64()))], ["prime", "rest"])

    tasks = min(-(-needed // PRIMES_AT_ONCE), spark.sparkContext.defaultParallelism)
    found = (
        spark.createDataFrame([(q,) for q in primes], "prime bigint").repartition(tasks)
        .mapInArrow(run, "prime bigint, rest array<bigint>").collect()
    )
    modulus = prod(primes)
    shares = [(modulus // r.prime * pow(modulus // r.prime, -1, r.prime), r.rest) for r in found]
    coefficients = [sum(share * rest[k] for share, rest in shares) % modulus for k in range(size + 1)]
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def _above(polynomial: list[int], point: int) -> int:
    """How many roots (all are real) lie above ``point``: the sign changes of the polynomial shifted there."""
    shifted = polynomial[::-1]
    for end in range(len(shifted), 1, -1):
        for i in range(1, end):
            shifted[i] += shifted[i - 1] * point
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], wanted: int) -> tuple[list[tuple[int, int]], int]:
    """The largest positive roots as (root * 2 ** shift, how often it occurs), falling, and ``shift``.

    There are ``wanted`` of them, each counted as often as it occurs, or fewer if
    no more are positive.  Roots that agree in ``ROOT_BITS`` bits count as equal.
    """
    size, trace = len(polynomial) - 1, -polynomial[-2]
    shift = max(ROOT_BITS - trace.bit_length(), 0)
    scaled = [c << shift * (size - k) for k, c in enumerate(polynomial)]
    wanted = min(wanted, size - next(k for k, c in enumerate(polynomial) if c))
    roots: list[tuple[int, int]] = []
    left = [(0, (trace << shift) + 1, _above(scaled, 0), 0)]  # (low, high], roots above low, roots above high
    while left and sum(n for _, n in roots) < wanted:
        low, high, above_low, above_high = left.pop()
        if above_low == above_high:
            continue
        if above_low - above_high == 1:
            while high - low > 1:  # the sign between two roots tells on which side of the middle the root is
                middle, value = (low + high) // 2, 0
                for c in reversed(scaled):
                    value = value * middle + c
                if value == 0 or (value > 0) == (above_high % 2 == 0):
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            roots.append((high, min(above_low - above_high, wanted - sum(n for _, n in roots))))
            continue
        middle = (low + high) // 2
        above = _above(scaled, middle)
        left += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return roots, shift


def null_vectors(matrix: np.ndarray, root: Decimal, number: int) -> np.ndarray:
    """``number`` orthogonal unit vectors that ``matrix - root`` takes to nearly zero, by inverse iteration."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        lower = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        lower[np.arange(size), np.arange(size)] -= root
        tiny = (abs(root) + 1).scaleb(5 - DIGITS)
        order = np.arange(size)
        for k in range(size):  # elimination with the largest pivot of each column
            pivot = k + int(np.argmax(np.abs(lower[k:, k])))
            lower[[k, pivot]], order[[k, pivot]] = lower[[pivot, k]], order[[pivot, k]]
            lower[k, k] = lower[k, k] if abs(lower[k, k]) > tiny else tiny
            lower[k + 1:, k] /= lower[k, k]
            lower[k + 1:, k + 1:] -= np.outer(lower[k + 1:, k], lower[k, k + 1:])
        random = np.random.default_rng(size)
        found: list[np.ndarray] = []
        for _ in range(number):
            x = np.array([Decimal(int(v)) for v in random.integers(1, 1 << 30, size)], object)
            for _ in range(4):
                for other in found:
                    x = x - other * (other @ x)
                x = x / (x @ x).sqrt()
                x = x[order]
                for k in range(size):
                    x[k] -= lower[k, :k] @ x[:k] if k else 0
                for k in range(size - 1, -1, -1):
                    x[k] = (x[k] - (lower[k, k + 1:] @ x[k + 1:] if k + 1 < size else 0)) / lower[k, k]
            for other in found:
                x = x - other * (other @ x)
            x = x / (x @ x).sqrt()
            found.append(x * (1 if x[np.argmax(np.abs(x))] > 0 else -1))
    return np.array(found, float)


def principal_components(spark: SparkSession, scatter: np.ndarray, wanted: int) -> tuple[list[float], list[float], np.ndarray]:
    """The largest roots of a scatter matrix of integers, their shares of the trace, and their unit vectors as rows."""
    divisor = gcd(*scatter.ravel()) or 1
    reduced = scatter // divisor
    trace = int(np.trace(reduced))
    if not trace:
        return [], [], np.zeros((0, len(scatter)))
    roots, shift = largest_roots(characteristic_polynomial(spark, reduced), wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, root, number in zip(*(batch.column(c).to_pylist() for c in ("place", "root", "number")), strict=True):
                with localcontext() as context:
                    context.prec = DIGITS
                    exact = Decimal(int(root)) / (1 << shift)
                vectors = null_vectors(reduced, exact, number)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([place] * number), pa.array(list(vectors), pa.list_(pa.float64()))], ["place", "vector"]
                )

    rows = [(place, str(root), number) for place, (root, number) in enumerate(roots)]
    found = (
        spark.createDataFrame(rows, "place bigint, root string, number bigint")
        .repartition(min(len(rows), spark.sparkContext.defaultParallelism), "place")
        .mapInArrow(run, "place bigint, vector array<double>").collect()
    )
    values = [root for root, number in roots for _ in range(number)]
    return (
        [root * divisor / (1 << shift) for root in values], [root / (trace << shift) for root in values],
        np.array([r.vector for r in sorted(found, key=lambda r: r.place)]),
    )


def _centred_products(rows: DataFrame, column: str, width: int, centre: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products of the ``width`` entries of ``column`` less ``centre``, over all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            x = _matrix(batch.column(column)) - centre
            total += np.vstack([x.sum(axis=0), x.T @ x])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    sums = rows.select(column).mapInArrow(run, "cell bigint, value double").groupBy("cell").agg(F.sum("value")).collect()
    total = np.array([value for _, value in sorted(sums)]).reshape(width + 1, width)
    return total[0], total[1:]


def _deviations(entries: np.ndarray, n: int, sums: np.ndarray) -> tuple[np.ndarray, list[int | None]]:
    """n * entries - sums as doubles, and the exact sum of their squares by row (None beyond a long)."""
    reach = n * int(np.abs(entries).max(initial=0)) + max(map(abs, sums))
    exact = entries.astype(np.int64 if reach < 1 << 62 else object) * n - np.array(sums, np.int64 if reach < 1 << 62 else object)
    squares = exact if reach <= isqrt((1 << 62) // entries.shape[1]) else exact.astype(object)
    totals = (squares * squares).sum(axis=1).tolist()
    return exact.astype(float), [t if t < 1 << 63 else None for t in totals]


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Project vectors (vec_id, embedding) on their principal components, each scaled to unit variance.

    Returns, for each vector of finite entries: vec_id, n (vectors it was fitted
    with), deviation (sum over dimensions of (n * entry - total) ** 2; null beyond a
    long), whitened (an array, by falling variance), explained (their shares of the
    variance) and identity_error (the largest entry of the covariance of all whitened
    vectors less the identity).  Dimensions in which nothing varies have no
    component, so equal vectors get empty arrays and a null error.  Vectors of each
    length are fitted by themselves; repeated rows count each time.
    """
    spark = vectors.sparkSession
    whole = write_table(whole_vectors(vectors, scale), new_run_dir(spark, "whole-vectors"))
    id_field = vectors.schema["vec_id"]
    schema = T.StructType([
        id_field, T.StructField("deviation", T.LongType()), T.StructField("whitened", T.ArrayType(T.DoubleType())),
    ])
    results = []
    for (width,) in whole.select(F.size("entries")).distinct().where("`size(entries)` > 0").collect():
        own = whole.where(F.size("entries") == width)
        products = moments(own, width)
        n, sums = int(products[0, 0]), [int(s) for s in products[0, 1:]]
        scatter = products[1:, 1:] * n - np.outer(products[0, 1:], products[0, 1:])
        roots, explained, axes = principal_components(spark, scatter, components)
        projection = (axes / np.sqrt(np.array(roots))[:, None]).T

        def project(batches, n=n, sums=sums, projection=projection) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    centred, deviation = _deviations(_matrix(batch.column("entries")), n, np.array(sums, object))
                    yield pa.RecordBatch.from_arrays([
                        batch.column("vec_id"), pa.array(deviation, pa.int64()),
                        pa.array(list(centred @ projection), pa.list_(pa.float64())),
                    ], names=schema.names)

        rows = write_table(own.mapInArrow(project, schema), new_run_dir(spark, "whitened"))
        error = None
        if roots:
            mean = _centred_products(rows, "whitened", len(roots), np.zeros(len(roots)))[0] / n
            covariance = _centred_products(rows, "whitened", len(roots), mean)[1] / n
            error = float(np.abs(covariance - np.eye(len(roots))).max())
        results.append(rows.select(
            "vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
            F.array(*map(F.lit, explained)).cast("array<double>").alias("explained"),
            F.lit(error).cast("double").alias("identity_error"),
        ))
    if not results:
        return spark.createDataFrame([], T.StructType([
            id_field, T.StructField("n", T.LongType()), schema["deviation"], schema["whitened"],
            T.StructField("explained", T.ArrayType(T.DoubleType())), T.StructField("identity_error", T.DoubleType()),
        ]))
    whitened = results[0]
    for more in results[1:]:
        whitened = whitened.unionByName(more)
    return whitened


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whitened coordinates of every embedding, a row for each of the first 32 components."""
    found = whiten(load(spark, tables_dir, "embeddings", "vec_id", "embedding"))
    return found.select(
        "vec_id", "n", "deviation", "identity_error", "explained", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error",
    )
