"""Arrow UDF kernels for the two scalar computations that Spark SQL cannot express."""

import hashlib
import math

import numpy as np
import pyarrow as pa

from holdfast.session import register_pickle_by_value

register_pickle_by_value(__name__)

EXACT_KS_LIMIT = 10_000
# Above this scaled statistic, the p-value is below 1e-16 and is reported as zero.
_KS_TAIL_CUTOFF = 4.4
# Path counts along a row span a factor of up to 2**1700; starting this low avoids double overflow.
_INITIAL_PATH_WEIGHT = 2.0**-850


def blake2b_64(texts: pa.Array) -> pa.Array:
    """Return the 8-byte BLAKE2b digest of each value as a big-endian signed long."""
    digests = [
        hashlib.blake2b(text, digest_size=8).digest() for text in texts.to_pylist()
    ]
    return _to_arrow(np.frombuffer(b"".join(digests), dtype=">i8").astype(np.int64))


def ks_p_values(statistic: pa.Array, first_n: pa.Array, second_n: pa.Array) -> pa.Array:
    """Apply :func:`ks_p_value` to each row of an Arrow batch."""
    arg_lists = (column.to_pylist() for column in (statistic, first_n, second_n))
    return _to_arrow(np.fromiter(map(ks_p_value, *arg_lists), np.float64))


def _to_arrow(values: np.ndarray) -> pa.Array:
    """Wrap a NumPy buffer as an Arrow array; ``pa.array`` would import pandas on each new worker."""
    data_type = pa.from_numpy_dtype(values.dtype)
    return pa.Array.from_buffers(data_type, len(values), [None, pa.py_buffer(values)])


def ks_p_value(statistic: float, m: int, n: int) -> float:
    """Return the two-sided p-value of a two-sample Kolmogorov-Smirnov statistic.

    The result is exact if neither sample size exceeds ``EXACT_KS_LIMIT``. Larger samples use the
    Kolmogorov survival function with Stephens' (1970) correction.
    """
    scale = math.sqrt(m * n / (m + n))
    if statistic * scale > _KS_TAIL_CUTOFF:
        return 0.0
    if max(m, n) <= EXACT_KS_LIMIT:
        return _exact_ks_p_value(min(m, n), max(m, n), round(statistic * m * n))
    return _kolmogorov_sf(statistic * (scale + 0.12 + 0.11 / scale))


def _kolmogorov_sf(x: float) -> float:
    if x < 0.1:
        return 1.0
    k = np.arange(1, 101)
    return min(1.0, float(2 * np.sum((-1.0) ** (k - 1) * np.exp(-2 * (k * x) ** 2))))


def _exact_ks_p_value(m: int, n: int, bound: int) -> float:
    """Return the fraction of lattice paths from (0, 0) to (m, n) reaching ``|i*n - j*m| >= bound``.

    Each path is one interleaving of the two samples (Hodges, 1958). ``exit_prob[j]`` holds the
    fraction of paths to (i, j) that have exited the band. Only positive terms are summed, which
    preserves precision for very small probabilities.
    """
    exit_prob = (np.arange(n + 1) * m >= bound).astype(float)
    indices = np.arange(n + 1, dtype=float)
    for i in range(1, m + 1):
        start = max(0, (i * n - bound) // m + 1)
        stop = min(n, (i * n + bound - 1) // m) + 1
        if start >= stop:
            return 1.0
        j = indices[start:stop]
        path_weights = np.concatenate(([_INITIAL_PATH_WEIGHT], 1 + i / j[1:])).cumprod()
        incoming_weights = exit_prob[start:stop] * path_weights * (i / (i + j))
        incoming_weights[0] += path_weights[0] * start / (i + start)
        exit_prob[start:stop] = incoming_weights.cumsum() / path_weights
    return min(1.0, float(exit_prob[n]))
