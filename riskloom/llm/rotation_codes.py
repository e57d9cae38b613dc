"""Binary quantization of unit vectors with error bounds (RaBitQ; Gao and Long, 2024).

Each vector is randomly rotated. ``code`` holds the signs of the rotated vector, and ``factor`` is
the cosine between that vector and its signs. The inner product of a rotated query with the signs,
divided by the factor, is an unbiased estimate of their cosine similarity. The query side needs only
four bits per coordinate, stored as ``levels`` with a quantization ``step``.
"""

import math

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import binary_to_matrix, matrix_to_binary

CODE_COLUMNS = ("code", "factor", "levels", "step")
CODE_SCHEMA = "code binary, factor float, levels binary, step float"

# Low-dimensional vectors are projected up to this size, since more dimensions reduce the error.
MIN_CODE_BITS = 64


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a random matrix with orthonormal rows that maps to one coordinate per code bit."""
    num_bits = max(8 * math.ceil(dimensions / 8), MIN_CODE_BITS)
    gaussian = np.random.default_rng([seed, dimensions]).standard_normal(
        (num_bits, dimensions)
    )
    q, r = np.linalg.qr(gaussian)
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray) -> dict:
    """Quantize rotated unit vectors into the ``CODE_COLUMNS``."""
    steps = np.abs(rotated).max(axis=1) / 8
    levels = (rotated // steps[:, None] + 8).clip(0, 15).astype(np.uint8)
    return {
        "code": matrix_to_binary(np.packbits(rotated > 0, axis=1)),
        "factor": np.float32(np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])),
        "levels": matrix_to_binary(levels[:, 0::2] << 4 | levels[:, 1::2]),
        "step": np.float32(steps),
    }


def estimate_cosines(queries: pa.RecordBatch, candidates: pa.RecordBatch) -> np.ndarray:
    """Estimate pairwise cosine similarities between encoded ``queries`` and ``candidates``."""
    num_bits = 8 * len(candidates["code"][0].as_py())
    packed = binary_to_matrix(queries["levels"], np.uint8, num_bits // 2)
    levels = np.dstack([packed >> 4, packed & 15]).reshape(-1, num_bits)
    dequantized = (levels - np.float32(7.5)) * queries["step"].to_numpy()[:, None]
    is_positive = np.unpackbits(
        binary_to_matrix(candidates["code"], np.uint8, num_bits // 8), axis=1
    )
    signs = (2 * is_positive.astype(np.float32) - 1) / math.sqrt(num_bits)
    return dequantized @ (signs.T / candidates["factor"].to_numpy())


def may_reach_threshold(
    threshold: float,
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    deviations: float,
) -> np.ndarray:
    """Flag pairs whose estimate is at least ``threshold`` minus ``deviations`` standard errors."""
    factors = candidates["factor"].to_numpy()
    code_variance = (
        (1 - threshold**2)
        * (1 - factors**2).clip(0)
        / (8 * len(queries["code"][0].as_py()) - 1)
    )
    query_variance = queries["step"].to_numpy().max() ** 2 / 12
    margins = deviations * np.sqrt(code_variance + query_variance) / factors
    return estimate_cosines(queries, candidates) >= threshold - margins
