"""What the operators on embedding vectors share: which vectors count, and whole-number components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose `embedding` is present and has only finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where(F.forall("embedding", finite))


def whole_components(vectors: pa.ListArray, scale: int) -> np.ndarray:
    """One row a vector with floor(scale * x) for each component x, as exact doubles."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.unique(vectors.value_lengths().to_numpy(zero_copy_only=False))
    if len(sizes) > 1:
        raise ValueError(f"vectors differ in length: {sizes[0]} and {sizes[-1]} components")
    return np.floor(flat * scale).reshape(len(vectors), sizes[0] if len(sizes) else 0)


def check_exact(*parts: np.ndarray) -> None:
    """Refuse components so large that sums of their products are no longer exact in a double."""
    most = max((float(np.abs(p).max()) for p in parts if p.size), default=0.0)
    if 4 * max(p.shape[-1] for p in parts) * most * most >= 2.0**53:
        raise ValueError(f"components up to {most:.3g} are too large for exact distances")
