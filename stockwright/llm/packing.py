"""Pack vectors into bytes using the narrowest dtype that stores all their components losslessly."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    arrow_udf,
    coalesce,
    concat,
    lit,
    rint,
    size,
    transform,
    when,
)

from stockwright.llm.batches import to_numpy

TYPE_BY_BYTES = {1: np.int8, 2: np.int16, 4: np.float32, 8: np.float64}


def max_component_bytes(vector_col: str) -> Column:
    """Return an aggregate expression for the bytes per component needed to store an ``array<double>`` column."""

    def required_bytes(x: Column) -> Column:
        int_magnitude = when(x == rint(x), F.abs(x))
        return (
            when(int_magnitude < 2**7, 1)
            .when(int_magnitude < 2**15, 2)
            .when(x.cast("float") == x, 4)
            .otherwise(8)
        )

    return coalesce(F.max(array_max(transform(vector_col, required_bytes))), lit(1))


@dataclass(frozen=True)
class VectorPacking:
    """Binary encoding for vectors of ``width`` components, each ``component_bytes`` bytes long."""

    width: int
    component_bytes: int

    @property
    def row_bytes(self) -> int:
        return self.width * self.component_bytes

    def fitted(self, vector_col: str) -> Column:
        """Truncate or zero-pad a vector to ``width``, preserving its inner products with vectors of that width."""
        return concat(
            F.slice(vector_col, 1, self.width),
            array_repeat(lit(0.0), self.width - size(vector_col)),
        )

    def packed(self, vector_col: str) -> Column:
        @arrow_udf("binary")
        def pack(vectors: pa.Array) -> pa.Array:
            buffer = pa.py_buffer(self.as_bytes(to_numpy(vectors.flatten())))
            return pa.Array.from_buffers(
                pa.binary(self.row_bytes), len(vectors), [None, buffer]
            ).cast(pa.binary())

        return pack(self.fitted(vector_col))

    def unpack(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode packed vectors into a matrix of doubles."""
        return self.from_bytes(b"".join(packed.to_numpy(zero_copy_only=False)))

    def as_bytes(self, components: np.ndarray) -> bytes:
        return components.astype(TYPE_BY_BYTES[self.component_bytes]).tobytes()

    def from_bytes(self, buffer: bytes) -> np.ndarray:
        return (
            np.frombuffer(buffer, TYPE_BY_BYTES[self.component_bytes])
            .reshape(-1, self.width)
            .astype(float)
        )
