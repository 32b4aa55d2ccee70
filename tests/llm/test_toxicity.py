"""Scoring texts for toxicity in little memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from plaza.llm import toxicity
from plaza.llm.common import slices


def test_a_batch_of_texts_is_scored_in_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array(["some plain words of a text " * 40] * 2000)], ["text"])
    cells_of, shares = toxicity.WordCells((np.zeros((27, 27, 27)), {})), np.zeros(toxicity.CELLS, "float32")
    tracemalloc.start()
    try:
        for part in slices(batch, 0, toxicity.PIECE):
            toxicity.evidence(part.column(0), cells_of, shares)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 32 << 20, peak
