"""How much memory the search for repeated passages takes."""

import random
import tracemalloc

import pyarrow as pa

from ledgerline.llm import passage_dedup


def test_memory_for_hashing_texts():
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcdefgh ", k=4000)) for _ in range(1500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1500)), pa.array(range(1500)), pa.array(texts)], ["id", "print", "text"])
    tracemalloc.start()
    try:
        found = sum(len(ids) for ids, *_ in passage_dedup._located(batch, 400))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert found > 1500 and peak < 200 << 20
