from __future__ import annotations

from random import Random

import pyarrow as pa

from starload.llm.blocks import Blocks
from tests.llm.corpus import documents, generate_text
from tests.support.results import values
from tests.support.sessions import NO_BROADCAST_CONF, configured


def test_duplicate_rows_are_distributed_evenly_across_blocks():
    rng = Random(1)
    rows = [(doc_id, generate_text(rng, 5)) for doc_id in range(1000)]
    rows += [rows[0], (None, None)] * 1000
    with configured(NO_BROADCAST_CONF):
        blocks = Blocks(documents(rows), block_bytes=20_000)
        sizes = values(
            blocks.each(lambda docs: pa.table({"size": [len(docs)]}), "size bigint"),
            "size",
        )
    assert (sum(sizes), len(sizes)) == (len(rows), blocks.count)
    assert max(sizes) < 1.5 * len(rows) / blocks.count
