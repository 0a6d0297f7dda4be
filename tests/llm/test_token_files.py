from __future__ import annotations

import os

import numpy as np

from quarry.llm.token_files import document_lengths


def test_documents_over_block_borders(spark, scratch):
    files = {"a": [5, 5, 0, 0, 7, 7, 7, 7, 7, 7, 7, 0, 1], "b": [0], "c": [3] * 9, "d": []}
    for name, tokens in files.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(np.array(tokens, "<u2").tobytes())
    found = document_lengths(spark, scratch, 0, token_bytes=2, block_tokens=3).collect()
    assert sorted((r.file[-1], *r[1:]) for r in found) == [
        ("a", 0, 0, 2, True), ("a", 1, 3, 0, True), ("a", 2, 4, 7, True), ("a", 3, 12, 1, False),
        ("b", 0, 0, 0, True), ("c", 0, 0, 9, False),
    ]
