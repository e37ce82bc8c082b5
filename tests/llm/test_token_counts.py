"""Documents whose borders fall anywhere relative to the blocks."""

import gzip
import random
import tempfile
from collections import Counter
from pathlib import Path

import numpy as np

from firstseen.llm.token_counts import count_tokens


def test_counts_across_blocks(spark):
    rng = random.Random(6)
    folder = Path(tempfile.mkdtemp(prefix="token-files-"))
    expected = Counter()
    for name in ("a.bin", "b.bin.gz", "c.bin", "empty.bin"):
        lengths = [rng.choice([1, 2, 7, 40, 300]) for _ in range(60)] if name != "empty.bin" else []
        ids = np.concatenate([np.zeros(0, "<u2"), *[np.append(np.full(n - 1, 7), 9) for n in lengths]]).astype("<u2")
        if name == "c.bin":
            ids = np.append(ids, [7, 7, 7]).astype("<u2")  # a last document without an end
            lengths.append(3)
        content = ids.tobytes()
        (folder / name).write_bytes(gzip.compress(content) if name.endswith("gz") else content)
        expected.update((name, i, n) for i, n in enumerate(lengths))
    found = count_tokens(spark, str(folder), end_id=9, id_type="<u2", block_ids=16).collect()
    assert Counter((r.file.rsplit("/", 1)[1], r.document, r.n_tokens) for r in found) == expected


def test_blocks_without_an_end_and_files_of_several_gzip_members(spark):
    folder = Path(tempfile.mkdtemp(prefix="token-files-"))
    ids = np.array([7] * 5 + [9] + [7] * 100, "<u2").tobytes()
    (folder / "open.bin").write_bytes(ids)
    (folder / "parts.gz").write_bytes(gzip.compress(ids[:30]) + gzip.compress(ids[30:]))
    found = count_tokens(spark, str(folder), end_id=9, id_type="<u2", block_ids=16).collect()
    assert sorted((r.file.rsplit("/", 1)[1], r.document, r.n_tokens) for r in found) == [
        (name, k, n) for name in ("open.bin", "parts.gz") for k, n in enumerate((6, 100))
    ]
