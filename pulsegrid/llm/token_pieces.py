"""Tokenise whole documents and cut them into pieces that fit a sequence."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Chunks remembered per worker; the older half is forgotten when it is full.
REMEMBERED = 400_000
# New chunks tokenised as one text, and words that may stand between them.
JOINED = 1000
MARKS = "©®§°£abcdefghijklmnopqrstuvwxyz"
# Texts tokenised together, in bytes.
GROUP_BYTES = 1 << 20


class ChunkEncoder:
    """Token ids of texts, with the ids of frequent chunks remembered.

    For tokenizers that drop white space and never join across it, so that a
    text's ids are those of its chunks in order.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        ids = {mark: self.tokenizer.encode(mark, add_special_tokens=False).ids for mark in MARKS}
        self.mark, self.mark_id = next(((m, i[0]) for m, i in ids.items() if len(i) == 1), ("", -1))
        self.recent: dict[bytes, bytes] = {b"": b""}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, chunks: set[bytes]) -> None:
        """Add ``chunks`` to the recent ones."""
        known = {c: self.older[c] for c in chunks if c in self.older}
        new = [c for c in chunks if c not in known]
        self.recent.update(known)
        groups = [new[i : i + JOINED] for i in range(0, len(new), JOINED)]
        between = f" {self.mark} ".encode()
        encoded = self._ids([between.join(group) for group in groups])
        for group, ids in zip(groups, encoded, strict=True):
            marks = 4 * np.flatnonzero(ids == self.mark_id)
            if len(marks) == len(group) - 1:
                data, starts, ends = ids.tobytes(), [0, *(marks + 4).tolist()], [*marks.tolist(), 4 * len(ids)]
                self.recent.update((c, data[i:j]) for c, i, j in zip(group, starts, ends, strict=True))
            else:
                # A chunk holds the mark itself.
                self.recent.update((c, i.tobytes()) for c, i in zip(group, self._ids(group), strict=True))

    def _ids(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return (np.array(e.ids, "<u4") for e in encoded)

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [t.split() for t in texts]
        # Nothing is forgotten after this, so that all chunks of these texts are at hand, however many they are.
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        missing = {c for chunks in split for c in chunks if c not in self.recent}
        if missing:
            self._learn(missing)
        find = self.recent.__getitem__
        for chunks in split:
            yield b"".join(map(find, chunks))


@lru_cache(maxsize=1)
def _encoder(path: str) -> ChunkEncoder:
    """One encoder per Python worker, so that its memory serves all tasks of the worker."""
    return ChunkEncoder(path)


def _cut(tokenizer: str, end_id: int, capacity: int, with_ids: bool):
    names = ["row_id", "piece", "start", "length", "ids" if with_ids else "ids_crc32"]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary() if with_ids else pa.int64()]
            first = 0
            while first < len(keys):
                rows, last, size = [], first, 0
                while last < len(keys) and size < GROUP_BYTES:
                    size += len(texts[last].as_py() or b"")
                    last += 1
                group = [t or b"" for t in texts[first:last].to_pylist()]
                for key, ids in zip(keys[first:last], encoder.encode(group), strict=True):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((key, piece, at // 4, len(part) // 4, part if with_ids else zlib.crc32(part)))
                first = last
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names
                )

    return run


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document.

    ``tokenizer`` is the path of a tokenizer file that every executor can read;
    it must drop white space. Each document's ids are followed by ``end_id``.
    Only longer documents are cut. Returns ``row_id``, ``piece``, ``start``,
    ``length`` and either ``ids`` (little-endian unsigned 32-bit) or only their
    checksum, ``ids_crc32``. A null or empty text is the end id alone.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"row_id {kind}, piece int, start bigint, length bigint, " + ("ids binary" if with_ids else "ids_crc32 bigint")
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        _cut(tokenizer, end_id, capacity, with_ids), schema
    )
