"""Shard file format for Simple-8b encoded documents. Numbers are little-endian and sections are 8-byte aligned.

========== ======================================================================================
words      uint64, in consecutive blocks
blocks     int64 triples: each block's id, word and escape offsets, plus a final entry for the end
documents  int64 triples: ``doc_id``, a null flag (1 if null), and the document's token count
escapes    uint32, padded to an even count
trailer    int64 counts of words, blocks, documents and escapes, then the 8 bytes of ``MAGIC``
========== ======================================================================================
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from wagelens.llm import arrays, simple8b

MAGIC = b"S8BIDS01"

_INT64_TYPE = np.dtype("<i8")
_TRAILER_BYTES = 4 * _INT64_TYPE.itemsize + len(MAGIC)


class ShardWriter:
    """Streams encoded words to a file, buffering only the footer tables in memory."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._sizes = [np.zeros((1, 3), _INT64_TYPE)]
        self._documents = [np.zeros((0, 3), _INT64_TYPE)]
        self._escapes = [np.zeros(0, simple8b.ESCAPE_TYPE)]
        self.n_docs = self.n_ids = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated token ids and the offsets that delimit them."""
        blocks = simple8b.encode(token_ids)
        self._file.write(blocks.words)
        self._sizes.append(blocks.sizes)
        self._escapes.append(blocks.escapes)
        self._documents.append(
            np.column_stack([doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets)])
        )
        self.n_docs += len(doc_ids)
        self.n_ids += len(token_ids)

    def finish(self) -> None:
        """Write the block and document tables, the escapes and the trailer."""
        offsets = np.concatenate(self._sizes).cumsum(axis=0)
        escapes = np.concatenate(self._escapes)
        self._file.write(
            np.concatenate([offsets, *self._documents]).astype(_INT64_TYPE).tobytes()
        )
        self._file.write(np.pad(escapes, (0, len(escapes) % 2)).tobytes())
        counts = [offsets[-1, 1], len(offsets) - 1, self.n_docs, len(escapes)]
        self._file.write(np.array(counts, _INT64_TYPE).tobytes() + MAGIC)


class ShardReader:
    """Random-access shard reader. Document ``i`` has id ``doc_ids[i]`` and starts at token offset ``bounds[i]``."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        if (
            file.size() < _TRAILER_BYTES
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("not a complete token file")
        n_words, n_blocks, n_docs, _ = self._read(
            _INT64_TYPE, file.size() - _TRAILER_BYTES, 0, 4
        ).tolist()
        tables_offset = n_words * simple8b.WORD_TYPE.itemsize
        tables = self._read(
            _INT64_TYPE, tables_offset, 0, 3 * (n_blocks + 1 + n_docs)
        ).reshape(-1, 3)
        self._escapes_at = tables_offset + tables.nbytes
        self._ids_before, self._words_before, self._escapes_before = tables[
            : n_blocks + 1
        ].T.copy()
        doc_ids, is_null, lengths = tables[n_blocks + 1 :].T.copy()
        self.doc_ids = pa.array(doc_ids, mask=is_null > 0)
        self.bounds = arrays.lengths_to_offsets(lengths)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        block_range = [
            np.searchsorted(self._ids_before, start, "right") - 1,
            np.searchsorted(self._ids_before, stop),
        ]
        words = self._read(simple8b.WORD_TYPE, 0, *self._words_before[block_range])
        escapes = self._read(
            simple8b.ESCAPE_TYPE, self._escapes_at, *self._escapes_before[block_range]
        )
        base_offset = self._ids_before[block_range[0]]
        return simple8b.decode(words, escapes)[start - base_offset : stop - base_offset]

    def _read(self, dtype: np.dtype, offset: int, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(
                (end - start) * dtype.itemsize, offset + start * dtype.itemsize
            ),
            dtype,
        )
