"""Token ids of whole texts from a tokenizer file, with a cache of words already encoded.

For tokenizers that drop white space, the ids of a text are those of its words in order. Most
words of a corpus come again and again, so each Python worker encodes a word once. Arrow splits the texts, numbers
their different words and puts the ids together, so that Python handles each different word of a slice of rows once.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of words that a worker has met lately, and as many again of those it met before.
REMEMBERED = 160_000_000
# What a word takes besides its characters and ids.
ENTRY = 190
# Bytes of text from which a slice of rows is closed.
SLICE_BYTES = 2_000_000
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder is by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _last_bytes(words: pa.LargeStringArray, sizes: np.ndarray) -> pa.LargeStringArray:
    """The last ``sizes`` bytes of each word."""
    _, places, letters = words.buffers()
    ends = np.cumsum(sizes)
    at = np.repeat(np.frombuffer(places, np.int64)[1 : len(words) + 1] - ends, sizes) + np.arange(sizes.sum())
    found = np.frombuffer(letters, np.uint8)[at] if len(at) else at
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(np.append(0, ends)), pa.py_buffer(found))


class WordEncoder:
    """Encodes texts as little-endian 32-bit ids, without special tokens."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = tuple(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.size, self.remembered = 0, remembered
        self.model = self.tokenizer.model
        # Words of small Latin letters can go to the model straight away, spelt as it knows them, if nothing before it cuts them.
        letters = "".join(c for c in map(chr, range(256)) if c.isalpha() and c.islower())
        self.spelt = {ord(c): self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self.direct = self.tokenizer.encode(letters, add_special_tokens=False).ids == self._model_ids(letters)

    def encode_rows(self, rows: pa.RecordBatch) -> Iterator[tuple[object, bytes]]:
        """The first column of each row, and the ids of the text in the second one; null is empty."""
        sizes = pc.fill_null(pc.binary_length(rows.column(1)), 0).to_numpy(zero_copy_only=False)
        slices = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), rows.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            part = rows.slice(start, end - start)
            yield from zip(part.column(0).to_pylist(), self.encode(part.column(1)))

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text; null is empty."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        each = words.flatten().dictionary_encode()
        ids = self._word_ids(each.dictionary).take(each.indices)
        _, places, joined = ids.buffers()
        ends = np.frombuffer(places, np.int64)[words.offsets.to_numpy()].tolist()
        return [joined[a:b].to_pybytes() for a, b in zip(ends, ends[1:])]

    def _word_ids(self, words: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of words; the punctuation behind a word is always a token apart, and so is left off
        before looking whether the rest is known."""
        stems = pc.ascii_rtrim(words, PUNCTUATION)
        apart = pc.utf8_is_alnum(pc.utf8_slice_codeunits(stems, -1))
        for token in self.special:
            apart = pc.and_not(apart, pc.match_substring(words, token))
        stems = pc.if_else(apart, stems, words)
        tails = _last_bytes(words, pc.subtract(pc.binary_length(words), pc.binary_length(stems)).to_numpy())
        stems = pc.if_else(pc.and_(apart, pc.string_is_ascii(stems)), pc.ascii_lower(stems), stems)
        parts = pa.concat_arrays([stems, tails]).dictionary_encode()
        ids = pa.array(self._part_ids(parts.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], pa.scalar(b"", pa.large_binary()))

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        """The ids of different parts of words."""
        if self.size > self.remembered:  # parts that come again move on from the older ones, the others are dropped
            self.older, self.known, self.size = self.known, {"": b""}, 0
        found, left = list(map(self.known.get, parts)), []
        for i in [i for i, ids in enumerate(found) if ids is None]:
            part = parts[i]
            ids = self.older.get(part)
            if ids is None:
                if not (self.direct and part.isalpha() and part.islower() and (part.isascii() or max(part) <= "ÿ")):
                    left.append(i)
                    continue
                ids = array("I", self._model_ids(part)).tobytes()
            found[i] = self._keep(part, ids)
        for i, made in zip(left, self.tokenizer.encode_batch_fast([parts[i] for i in left], add_special_tokens=False)):
            found[i] = self._keep(parts[i], array("I", made.ids).tobytes())
        return found

    def _model_ids(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.spelt))]

    def _keep(self, part: str, ids: bytes) -> bytes:
        self.known[part] = ids
        self.size += len(part) + len(ids) + ENTRY
        return ids


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str, remembered: int = REMEMBERED) -> WordEncoder:
    """The encoder of this Python worker for a tokenizer file; tasks that follow share it."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path, remembered)
    return _encoders[path]
