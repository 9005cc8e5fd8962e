"""Token ids of whole texts by a public BPE vocabulary whose tokens never cross white space."""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
KNOWN_CHUNKS = 250_000  # most chunks whose ids a worker remembers
MARK = "\x00"           # encoded between chunks to find their ends again
AT_ONCE = 200
BYTES_AT_ONCE = 3_000_000
# The vocabulary splits here anyway; a space more makes for fewer different chunks.  No | as in <|endoftext|>.
WORD_END = r"([\p{Ll}\p{Lo}\pN])([!-/:-@\[-`{}~])"


class ChunkEncoder:
    """Encodes texts chunk by chunk (a chunk is text between white space).

    The vocabulary drops white space before splitting, so a text's ids are its
    chunks' ids in order.  Texts repeat most of their chunks; each distinct one
    is encoded once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core
        self.tokenizer = Tokenizer.from_file(path)
        self.mark = self._ids(MARK)
        self._forget()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids = np.zeros(1 << 20, dtype=np.uint32)
        self.ends = [0]

    def _learn(self, chunks: list[str]) -> None:
        plain = [c for c in chunks if MARK not in c]
        parts = []
        groups = [plain[i:i + AT_ONCE] for i in range(0, len(plain), AT_ONCE)]
        joined = [f" {MARK} ".join([*g, ""]) for g in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, dtype=np.uint32)
            ends = np.flatnonzero(ids == self.mark[0])
            if len(self.mark) == 1 and len(ends) == len(group):
                parts += [ids[a:b] for a, b in zip([0, *(ends[:-1] + 1)], ends, strict=True)]
            else:
                parts += [self._ids(c) for c in group]
        odd = [c for c in chunks if MARK in c]
        parts += [self._ids(c) for c in odd]
        new = np.concatenate([np.zeros(0, np.uint32), *parts])
        while self.ends[-1] + len(new) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[-1]:self.ends[-1] + len(new)] = new
        for chunk, part in zip(plain + odd, parts, strict=True):
            self.place[chunk] = len(self.ends) - 1
            self.ends.append(self.ends[-1] + len(part))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and how many each text has; null counts as empty."""
        if texts.nbytes > BYTES_AT_ONCE and len(texts) > 1:
            half = len(texts) // 2
            return tuple(np.concatenate(x) for x in zip(self.encode(texts[:half]), self.encode(texts[half:]), strict=True))
        texts = pc.fill_null(texts, "")
        # Letters are encoded in lower case anyway; but special tokens count only as they are written.
        texts = pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts))
        lists = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, WORD_END, r"\1 \2"))
        chunks = lists.flatten().dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        if len(self.place) > KNOWN_CHUNKS:
            self._forget()
        new = list(dict.fromkeys(c for c in distinct if c not in self.place))
        if new:
            self._learn(new)
        place = np.array([self.place[c] for c in distinct], dtype=np.int64)[chunks.indices.to_numpy()]
        ends = np.array(self.ends)
        start, length = ends[place], ends[place + 1] - ends[place]
        before = np.concatenate([[0], np.cumsum(length)])
        ids = self.ids[np.repeat(start - before[:-1], length) + np.arange(before[-1])]
        edges = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        return ids, before[edges[1:]] - before[edges[:-1]]


@cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for a vocabulary file; its memory serves all tasks of the worker."""
    return ChunkEncoder(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)
