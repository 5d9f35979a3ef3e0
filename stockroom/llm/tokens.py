"""Fast tokenising of many texts with a byte-level BPE vocabulary.

Such a tokeniser always starts a new piece at a single space between two other
characters that are not white space, so a text's ids are those of its
space-separated parts. Most parts repeat: each distinct part of a batch is
encoded once, and the texts' ids are gathered from them. Texts where a space
touches other white space are encoded whole.

A vocabulary's added tokens, such as ``<|endoftext|>``, have an id of their own
wherever a text holds them. Such texts are rare and go to the tokenizers library.
"""

from __future__ import annotations

import functools
import itertools
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyarrow import fs
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _read(vocabulary: str) -> bytes:
    path = vocabulary if "://" in vocabulary else f"file://{vocabulary}"
    files, inner = fs.FileSystem.from_uri(path)
    with files.open_input_stream(inner, compression=None) as stream:
        return stream.read()


@functools.lru_cache(2)
def load_tokenizer(vocabulary: str) -> Tokenizer:
    """The tokenizers library's own reading of a JSON vocabulary file, for texts with added tokens."""
    return Tokenizer.from_str(_read(vocabulary).decode())


@functools.lru_cache(2)
def load_encoding(vocabulary: str) -> tuple[tiktoken.Encoding, np.ndarray, list[str]]:
    """The tokeniser of a JSON vocabulary file, for each id whether it starts with a space, and the added tokens.

    Merges are ranked in the order of ids, as byte-level BPE training numbers them.
    """
    model = json.loads(_read(vocabulary))
    added = {t["content"] for t in model["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}
    spaced = np.zeros(max(ranks.values()) + 1, bool)
    spaced[[i for token, i in ranks.items() if token.startswith(b" ")]] = True
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoding, spaced, sorted(added)


def encode_texts(texts: pa.Array, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, and where each text's ids start (one more entry than texts)."""
    encoding, spaced, added = load_encoding(vocabulary)
    texts = pc.fill_null(texts, "")
    marked = np.zeros(len(texts), bool)
    for token in added:
        marked |= pc.match_substring(texts, token).to_numpy(False)
    whole = marked | pc.match_substring_regex(texts, r"(^|[\s\p{Z}\x{85}\x{1C}-\x{1F}\v]) | ($|[\s\p{Z}\x{85}\x{1C}-\x{1F}\v])").to_numpy(False)
    parts = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    first = np.asarray(parts.offsets)
    flat = parts.flatten().dictionary_encode()
    words, index = flat.dictionary, flat.indices.to_numpy(False).astype(np.int64)
    # All distinct parts in one text, each after a space; ids that start with a space start a part.
    n = len(words)
    line = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), words), " ")[0].as_py()
    joined = np.array(encoding.encode_ordinary(" " + line) if n else [], np.uint32)
    starts = np.flatnonzero(spaced[joined])
    lengths = np.diff(np.append(starts, len(joined)))
    # The first part of each text has no space before it, so it and whole texts are encoded by themselves.
    heads = pc.if_else(pa.array(whole), texts, words.take(pa.array(index[first[:-1] - first[0]])))
    alone = [load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids if mark
             else encoding.encode_ordinary(text) for text, mark in zip(heads.to_pylist(), marked, strict=True)]
    pool = np.append(joined, np.array(list(itertools.chain.from_iterable(alone)), np.uint32))
    alone_lengths = np.array([len(a) for a in alone], np.int64)
    starts = np.append(starts, len(joined) + np.cumsum(alone_lengths) - alone_lengths)
    lengths = np.append(lengths, alone_lengths)
    index[first[:-1] - first[0]] = n + np.arange(len(texts))
    part_lengths = lengths[index]
    ends = np.cumsum(part_lengths)
    ids = pool[np.repeat(starts[index] - ends + part_lengths, part_lengths) + np.arange(ends[-1] if len(ends) else 0)]
    return ids, np.append(0, ends)[first - first[0]]

