"""Byte-level BPE vocabularies in rank files, and texts as lists of the words they encode."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

#: How the vocabulary's texts are split before merging; each match is encoded on its own.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANKS_FILE = "byte_bpe_50k.tiktoken"
# A space before a visible character always starts a new match, so texts can be cut there.
_WORD_START = re.compile(r" (?=\S)")
# Texts where some space is not followed by a visible character.
_WIDE_SPACE = r" ([\s\p{Z}\x{85}\x0b\x1c-\x1f]|$)"
#: Marks the first word of a text, which has no space before it; UTF-8 never uses this byte.
TEXT_START = b"\xfe"


def default_ranks() -> str:
    """The 50k vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@lru_cache(maxsize=2)
def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=load_ranks(path),
                             special_tokens={})


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text (null: empty) cut at every space before a visible character, without that space."""
    texts = pc.fill_null(texts, "")
    marked = pc.binary_join_element_wise(pa.scalar(TEXT_START), texts.cast(pa.binary()), pa.scalar(b""))
    words = pc.split_pattern(marked, b" ")
    wide = pc.match_substring_regex(texts, _WIDE_SPACE)
    if pc.any(wide).as_py():
        # Rare in clean text: runs of white space belong to the word before them.
        cut = [[x.encode() for x in _WORD_START.split(text.as_py())] for text in texts.filter(wide)]
        slow = pa.array([[TEXT_START + first, *rest] for first, *rest in cut], pa.list_(pa.binary()))
        rank = np.cumsum(wide.to_numpy(zero_copy_only=False)) - 1
        where = np.where(wide.to_numpy(zero_copy_only=False), rank + len(words), np.arange(len(words)))
        words = pa.concat_arrays([words, slow]).take(pa.array(where))
    return words


def encode_words(words: pa.Array, encoding: tiktoken.Encoding) -> pa.ListArray:
    """The token ids of every word, as the word would be encoded within its text.

    One call encodes many words with tabs between them, which is several times faster than
    a call for each. Words that hold a tab or outer white space are encoded alone.
    """
    texts = [(w[1:] if w[:1] == TEXT_START else b" " + w).decode() for w in words.to_pylist()]
    alone = [i for i, t in enumerate(texts) if "\t" in t or not t or t[-1].isspace() or t[:2].isspace()
             or (t[0].isspace() and words[i].as_py()[:1] == TEXT_START)]
    own = {i: encoding.encode_ordinary(texts[i]) for i in alone}
    for i in alone:
        texts[i] = "."
    tab = encoding.encode_ordinary("\t")[0]
    ids = np.asarray(encoding.encode_to_numpy("\t".join(texts)), dtype=np.int32)
    ends = np.flatnonzero(ids == tab)
    starts = np.concatenate(([0], ends + 1)) if len(texts) else np.zeros(0, np.int64)
    sizes = np.diff(np.concatenate((starts, [len(ids) + 1]))) - 1 if len(texts) else starts
    result = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))), pa.int32()),
                                      pa.array(ids[ids != tab]))
    if own:
        where = np.arange(len(texts))
        where[alone] = len(texts) + np.arange(len(alone))
        result = pa.concat_arrays([result, pa.array(list(own.values()), pa.list_(pa.int32()))]).take(pa.array(where))
    return result


def ids_of_texts(words: pa.ListArray, index: pa.Array, ids: pa.ListArray) -> pa.ListArray:
    """The ids of whole texts: ``index`` holds, for all words in order, their rows in ``ids``."""
    taken = ids.take(index)
    ends = taken.offsets.to_numpy()[words.offsets.to_numpy() - words.offsets[0].as_py()]
    return pa.ListArray.from_arrays(pa.array(ends - ends[0]), taken.flatten())


def encode_texts(texts: pa.Array, encoding: tiktoken.Encoding) -> pa.ListArray:
    """The token ids of every text, with each distinct word of the batch encoded once."""
    words = split_words(texts)
    coded = words.flatten().dictionary_encode()
    # From here on, only the places of the words are needed.
    words = pa.ListArray.from_arrays(pa.array(words.offsets.to_numpy() - words.offsets[0].as_py()), coded.indices)
    return ids_of_texts(words, coded.indices, encode_words(coded.dictionary, encoding))
