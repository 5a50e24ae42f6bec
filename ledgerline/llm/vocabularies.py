"""Token ids under public vocabulary files.

For the byte-pair files of the ``tokenizers`` library, the ids are those of that library. They are found with
``tiktoken``, which keeps no record of where each token came from and is several times faster.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache
from itertools import compress, pairwise
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

# A worker remembers words until they and their ids take about so many bytes. Then its memory starts anew.
REMEMBERED_BYTES = 150_000_000
ENTRY_BYTES = 200

WORD_END = "</w>"
# Stands between words that are encoded together. They are in lower case by then, so it is in none of them.
BETWEEN = "X "
# Pieces that stand by themselves within a word; what is left between them are runs of letters.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")
ASCII_PIECE = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[0-9]|[^\s0-9a-z]+")
# Words that are left to the tokenizers library: those that may hold a special token, and those with characters
# that the two libraries fold or class in different ways, as they do with scripts of recent Unicode versions.
ELSEWHERE = re.compile("<\\||[\x1c-\x1f\u03a3]|[^\x00-\u0557\u2000-\u206f\u3000-\u30ff\u4e00-\u9fff]")
GPT_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# tiktoken fails on longer runs of white space.
LONG_BLANK = re.compile(r"\s{100000}")


def path_of(name: str, path: str | None = None) -> str:
    """``path``, or by default the vocabulary file ``name`` in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a vocabulary entry stands for: printable ones for themselves, the rest from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def entry_bytes(entry: str) -> bytes:
    table = _bytes_of_characters()
    return bytes(table[c] for c in entry)


def _model(path: str) -> dict[str, int]:
    """The entries of a vocabulary file and their ids, without special tokens."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {token["content"] for token in content["added_tokens"]}
    return {entry: i for entry, i in content["model"]["vocab"].items() if entry not in special}


class ByteVocabulary:
    """A byte-level vocabulary, under which the tokens of a text are its bytes again when joined."""

    def __init__(self, path: str):
        ranks = {entry_bytes(entry): i for entry, i in _model(path).items()}
        self.encoding = Encoding(path, pat_str=GPT_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.slow = Tokenizer.from_file(path)
        self.slow.encode_special_tokens = True
        self.tokens = [b""] * self.slow.get_vocab_size()
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, text: str) -> np.ndarray:
        if LONG_BLANK.search(text):
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.encoding.encode_to_numpy(text)


class PieceVocabulary:
    """A vocabulary of the ``sentencepiece`` library, which puts a space before each text."""

    def __init__(self, path: str):
        self.pieces = SentencePieceProcessor(model_file=path)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("\u2581", " ").encode()
            for i, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        ]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.pieces.encode(text, num_threads=1), np.uint32)


class WordVocabulary:
    """A vocabulary of lower-case words, whose last token is marked as a word's end, and a memory of the words met.

    No token spans white space, so a text's ids are those of its words in turn, and each different word of some
    texts is looked up once. For a word not met before, a space stands for the mark at the end of each piece.
    """

    def __init__(self, path: str):
        ranks = {}
        for entry, i in _model(path).items():
            ends = entry.endswith(WORD_END)
            ranks[entry_bytes(entry.removesuffix(WORD_END)) + b" " * ends] = i
        self.encoding = Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.whole = Tokenizer.from_file(path)
        self.size = self.whole.get_vocab_size()
        self.between = ranks[BETWEEN.encode()]
        self.known: dict[bytes, bytes] = {}
        self.held = 0

    def _pieces_encoded(self, texts: list[str]) -> list[bytes]:
        """The ids of words that both libraries fold and class in the same way."""
        joined = "\n".join(texts)
        if not joined.isascii():
            joined = normalize("NFC", joined)
        joined = joined.lower()
        spaced = (ASCII_PIECE if joined.isascii() else PIECE).sub(r" \g<0> ", joined).replace("\n", f" {BETWEEN}")
        ids = self.encoding.encode_to_numpy(f"{' '.join(spaced.split())} {BETWEEN}").astype("<u4")
        between = 4 * np.flatnonzero(ids == self.between)
        raw = ids.tobytes()
        return [raw[before + 4 : after] for before, after in pairwise([-4, *between.tolist()])]

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """The ids of words not met before, which are remembered from now on."""
        if self.held > REMEMBERED_BYTES:
            self.known, self.held = {}, 0
        joined = b"\n".join(words).decode("utf-8", "replace")
        texts = joined.split("\n")
        if ELSEWHERE.search(joined):
            elsewhere = [ELSEWHERE.search(text) is not None for text in texts]
            others = iter(self.whole.encode_batch_fast([*compress(texts, elsewhere)], add_special_tokens=False))
            here = iter(self._pieces_encoded([text for text, other in zip(texts, elsewhere, strict=True) if not other]))
            found = [np.array(next(others).ids, "<u4").tobytes() if other else next(here) for other in elsewhere]
        else:
            found = self._pieces_encoded(texts)
        self.known.update(zip(words, found, strict=True))
        self.held += len(joined) + sum(map(len, found)) + ENTRY_BYTES * len(words)
        return found

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers; a null text has none."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_binary()).view(pa.large_string()))
        places = words.values.dictionary_encode()
        different = places.dictionary.view(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        found = [*map(self.known.get, different)]
        new = [word for word, ids in zip(different, found, strict=True) if ids is None]
        if new:
            learned = iter(self._learn(new))
            found = [next(learned) if ids is None else ids for ids in found]
        # The ids of all different words in one row, from which those of each word of the texts are taken.
        ids = np.frombuffer(b"".join(found), "<u4")
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(lengths) - lengths
        place = places.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(lengths[place])])
        raw = ids[np.arange(ends[-1]) + np.repeat(starts[place] - ends[:-1], lengths[place])].tobytes()
        return [raw[start:end] for start, end in pairwise((4 * ends[words.offsets.to_numpy()]).tolist())]


@cache
def byte_vocabulary(path: str) -> ByteVocabulary:
    return ByteVocabulary(path)


@cache
def piece_vocabulary(path: str) -> PieceVocabulary:
    return PieceVocabulary(path)


@cache
def word_vocabulary(path: str) -> WordVocabulary:
    return WordVocabulary(path)
