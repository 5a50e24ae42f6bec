"""Token counts under a unigram model, scored over a trie of words.

The best way to cut a word into pieces of the vocabulary is found from its left end: the best score of a
prefix is that of a shorter prefix plus one piece. Words with a common beginning share these scores, so
they are kept in a trie, and each prefix is scored once. The number of pieces is kept where a word ends.
"""

from __future__ import annotations

import math
import os
from functools import cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from ledgerline.llm.arrow import utf8, with_columns

WORD_START = "▁"
# Trie nodes kept by a Python worker, about 200 bytes each. Beyond it the trie starts anew, with the same results.
MOST_NODES = 1_200_000


def zipf_scores(path: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary file that lists the frequent ones first.

    The file holds no probabilities, so they follow from the rank by Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)

    def special(i):
        return model.is_control(i) or model.is_unknown(i) or model.is_byte(i)

    pieces = [model.id_to_piece(i) for i in range(model.vocab_size()) if not special(i)]
    total = sum(1 / rank for rank in range(1, len(pieces) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(pieces, 1)}


class WordCounts(dict):
    """Number of pieces of each word; words are given as UTF-8 bytes.

    A character outside the vocabulary counts as one piece for each of its bytes. Of equally good ways to
    cut a word, the one with the longest last piece holds.
    """

    def __init__(self, scores: dict[str, float], most_nodes: int = MOST_NODES):
        super().__init__()
        self.most_nodes = most_nodes
        # Every ending of a piece, with a score where it is a piece itself.
        self.scores = {piece[i:]: None for piece in scores for i in range(len(piece))} | scores
        self.per_byte = min(scores.values(), default=0.0) - 1
        self.start()

    def start(self) -> None:
        self.clear()
        self.nodes: dict[int, int] = {}
        self.best, self.pieces = [0.0], [0]

    def __missing__(self, word: bytes) -> int:
        text = WORD_START + word.decode("utf-8", "replace")
        path = [0]
        for end, character in enumerate(text, 1):
            edge = path[-1] << 21 | ord(character)
            node = self.nodes.get(edge)
            if node is None:
                node = self.nodes[edge] = len(self.best)
                score, pieces = self.forward(text, end, path)
                self.best.append(score)
                self.pieces.append(pieces)
            path.append(node)
        self[word] = count = self.pieces[path[-1]]
        return count

    def forward(self, text: str, end: int, path: list[int]) -> tuple[float, int]:
        """Score and number of pieces of the best cut of ``text[:end]``, from those of its prefixes in ``path``."""
        size = len(text[end - 1].encode("utf-8", "replace"))
        score, pieces = self.best[path[end - 1]] + size * self.per_byte, self.pieces[path[end - 1]] + size
        for begin in range(end - 1, -1, -1):
            ending = text[begin:end]
            if ending not in self.scores:
                break  # Nor does any piece end in a longer one.
            piece = self.scores[ending]
            if piece is not None and (total := self.best[path[begin]] + piece) >= score:
                score, pieces = total, self.pieces[path[begin]] + 1
        return score, pieces

    def count(self, text: bytes | None) -> tuple[int, int]:
        """Words and tokens of a text."""
        words = (text or b"").split()
        if len(self.best) > self.most_nodes:
            self.start()
        return len(words), sum(map(self.__getitem__, words))


@cache
def word_counts(path: str) -> WordCounts:
    return WordCounts(zipf_scores(path))


def token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``docs`` without ``text``, plus ``n_words`` and ``n_tokens`` of the whole text; 0 for a null one.

    ``vocabulary`` is the path of a sentencepiece model, at the same place on every machine; by default
    ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def compute(batch: pa.RecordBatch):
        return map(word_counts(path).count, utf8(batch.column("text")))

    return with_columns(docs, "n_words bigint, n_tokens bigint", compute, drop=("text",))
