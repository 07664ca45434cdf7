"""Count the greedy longest-match pieces of texts without building the pieces.

The vocabulary is a trie. Every node also knows where matching resumes when the next character
leads nowhere, and how many pieces are complete by then, so a word takes one step per character
however often it has to give up. Counts are kept per distinct word of a batch.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tokenledger.llm.wordhash import SPACED_EXACT, flat, in_slices, split_words

WORD_START = "▁"
#: Text bytes counted at a time.
SLICE_BYTES = 4_000_000


class Automaton(NamedTuple):
    """Per node: next nodes by character, the node to resume from, and the pieces popped on the way there."""

    next: list[dict[str, int]]
    resume: list[int]
    popped: list[int]


def build_automaton(pieces: list[str]) -> Automaton:
    """The automaton of a vocabulary; a character that is no piece costs one piece for each of its UTF-8 bytes."""
    cost = {c: len(c.encode()) for p in pieces for c in p}
    cost |= {p: 1 for p in pieces if p}
    trie, value = [{}], [0]
    for piece, n in cost.items():
        node = 0
        for c in piece:
            if c not in trie[node]:
                trie[node][c] = len(trie)
                trie.append({})
                value.append(0)
            node = trie[node][c]
        value[node] = n
    resume, popped = [0] * len(trie), [0] * len(trie)
    level = [0]
    while level:
        below = []
        for node in level:
            for c, child in trie[node].items():
                below.append(child)
                if value[child]:
                    popped[child] = value[child]
                    continue
                at, count = resume[node], popped[node]
                while c not in trie[at]:
                    count += popped[at]
                    at = resume[at]
                resume[child], popped[child] = trie[at][c], count
        level = below
    return Automaton(trie, resume, popped)


def count_pieces(automaton: Automaton, word: str) -> int:
    following, resume, popped = automaton
    node = count = 0
    for c in word:
        after = following[node].get(c)
        while after is None:
            count += popped[node]
            if not node:
                count += len(c.encode(errors="replace"))
                after = 0
                break
            node = resume[node]
            after = following[node].get(c)
        node = after
    while node:
        count += popped[node]
        node = resume[node]
    return count


def load_pieces(path: str | None = None) -> list[str]:
    """Ordinary pieces of a SentencePiece model; without a path that of ``piece_bpe_32k.model`` in TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def _counts(texts: pa.Array, automaton: Automaton) -> pa.Array:
    data, offsets = flat(texts)
    words = split_words(data, offsets, SPACED_EXACT)
    _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    whole = data.tobytes()
    pieces = np.array([count_pieces(automaton, WORD_START + whole[a:b].decode(errors="surrogateescape")) for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())], np.int64)
    total = np.concatenate([[0], np.cumsum(pieces[inverse])]) if len(inverse) else np.zeros(1, np.int64)
    return pa.array(total[words.first[1:]] - total[words.first[:-1]])


def _counter(sent):
    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        return in_slices(texts, SLICE_BYTES, lambda part: _counts(part, sent.value))

    return counts


def piece_counts(docs: DataFrame, pieces: list[str], text_column: str = "text", output: str = "n_pieces") -> DataFrame:
    """``docs`` with the number of vocabulary pieces of each text.

    Words are runs without ASCII white space, each with the vocabulary's mark for a word start before it; pieces
    never cross words. Null and blank texts have none; a byte that is no valid UTF-8 counts as one piece. An existing column named ``output`` is replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(build_automaton(pieces))
    return docs.withColumn(output, _counter(sent)(F.col(text_column)))
