"""Count unigram tokens of texts without encoding every word anew.

Most words share their beginnings. The distinct words of a batch are put in a trie, and the best score of
every prefix, over all ways to cut it into vocabulary pieces, is worked out once for all words below it.
Where a word ends, the number of its pieces is stored; texts only add up stored counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from rivulet.llm.common import prepare, texts

#: Marks the beginning of a word in the vocabulary.
EDGE = "▁"
#: Words that a task remembers, at most.
KNOWN = 1_000_000


def piece_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a ``sentencepiece`` file, which lists them by falling frequency:
    the n-th has a probability in proportion to 1 / (n + 2.7), by the law of Zipf and Mandelbrot."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in sorted(plain, key=lambda i: (-model.get_score(i), i))]
    total = math.log(sum(1 / (n + 2.7) for n in range(1, len(pieces) + 1)))
    return {piece: -math.log(n + 2.7) - total for n, piece in enumerate(pieces, 1)}


class Counter:
    """Number of tokens and log-probability of the best cut of words."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.longest = max(map(len, scores), default=0)
        self.byte = min(scores.values(), default=0.0) - 10.0  # a letter outside the vocabulary costs its bytes
        self.known: dict[str, tuple[int, float]] = {}

    def learn(self, words: set[str]) -> None:
        """Walk the trie of the new words in order; ``path`` holds the state of each letter down to here."""
        if len(self.known) > KNOWN:
            self.known.clear()
        last, path = "", [(0.0, 0)]
        for word in sorted(words - self.known.keys()):
            marked = EDGE + word
            shared = 0
            for a, b in zip(last, marked, strict=False):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode())
                score, count = path[end - 1]
                best = (score + size * self.byte, count + size)
                for start in range(max(0, end - self.longest), end):
                    piece = self.scores.get(marked[start:end])
                    if piece is not None and path[start][0] + piece > best[0]:
                        best = (path[start][0] + piece, path[start][1] + 1)
                path.append(best)
            self.known[word] = (path[-1][1], path[-1][0])
            last = marked


def count_tokens(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and ``log_score`` for every row of ``docs``: the tokens in the most
    probable cut of each word, and their summed log-probability.

    ``scores`` is a vocabulary as ``piece_scores`` reads it; it travels with the tasks. Words are parted by white
    space. A letter without a piece counts as its UTF-8 bytes. Only ``doc_id`` and ``text`` are read, whole. A
    null or empty text has no tokens. Repeated rows each keep their row. An empty table gives an empty result.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(scores)
        for batch in batches:
            n_words, n_tokens, log_score = [], [], []
            bodies = [text.decode().split() for text in batch["text"].to_pylist()]
            counter.learn(set().union(*bodies))
            for words in bodies:
                found = [counter.known[w] for w in words]
                n_words.append(len(words))
                n_tokens.append(sum([x[0] for x in found]))
                log_score.append(math.fsum([x[1] for x in found]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64()), pa.array(log_score, pa.float64())],
                names=["doc_id", "n_words", "n_tokens", "log_score"],
            )

    return texts(docs).mapInArrow(run, "doc_id long, n_words long, n_tokens long, log_score double")
