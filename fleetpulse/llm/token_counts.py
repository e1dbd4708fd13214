"""Token counts for SentencePiece BPE models, merged in batches of ragged numpy arrays."""

from __future__ import annotations

import re

import numpy as np
import sentencepiece
from pyspark.sql import Column, DataFrame

from fleetpulse.llm.texts import map_texts

SPACE = "▁"
NO_MERGE = np.iinfo(np.int32).max
#: Words whose count each task remembers; the memory starts afresh when it is full.
REMEMBERED = 500_000


class PieceMerger:
    """The merge table of a SentencePiece BPE model with byte fallback.

    ``counts(words)`` gives the number of tokens of each character sequence.
    Sequences are cut where no merge can cross, so that a long word costs no more
    than many short ones. All parts of a call advance together: in each step every part merges
    its pair of lowest rank, the leftmost first, until none has a pair left.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        probe = "a  b \nﬁ"
        if library.normalize(probe) != SPACE + probe.replace(" ", SPACE):
            raise ValueError("the model rewrites texts; only models that keep them are supported")
        ids = [i for i in range(len(library)) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i))]
        pieces = {library.id_to_piece(i): -library.get_score(i) for i in ids}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in pieces):
            raise ValueError("the model has pieces that span words")
        symbols = {p: k for k, p in enumerate(pieces)}
        for p in pieces:
            for c in p:
                symbols.setdefault(c, len(symbols))
        n = len(symbols)
        # Tokens a surviving symbol stands for: one, or its UTF-8 bytes if the vocabulary lacks it.
        self.weight = np.array([1 if s in pieces else len(s.encode()) for s in symbols] + [1, 2, 3, 4], dtype=np.int64)
        points = np.arange(0x110000)
        self.symbol_of = (n + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int32)
        for s, k in symbols.items():
            if len(s) == 1:
                self.symbol_of[ord(s)] = k
        order = {score: r for r, score in enumerate(sorted(set(pieces.values())))}
        rank = {p: order[score] for p, score in pieces.items()}
        table, early = [], set()
        for p in pieces:
            for cut in range(1, len(p)):
                left, right = p[:cut], p[cut:]
                if left in symbols and right in symbols:
                    table.append(((symbols[left] << 32) | symbols[right], rank[p], symbols[p]))
                    early.update(part for part in (left, right) if part in rank and rank[part] >= rank[p])
        table.sort()
        self.keys = np.array([t[0] for t in table], dtype=np.int64)
        self.ranks = np.array([t[1] for t in table] + [NO_MERGE], dtype=np.int32)
        self.merged = np.array([t[2] for t in table] + [-1], dtype=np.int32)
        # Characters that stand side by side in some piece. No merge can cross any others.
        self.beside = np.array(sorted({(symbols[a] << 32) | symbols[b] for p in pieces for a, b in zip(p, p[1:])}), dtype=np.int64)
        # Once one of these is made, a pair of no higher rank may appear, so they are made one at a time.
        self.one_by_one = np.zeros(n + 5, dtype=bool)
        self.one_by_one[[symbols[p] for p in early]] = True

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        wanted = (left.astype(np.int64) << 32) | right
        at = np.searchsorted(self.keys, wanted)
        at[at == len(self.keys)] = 0
        at = np.where(self.keys[at] == wanted, at, len(self.keys))
        return self.ranks[at], self.merged[at]

    def counts(self, words: list[str]) -> np.ndarray:
        """Tokens of each of ``words``, taken as they are."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        total = np.zeros(len(words), dtype=np.int64)
        symbols = self.symbol_of[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        word = np.repeat(np.arange(len(words)), lengths)
        if not len(symbols):
            return total
        pairs = (symbols[:-1].astype(np.int64) << 32) | symbols[1:]
        near = self.beside[np.minimum(np.searchsorted(self.beside, pairs), len(self.beside) - 1)] == pairs
        last = np.append(~near | (word[1:] != word[:-1]), True)
        owner = np.cumsum(last) - last
        word = word[last]
        rank, made = self._pairs(symbols, np.append(symbols[1:], -1))
        rank[last] = NO_MERGE
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(first, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
            done = lowest == NO_MERGE
            if done.any():
                np.add.at(total, word[owner[done]], self.weight[symbols[done]])
                left = ~done
                symbols, owner, rank, made, lowest = symbols[left], owner[left], rank[left], made[left], lowest[left]
                if not len(symbols):
                    break
            hit = np.flatnonzero(rank == lowest)
            # Of neighbouring hits every other one merges; pairs that must go alone keep the leftmost.
            run = np.append(True, hit[1:] != hit[:-1] + 1)
            begin = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            take = (np.arange(len(hit)) - begin) % 2 == 0
            take &= ~self.one_by_one[made[hit]] | np.append(True, owner[hit[1:]] != owner[hit[:-1]])
            hit = hit[take]
            symbols[hit] = made[hit]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hit + 1] = False
            moved = np.cumsum(keep)[hit] - 1
            symbols, owner, rank, made = symbols[keep], owner[keep], rank[keep], made[keep]
            stale = np.unique(np.concatenate([moved, moved[moved > 0] - 1]))
            after = np.minimum(stale + 1, len(symbols) - 1)
            rank[stale], made[stale] = self._pairs(symbols[stale], symbols[after])
            rank[stale[(after == stale) | (owner[after] != owner[stale])]] = NO_MERGE
        return total


class TextCounter:
    """Counts the tokens of whole texts, remembering the words it has met."""

    def __init__(self, merger: PieceMerger):
        self.merger = merger
        self.known: dict[str, int] = {}

    @staticmethod
    def words(text: str) -> list[str]:
        """Cut a text where no merge can reach across: before runs of spaces and at line ends.

        A word stands for itself with a space mark in front, unless it begins
        with a line end or a null character, which then stands for no mark.
        """
        if not text:
            return []
        if text[0] != " " and "  " not in text and SPACE not in text and "\0" not in text:
            return text.replace("\n", " \n").split(" ")
        return ["\0" + w for w in re.findall(f"{SPACE}+[^{SPACE}]*", SPACE + text.replace(" ", SPACE))]

    def __call__(self, texts: list[str]) -> list[int]:
        split = [self.words(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list({w for words in split for w in words if w not in known})
        for k in range(0, len(new), 50_000):
            some = new[k : k + 50_000]
            plain = [w[1:] if w[:1] == "\0" else w if w[:1] == "\n" else SPACE + w for w in some]
            known.update(zip(some, self.merger.counts(plain).tolist(), strict=True))
        return [sum(map(known.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, model: bytes, columns: dict[str, Column | str], limit: int = 4096) -> DataFrame:
    """Size of every text in bytes and tokens, and whether it is over ``limit`` tokens.

    ``model`` is the content of a SentencePiece BPE model file that leaves texts
    as they are. No begin, end or other special tokens are added, and their
    names inside a text are ordinary text. A null or empty text has no tokens.
    The result has ``columns`` of ``docs`` (name to expression), ``n_bytes``,
    ``n_tokens`` and ``over_limit``; equal rows are counted one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        count = TextCounter(PieceMerger(shared.value))

        def run(texts: list[str]) -> list[list]:
            tokens = count(texts)
            return [[len(t.encode()) for t in texts], tokens, [n > limit for n in tokens]]

        return run

    return map_texts(docs, columns, "n_bytes bigint, n_tokens bigint, over_limit boolean", make)
