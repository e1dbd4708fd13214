"""Byte-pair encoding and decoding of texts with a word-end vocabulary."""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections.abc import Callable

import regex
from pyspark.sql import Column, DataFrame

from fleetpulse.llm.texts import map_texts

#: Unicode white space, as the vocabulary's own split pattern takes it.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Control characters that Python alone takes for white space.
PYTHON_ONLY_SPACE = "\x1c\x1d\x1e\x1f"
#: Words with more parts than this are merged with a heap instead of repeated scans.
SHORT_WORD = 200
#: Chunks whose encoding each task remembers; the memory starts afresh when it is full.
REMEMBERED = 400_000
#: Bytes of text that are encoded at a time; ids and decoded texts take several times as much memory.
PORTION = 4 << 20
NO_MERGE = 1 << 60


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a tokenizer file with NFC, lower case and word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or spec["decoder"]:
            raise ValueError("only BPE files with NFC, space folding, lower case and no decoder are supported")
        self.end = model["end_of_word_suffix"]
        self.ids = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(a, b): r for r, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {str(i): t for t, i in [*self.ids.items(), *self.special.items()]}
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"[^\s", f"[^{WHITE_SPACE}"))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = byte_letters()
        self.space = regex.compile(f"[{WHITE_SPACE}]+")
        self.known: dict[str, str] = {}

    def merge(self, word: str) -> list[str]:
        """The tokens of one word of byte letters.

        The parts lie in one array and the ranks of neighbouring parts in
        another. The lowest rank is looked up, its boundary deleted and the
        two ranks beside it refreshed, until no rank is left.
        """
        parts = [*word[:-1], word[-1] + self.end]
        rank = self.ranks.get
        if len(parts) > SHORT_WORD:
            return self.merge_long(parts)
        ranks = [rank(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks:
            low = min(ranks)
            if low == NO_MERGE:
                break
            k = ranks.index(low)
            parts[k] += parts.pop(k + 1)
            ranks.pop(k)
            if k < len(ranks):
                ranks[k] = rank((parts[k], parts[k + 1]), NO_MERGE)
            if k:
                ranks[k - 1] = rank((parts[k - 1], parts[k]), NO_MERGE)
        return parts

    def merge_long(self, parts: list[str | None]) -> list[str]:
        """The same merges for a long word, whose ranks wait in a heap."""
        rank, size = self.ranks.get, len(parts)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(r, k, a, b) for k, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, k, a, b = heapq.heappop(heap)
            n = after[k]
            if parts[k] != a or n >= size or parts[n] != b:
                continue
            parts[k], parts[n] = a + b, None
            after[k] = after[n]
            if after[k] < size:
                before[after[k]] = k
            for x, y in ((before[k], k), (k, after[k])):
                if x >= 0 and y < size and (r := rank((parts[x], parts[y]))) is not None:
                    heapq.heappush(heap, (r, x, parts[x], parts[y]))
        return [p for p in parts if p is not None]

    def chunk(self, chunk: str) -> str:
        """The ids, joined by blanks, of a normalised text without white space."""
        letters, ids = self.letters, self.ids
        words = ["".join([letters[b] for b in w.encode()]) for w in self.split.findall(chunk)]
        return " ".join([str(ids[t]) for w in words for t in self.merge(w)])

    def chunks(self, text: str) -> list[str]:
        """Normalise a text without special tokens and cut it at white space."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if any(c in text for c in PYTHON_ONLY_SPACE):
            return [c for c in self.space.split(text) if c]
        return text.split()

    def encode(self, text: str) -> str:
        """The ids of a text, joined by blanks; special tokens named in it become their ids."""
        known, out = self.known, []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                out.append(str(self.special[part]))
                continue
            chunks = self.chunks(part)
            if len(known) > REMEMBERED:
                known.clear()
            for c in {*chunks}:
                if c not in known:
                    known[c] = self.chunk(c)
            out += filter(None, [known[c] for c in chunks])
        return " ".join(out)

    def decode(self, ids: str) -> str:
        """The text that a list of ids, joined by blanks, stands for: its tokens joined by blanks."""
        return " ".join(map(self.tokens.__getitem__, ids.split()))


def encode_documents(docs: DataFrame, definition: str, columns: dict[str, Column | str]) -> DataFrame:
    """Encode every text and decode it again.

    ``definition`` is the content of a tokenizer JSON file. No special tokens
    are added; their names inside a text become their ids. Nothing is cut off
    or padded. A null or empty text has no ids. The result has ``columns`` of
    ``docs`` (name to expression), ``ids`` (joined by blanks) and ``decoded``.
    """
    return _encoded(docs, definition, columns, "ids string, decoded string", lambda ids, decoded: [ids, decoded])


def encoding_digests(docs: DataFrame, definition: str, columns: dict[str, Column | str]) -> DataFrame:
    """As :func:`encode_documents`, with ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for the long columns.

    For comparing two encoders' results over a whole corpus without storing them.
    """

    def digests(ids: list[str], decoded: list[str]) -> list[list]:
        return [[t.count(" ") + 1 if t else 0 for t in ids], [sha256(t) for t in ids], [sha256(t) for t in decoded]]

    return _encoded(docs, definition, columns, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digests)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _encoded(docs: DataFrame, definition: str, columns: dict, schema: str, finish: Callable) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def make():
        bpe = WordBpe(shared.value)

        def run(texts: list[str]) -> list[list]:
            ids = [bpe.encode(t) for t in texts]
            return finish(ids, [bpe.decode(i) for i in ids])

        return run

    return map_texts(docs, columns, schema, make, most=PORTION)
