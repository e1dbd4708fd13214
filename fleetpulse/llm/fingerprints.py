"""Document fingerprints from Lempel-Ziv phrases, for likeness as a compressor would see it."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.hashing import part_hashes, prefix_sums
from fleetpulse.llm.texts import map_texts

#: Minimum hashes per signature; each takes one byte, two letters of the fingerprint.
SLOTS = 128

class PhraseReader:
    """A Lempel-Ziv dictionary that grows as it reads, and can forget what it read last.

    Text is read once from left to right. A phrase is the shortest piece that
    the dictionary lacks; it is added, and the next phrase begins. The
    dictionary is a trie: each phrase has a number, and a number with one more
    byte is the key of the next longer phrase.
    """

    def __init__(self):
        self.codes: dict[int, int] = {}
        self.keys: list[int] = []
        self.ends: list[int] = []
        self.node = 0

    def read(self, data: bytes, start: int, end: int) -> None:
        codes, find, node, code = self.codes, self.codes.get, self.node, (len(self.codes) + 1) << 8
        add_key, add_end = self.keys.append, self.ends.append
        for at, byte in enumerate(data[start:end], start + 1):
            key = node + byte
            node = find(key)
            if node is None:
                codes[key] = code
                code += 256
                node = 0
                add_key(key)
                add_end(at)
        self.node = node

    def forget(self, phrases: int, node: int) -> None:
        """Go back to the state with so many phrases and that unfinished one."""
        for key in self.keys[phrases:]:
            del self.codes[key]
        del self.keys[phrases:], self.ends[phrases:]
        self.node = node


def phrase_ends(texts: list[bytes]) -> list[list[int]]:
    """Where the phrases of each text end; what the texts have in common at their beginning is read once."""
    arrays = [np.frombuffer(t, dtype=np.uint8) for t in texts]
    shared = min(map(len, texts))
    for other in arrays[1:]:
        differ = np.flatnonzero(arrays[0][:shared] != other[:shared])
        shared = int(differ[0]) if len(differ) else shared
    reader, out = PhraseReader(), []
    reader.read(texts[0], 0, shared)
    phrases, node = len(reader.keys), reader.node
    for data in texts:
        reader.read(data, shared, len(data))
        out.append(reader.ends + [len(data)] * bool(reader.node))
        reader.forget(phrases, node)
    return out


def signatures(texts: list[str]) -> list[str]:
    """The fingerprint of each text: in each of ``SLOTS`` groups of phrases the smallest hash, in hex.

    Phrases are dealt to groups by hash; 00 marks a group without phrases.
    """
    data = [t.encode() for t in texts]
    return [_signature(d, np.array(ends, dtype=np.int64)) for d, ends in zip(data, phrase_ends(data), strict=True)]


def _signature(data: bytes, ends: np.ndarray) -> str:
    h = part_hashes(prefix_sums(np.frombuffer(data, dtype=np.uint8)), np.append(0, ends)[:-1], ends)
    h.sort()
    slot = (h >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    out = np.zeros(SLOTS, dtype=np.uint8)
    out[slot[first]] = h[first] % np.uint64(255) + np.uint64(1)
    return out.tobytes().hex()


def fingerprints(docs: DataFrame, columns: dict[str, Column | str], texts: dict[str, str]) -> DataFrame:
    """Fingerprint one or more text columns of each row, such as versions of a document.

    ``texts`` maps a text column to the name of its fingerprint. Null texts
    count as empty, whose fingerprint is all zeros. Equal texts have equal
    fingerprints. The result has ``columns`` (name to expression) and the fingerprints.
    """
    schema = ", ".join(f"`{name}` string" for name in texts.values())
    versions = F.array(*[F.coalesce(t, F.lit("")) for t in texts])
    return map_texts(docs, columns, schema, lambda: lambda rows: [list(v) for v in zip(*map(signatures, rows))] or [[] for _ in texts], text=versions)


def likeness(a: Column | str, b: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1: the share of groups with equal minimum hashes.

    Groups that both texts leave empty do not count; two empty texts are alike.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    slots = F.zip_with(F.split(a, "(?<=\\G..)"), F.split(b, "(?<=\\G..)"), lambda x, y: F.when((x != "") & ((x != "00") | (y != "00")), x == y))
    same, used = F.size(F.filter(slots, lambda s: s)), F.size(F.filter(slots, lambda s: s.isNotNull()))
    return F.when(used == 0, F.lit(1.0)).otherwise(same / used)
