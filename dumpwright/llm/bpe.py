"""Byte-level BPE: encode whole texts to token ids and decode them again.

Words are merged in batches. The symbols of many words lie in one flat numpy
array. Each round looks up all neighbouring pairs by binary search over the
sorted keys of the merge table, finds every word's pair of lowest rank and
merges it. Words without a known pair leave the array.

Null texts count as empty. Token ids are packed as little-endian unsigned
32-bit integers. Each task remembers the tokens of the words it has seen, up
to a fixed number of words.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from itertools import islice
from operator import ne

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dumpwright.llm.common import Numbered, with_text_columns

#: The split pattern of byte-level vocabularies, with white space as Unicode defines it.
#: U+D803 ends a text here: several texts are split at once.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}\uD803]+"
           r"|\p{White_Space}+(?![^\p{White_Space}\uD803])|\p{White_Space}+|\uD803")

#: Distinct chunks of text whose tokens a task remembers before it starts afresh.
REMEMBERED = 600_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass
class Vocabulary:
    """Merge table and token bytes as arrays that travel to the tasks."""

    size: int
    byte_ids: np.ndarray  # id of each single byte
    pair_keys: np.ndarray  # left * size + right, sorted
    pair_ranks: np.ndarray
    merged_ids: np.ndarray  # id of the merged pair, by rank
    token_bytes: np.ndarray  # bytes of all tokens, end to end
    token_starts: np.ndarray
    special: dict[str, int]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        ids, merges, chars = data["model"]["vocab"], data["model"]["merges"], byte_characters()
        special = {t["content"]: t["id"] for t in data["added_tokens"]}
        size = max([*ids.values(), *special.values()]) + 1
        words = [b""] * size
        for token, i in ids.items():
            words[i] = bytes(chars[c] for c in token)
        for token, i in special.items():
            words[i] = token.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([ids[a] * size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        byte_ids = np.zeros(256, np.int64)
        for char, b in chars.items():
            byte_ids[b] = ids[char]
        return cls(size, byte_ids, keys[order], order.astype(np.int64),
                   np.array([ids[a + b] for a, b in pairs], np.int64),
                   np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]), special)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def pair_ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge rank of each pair of symbols; the number of merges if the pair has none."""
    keys = left * vocabulary.size + right
    at = np.searchsorted(vocabulary.pair_keys, keys)
    at[at == len(vocabulary.pair_keys)] = 0
    return np.where(vocabulary.pair_keys[at] == keys, vocabulary.pair_ranks[at], len(vocabulary.pair_keys))


def merge_words(vocabulary: Vocabulary, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, end to end, and the number of tokens of each word."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    none = len(vocabulary.pair_keys)
    rank = np.append(pair_ranks(vocabulary, symbols[:-1], symbols[1:]), none)[:len(symbols)]
    rank[np.cumsum(lengths[lengths > 0]) - 1] = none  # no pair spans two words
    owners, ids = [], []
    while len(symbols):
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
        going = lowest < none
        owners.append(owner[~going])
        ids.append(symbols[~going])
        hits = np.flatnonzero((rank == lowest) & going)
        if not len(hits):
            break
        # Of overlapping pairs, as in a run of one symbol, every second one merges, from the left.
        run = np.flatnonzero(np.append(True, np.diff(hits) != 1))
        place = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
        hits = hits[place % 2 == 0]
        symbols[hits] = vocabulary.merged_ids[rank[hits]]
        going[hits + 1] = False
        # The pairs on both sides of a merged symbol are new.
        at = (np.cumsum(going) - 1)[hits]
        symbols, owner, rank = symbols[going], owner[going], rank[going]
        ends = np.append(owner[1:] != owner[:-1], True)
        for near in (at, at[at > 0] - 1):
            near = near[~ends[near]]
            rank[near] = pair_ranks(vocabulary, symbols[near], symbols[near + 1])
        rank[ends] = none
    if not ids:
        return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
    owners = np.concatenate(owners)
    return np.concatenate(ids)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))


class Encoder:
    """Encodes lists of texts; keeps the tokens of the chunks and words it has seen.

    No token spans a single space between two other characters, so texts are
    cut there. A chunk stands for itself with a space in front, a chunk marked
    ``FIRST`` for itself alone and one marked ``SPECIAL`` for a special token.
    The marks are lone surrogates, which no UTF-8 text holds.
    """

    FIRST, SPECIAL, END = "\ud801", "\ud802", "\ud803"

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(PATTERN)
        self.cuts = re.compile(r"(?<=\S) (?=\S)")
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.forget()

    def forget(self) -> None:
        none = np.zeros(0, np.int64)
        self.seen, self.spans = Numbered(), (none, none)  # chunks: ranges in self.ids
        self.pieces, self.piece_spans = Numbered(), (none, none)  # words: ranges in self.piece_ids
        self.ids = self.piece_ids = none

    def chunks(self, text: str) -> list[str]:
        out: list[str] = []
        parts = self.special.split(text) if self.special and self.special.search(text) else [text]
        for i, part in enumerate(parts):
            if i % 2:
                out.append(self.SPECIAL + part)
            elif part:
                chunks = part.split(" ")
                # More white space beside a space can share a token with it: such texts are cut with care.
                new = [c for c in chunks if c not in self.seen]
                if "" in new or any(map(ne, new, map(str.strip, new))):
                    chunks = self.cuts.split(part)
                chunks[0] = self.FIRST + chunks[0]
                out += chunks
        return out

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks not seen before and remember their tokens."""
        first, special = self.FIRST, self.SPECIAL
        plain = [c[1:] if c[0] == first else "" if c[0] == special else " " + c for c in chunks]
        words = self.words.findall(self.END.join([*plain, ""]))
        known = len(self.pieces)
        use = np.fromiter(map(self.pieces.__getitem__, words), np.int64, len(words))
        fresh = ["" if w == self.END else w for w in islice(self.pieces, known, None)]
        ids, lengths = merge_words(self.vocabulary, [w.encode() for w in fresh])
        self.piece_spans = appended(self.piece_spans, len(self.piece_ids), lengths)
        self.piece_ids = np.append(self.piece_ids, ids)
        starts, lengths = (x[use] for x in self.piece_spans)
        flat = self.piece_ids[ragged(starts, lengths)]
        ends = np.cumsum(lengths)[use == self.pieces[self.END]]
        sizes = np.diff(ends, prepend=0)
        at = [i for i, c in enumerate(chunks) if c[0] == special]
        if at:
            flat = np.insert(flat, ends[at], [self.vocabulary.special[chunks[i][1:]] for i in at])
            sizes[at] = 1
        self.spans = appended(self.spans, len(self.ids), sizes)
        self.ids = np.append(self.ids, flat)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, end to end, and the number of tokens of each text."""
        if len(self.seen) > REMEMBERED:
            self.forget()
        known, counts = len(self.seen), []
        use = [np.zeros(0, np.int64)]
        for text in texts:
            chunks = self.chunks(text) if text else []
            use.append(np.fromiter(map(self.seen.__getitem__, chunks), np.int64, len(chunks)))
            counts.append(len(chunks))
        if len(self.seen) > known:
            self.learn(list(islice(self.seen, known, None)))
        starts, lengths = (x[np.concatenate(use)] for x in self.spans)
        ends = np.append(0, np.cumsum(lengths))
        return self.ids[ragged(starts, lengths)], np.diff(ends[np.cumsum([0, *counts])])


def appended(spans: tuple[np.ndarray, np.ndarray], at: int, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of ranges, with further ranges that follow each other from ``at`` on."""
    return np.append(spans[0], at + np.cumsum(lengths) - lengths), np.append(spans[1], lengths)


def decode_tokens(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of token ids; bytes that are no UTF-8 become replacement characters."""
    starts = vocabulary.token_starts
    return vocabulary.token_bytes[ragged(starts[ids], starts[ids + 1] - starts[ids])].tobytes().decode("utf-8", "replace")


TOKENS = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("tokens", T.BinaryType())])
DECODED = T.StructType([T.StructField("decoded", T.StringType())])


def encode(docs: DataFrame, vocabulary: Vocabulary, column: str = "text", keep: list[str] | None = None,
           decoded: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``tokens`` (packed ids) to each row, and the text ``decoded`` from them if asked for."""

    def start():
        encoder = Encoder(vocabulary)

        def work(texts: list) -> list:
            ids, counts = encoder.encode(texts)
            parts = np.split(ids, np.cumsum(counts)[:-1])
            out: list = [counts, [p.astype("<u4").tobytes() for p in parts]]
            return [*out, [decode_tokens(vocabulary, p) for p in parts]] if decoded else out

        return work

    new = T.StructType([*TOKENS.fields, *(DECODED.fields if decoded else [])])
    return with_text_columns(docs, new, start, column, keep)
