"""Fast, exact token ids for BPE vocabularies that mark word ends.

Such a vocabulary encodes each word on its own, so a word that a Python worker remembers
needs the tokenizer no more. Words are cut and looked up with numpy; texts with characters
outside ASCII and Latin-1 letters, or with special tokens written out, go to the tokenizer
whole. Vocabularies of any other kind always do.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerloom.llm import textvec as tv

KNOWN_WORDS = 1_000_000  # words a worker remembers; then it starts afresh
SLOTS = 21  # bits that choose a word's place in the table of known words
TEXT_BYTES = 1 << 18  # text encoded at once; workers live on after a task and keep the memory that it took
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_SPACE, _LETTER, _DIGIT, _OTHER = range(4)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = _SPACE
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[0x41:0x5B] = _KINDS[0x61:0x7B] = _LETTER
_KINDS[0x80:] = _LETTER
# Bytes whose text is left to the tokenizer: separators U+001C to U+001F and all but the C3 block of UTF-8.
_RARE = tv.byte_set((0x1C, 0x1F), (0xC0, 0xC2), (0xC4, 0xFF))
_INK = _KINDS != _SPACE


class KnownWords:
    """Token ids by word hash. A word has two possible places; a third word there pushes one out."""

    def __init__(self) -> None:
        self.hashes = np.zeros(1 << SLOTS, np.uint64)
        self.entries = np.zeros(1 << SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint32)
        self.ends = np.zeros(KNOWN_WORDS + 1, np.int64)  # entry i holds ids[ends[i - 1] : ends[i]]; entry 0 is empty
        self.count = 0

    @staticmethod
    def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> np.uint64(64 - SLOTS)).astype(np.int64), (hashes & np.uint64((1 << SLOTS) - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Entry of each word; 0 for unknown ones."""
        one, two = self._places(hashes)
        found = np.where(self.hashes[one] == hashes, self.entries[one], 0)
        rest = np.flatnonzero(found == 0)
        two = two[rest]
        found[rest] = np.where(self.hashes[two] == hashes[rest], self.entries[two], 0)
        return found

    def add(self, hashes: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Remember new words, given their ids in a row and where each word's end; returns their entries."""
        used = int(self.ends[self.count])
        if used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(self.ids), len(ids)), np.uint32)])
        self.ids[used : used + len(ids)] = ids
        entries = np.arange(self.count + 1, self.count + 1 + len(hashes), dtype=np.int32)
        self.ends[entries] = used + ends
        self.count += len(hashes)
        one, two = self._places(hashes)
        place = np.where((self.hashes[one] != 0) & (self.hashes[two] == 0), two, one)
        self.hashes[place] = hashes
        self.entries[place] = entries
        # Of words that came for one place together only the last is there; others are learnt again when met.
        lost = self.hashes[place] != hashes
        self.entries[place[lost]] = entries[np.searchsorted(hashes, self.hashes[place[lost]])]
        return entries


class Encoder:
    """Token ids of whole documents; one per Python worker and vocabulary."""

    def __init__(self, vocabulary: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        self.whole = Tokenizer.from_str(vocabulary)
        self.words = KnownWords()
        self.by_word = (
            spec["model"].get("end_of_word_suffix") == "</w>"
            and [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]
            and SPLIT in json.dumps(spec.get("pre_tokenizer"), ensure_ascii=False).replace("\\\\", "\\")
        )
        if self.by_word:
            lines = {"type": "Split", "pattern": {"String": "\n"}, "behavior": "Removed", "invert": False}
            as_bytes = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
            spec |= {"normalizer": None, "post_processor": None, "pre_tokenizer": {"type": "Sequence", "pretokenizers": [lines, as_bytes]}}
            self.lines = Tokenizer.from_str(json.dumps(spec | {"added_tokens": []}))
            size = max(spec["model"]["vocab"].values()) + 1
            self.final = np.zeros(size, bool)
            self.final[[i for token, i in spec["model"]["vocab"].items() if token.endswith("</w>")]] = True

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and where each word's end."""
        parts = [np.zeros(0, np.uint32)]
        for a in range(0, len(words), 2000):
            text = b"\n".join(words[a : a + 2000]).decode()
            parts.append(np.array(self.lines.encode(text, add_special_tokens=False).ids, np.uint32))
        ids = np.concatenate(parts)
        ends = np.flatnonzero(self.final[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the vocabulary does not end every word with a word-end token")
        return ids, ends

    def _entries(self, low: np.ndarray, starts: np.ndarray, usable: np.ndarray) -> np.ndarray | None:
        """Entry in the table of known words for each word of the text; 0 for those not usable.

        None if the text holds more different words than the table.
        """
        hashes = tv.hash_pieces(low, starts, _INK, fold=False)
        entries = self.words.find(hashes)
        unknown = np.flatnonzero((entries == 0) & usable)
        if len(unknown):
            distinct, first, which = np.unique(hashes[unknown], return_index=True, return_inverse=True)
            if self.words.count + len(distinct) > KNOWN_WORDS:
                self.words = KnownWords()
                if len(distinct) > KNOWN_WORDS:
                    return None
                return self._entries(low, starts, usable)
            text, begin = low.tobytes(), starts[unknown[first]]
            end = np.append(starts, len(low))[unknown[first] + 1]
            words = [text[a:z].rstrip(b" \t\n\v\f\r") for a, z in zip(begin.tolist(), end.tolist(), strict=True)]
            entries[unknown] = self.words.add(distinct, *self._encode_words(words))[which]
        return entries

    def _cut(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of the words that the vocabulary's split pattern makes of lower-case text."""
        kinds = _KINDS[data]
        start = kinds != _SPACE
        start[1:] &= (kinds[1:] != kinds[:-1]) | (kinds[1:] == _DIGIT)
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]
        start[edges] = kinds[edges] != _SPACE
        # An apostrophe on its own takes a contraction's letters along.
        border = np.zeros(len(data) + 4, bool)
        border[offsets] = True
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        quotes = np.flatnonzero((data == 0x27) & start)
        quotes = quotes[~border[quotes + 1]]
        a, b = padded[quotes + 1], padded[quotes + 2]
        one = np.isin(a, np.frombuffer(b"stmd", np.uint8))
        two = ((a == ord("l")) & (b == ord("l")) | np.isin(a, np.frombuffer(b"rv", np.uint8)) & (b == ord("e"))) & ~border[quotes + 2]
        for which, length in ((one, 1), (two, 2)):
            at = quotes[which]
            start[at + 1] = False
            after = at + 1 + length
            after = after[after < len(data)]
            start[after[(kinds[after] == _LETTER)]] = True
        return np.flatnonzero(start)

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Token ids (unsigned 32-bit) of each document in turn."""
        n = len(offsets) - 1
        slow = np.ones(n, bool)
        if self.by_word:
            odd = _RARE[data]
            odd[1:] |= (data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7))
            odd[1:] |= (data[:-1] == ord("<")) & (data[1:] == ord("|"))
            counts = np.concatenate([[0], np.cumsum(odd)])
            slow = counts[offsets[1:]] > counts[offsets[:-1]]
            low = tv.lower_latin(data)
            starts = self._cut(low, offsets)
            at = np.searchsorted(starts, offsets)
            # Texts left to the tokenizer can hold words cut within a character.
            entries = self._entries(low, starts, ~np.repeat(slow, np.diff(at)))
            if entries is None:
                slow[:], entries = True, np.zeros(len(starts), np.int32)
            begins, each = self.words.ends[np.maximum(entries - 1, 0)], self.words.ends[entries]
            each = np.where(entries > 0, each - begins, 0)
            ends = np.cumsum(each)
            stream = np.repeat(begins - (ends - each), each)
            stream += np.arange(len(stream))
            stream = self.words.ids[stream]
            cuts = np.concatenate([[0], ends])[at]
        for i in range(n):
            if slow[i]:
                text = data[offsets[i] : offsets[i + 1]].tobytes().decode()
                yield np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
            else:
                yield stream[cuts[i] : cuts[i + 1]]


_encoders: dict[int, Encoder] = {}


def encoded(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[tuple[pa.RecordBatch, Iterator[np.ndarray]]]:
    """Batches of (..., text) with the token ids of each document."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = Encoder(vocabulary)
    for rows, data, offsets in tv.chunks(batches, size=TEXT_BYTES):
        yield rows, _encoders[key].documents(data, offsets)
