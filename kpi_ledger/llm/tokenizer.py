"""A byte-pair tokenizer with word ends, compiled into a finite-state transducer.

A merge list is applied word by word, lowest rank first. Which token ends at a given byte depends only
on the tokens before it and on whether two neighbours would have merged differently. So a word can be
read byte by byte: the state holds the longest suffix that some vocabulary entry starts with, and the
last token at each place where that entry could have started. Every transition carries the number of
tokens it adds. States are made when a text first needs them and reused from then on.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

END = "</w>"
NEVER = 1 << 30
START = -1                  # stands for "no token yet"
MAX_STATES = 200_000        # beyond that, the states are built anew
MAX_KNOWN = 1_000_000        # likewise for remembered words

# Control characters, number signs that are no digits, and everything beyond Latin letters.
UNLIKE_LATIN = re.compile("[\x1c-\x1f\u00b2\u00b3\u00b9\u00bc-\u00be\u0250-\U0010ffff]")


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class WordTransducer:
    """Token ids and counts of single words, given as normalised UTF-8 bytes."""

    def __init__(self, model: dict):
        characters, vocab = _byte_characters(), model["vocab"]
        self.merged: dict[tuple[int, int], int] = {}        # neighbours -> rank of their merge
        self.made: dict[int, tuple[int, int, int]] = {}     # token -> rank, left and right part
        for rank, (left, right) in enumerate(model["merges"]):
            pair = vocab[left], vocab[right]
            self.merged[pair] = rank
            self.made.setdefault(vocab[left + right], (rank, *pair))
        self.children: list[dict[int, int]] = [{}]
        self.token, self.last_token, self.depth = [None], [None], [0]
        for text, token in vocab.items():
            final = text.endswith(END) and text != END
            node = 0
            for char in text.removesuffix(END) if final else text:
                node = self._child(node, characters[char])
            (self.last_token if final else self.token)[node] = token
        self.shorter = [0] * len(self.children)             # node of the next shorter suffix
        queue = list(self.children[0].values())
        for node in queue:
            for byte, child in self.children[node].items():
                self.shorter[child] = self._go(self.shorter[node], byte)
                queue.append(child)
        self.fits: dict[tuple[int, int], bool] = {}
        self._clear()

    def _child(self, node: int, byte: int) -> int:
        if byte not in self.children[node]:
            self.children[node][byte] = len(self.children)
            self.children.append({})
            self.token.append(None)
            self.last_token.append(None)
            self.depth.append(self.depth[node] + 1)
        return self.children[node][byte]

    def _go(self, node: int, byte: int) -> int:
        while node and byte not in self.children[node]:
            node = self.shorter[node]
        return self.children[node].get(byte, 0)

    def _suffixes(self, node: int):
        while node:
            yield node
            node = self.shorter[node]

    def _clear(self) -> None:
        first = (0, ((START, 0),))
        self.numbers, self.states = {first: 0}, [first]
        self.moves: list[dict[int, tuple[int, int]]] = [{}]     # byte -> next state, tokens added
        self.newest: list[tuple[int, int]] = [(START, 0)]       # last token and its length in bytes
        self.ends: list[tuple[int, int, int] | None] = [None]   # final token, its length, tokens added

    def _stays(self, left: int, right: int) -> bool:
        """Whether the tokens stand side by side in the end: walking back through the merges that made
        them, none across the border would have come first."""
        known = self.fits.get((left, right))
        if known is None:
            a, b, until_a, until_b = left, right, NEVER, NEVER
            known = True
            while True:
                rank = self.merged.get((a, b), NEVER)
                if rank < until_a and rank <= until_b and rank < NEVER:
                    known = False
                    break
                made_a, made_b = self.made.get(a), self.made.get(b)
                if made_a is None and made_b is None:
                    break
                if made_b is None or made_a is not None and made_a[0] > made_b[0]:
                    until_a, a = made_a[0], made_a[2]
                else:
                    until_b, b = made_b[0], made_b[1]
            self.fits[left, right] = known
        return known

    def _follows(self, before: int, token: int) -> bool:
        if before != START:
            return self._stays(before, token)
        made = self.made.get(token)     # alone, a token must be what its own parts merge into
        return made is None or self._reachable(made)

    def _reachable(self, made: tuple[int, int, int]) -> bool:
        rank, a, b = made
        until_a = until_b = rank
        while True:
            made_a, made_b = self.made.get(a), self.made.get(b)
            if made_a is None and made_b is None:
                return True
            if made_b is None or made_a is not None and made_a[0] > made_b[0]:
                until_a, a = made_a[0], made_a[2]
            else:
                until_b, b = made_b[0], made_b[1]
            across = self.merged.get((a, b), NEVER)
            if across < until_a and across <= until_b:
                return False

    def _before(self, state: int) -> dict[int, tuple[int, int]]:
        """Last token, and tokens so far less those now, by distance in bytes from here."""
        node, history = self.states[state]
        return dict(zip((*(self.depth[n] for n in self._suffixes(node)), 0), history))

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        before = self._before(state)
        node = self._go(self.states[state][0], byte)
        for n in self._suffixes(node):
            if self.token[n] is not None:
                last, tokens = before[self.depth[n] - 1]
                if self._follows(last, self.token[n]):
                    break
        else:
            raise ValueError("the vocabulary lacks a byte")
        added = tokens + 1
        history = [(before[self.depth[m] - 1][0], before[self.depth[m] - 1][1] - added) for m in self._suffixes(node)]
        key = node, (*history, (self.token[n], 0))
        to = self.numbers.setdefault(key, len(self.states))
        if to == len(self.states):
            self.states.append(key)
            self.moves.append({})
            self.newest.append((self.token[n], self.depth[n]))
            self.ends.append(None)
        self.moves[state][byte] = to, added
        return to, added

    def _end(self, state: int) -> tuple[int, int, int]:
        before = self._before(state)
        for n in self._suffixes(self.states[state][0]):
            token = self.last_token[n]
            if token is not None and self._follows(before[self.depth[n]][0], token):
                self.ends[state] = token, self.depth[n], before[self.depth[n]][1] + 1
                return self.ends[state]
        raise ValueError("the vocabulary lacks a final byte")

    def count(self, word: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self._clear()
        state = total = 0
        moves = self.moves
        for byte in word:
            state, added = moves[state].get(byte) or self._move(state, byte)
            total += added
        return total + (self.ends[state] or self._end(state))[2]

    def encode(self, word: bytes) -> list[int]:
        if len(self.states) > MAX_STATES:
            self._clear()
        state, path, moves = 0, [0], self.moves
        for byte in word:
            state, _ = moves[state].get(byte) or self._move(state, byte)
            path.append(state)
        token, length, _ = self.ends[state] or self._end(state)
        tokens, at = [token], len(word) - length
        while at:
            token, length = self.newest[path[at]]
            tokens.append(token)
            at -= length
        return tokens[::-1]


class WordMerger:
    """Token ids of many short words at once: each step merges the best pair of every word."""

    LONGEST = 24    # bytes

    def __init__(self, model: dict):
        characters, vocab = _byte_characters(), model["vocab"]
        self.symbol = np.zeros((2, 256), np.int64)      # by whether the byte ends its word
        for char, byte in characters.items():
            self.symbol[:, byte] = vocab[char], vocab[char + END]
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]], np.int64)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        self.order = np.argsort(keys)
        self.keys, self.result = keys[self.order], pairs[:, 2]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NEVER)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, of 1 to LONGEST bytes, as little-endian unsigned 32-bit numbers."""
        n, width = np.fromiter(map(len, words), np.int64, len(words)), self.LONGEST
        text = np.frombuffer(b"".join(w.ljust(width + 2, b"\0") for w in words), np.uint8).reshape(-1, width + 2)
        columns = np.arange(width + 2)
        tokens = np.where(columns < n[:, None], self.symbol[(columns == n[:, None] - 1).astype(int), text], -1)
        ranks = np.where(columns[:-1] < n[:, None] - 1, NEVER - 1, NEVER)
        inside = ranks < NEVER
        pairs, back = np.unique(tokens[:, :-1][inside] << 32 | tokens[:, 1:][inside], return_inverse=True)
        ranks[inside] = self._ranks(pairs >> 32, pairs & 0xFFFFFFFF)[back]
        rows = np.arange(len(words))
        out, done = tokens.copy(), n.copy()
        while len(rows):
            at = ranks.argmin(1)
            each = np.arange(len(rows))
            best = ranks[each, at]
            going = best < NEVER
            out[rows[~going]] = tokens[~going]
            rows, tokens, ranks, at, best = rows[going], tokens[going], ranks[going], at[going], best[going]
            if not len(rows):
                break
            each = np.arange(len(rows))
            later = columns[:-1] > at[:, None]
            tokens[:, :-1] = np.where(later, tokens[:, 1:], tokens[:, :-1])
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            tokens[each, at] = self.result[best]
            done[rows] -= 1
            after = tokens[each, at + 1]
            ranks[each, at] = np.where(after >= 0, self._ranks(tokens[each, at], np.maximum(after, 0)), NEVER)
            has = at > 0
            ranks[each[has], at[has] - 1] = self._ranks(tokens[each[has], at[has] - 1], tokens[each[has], at[has]])
        ids = out[columns < done[:, None]].astype("<u4").tobytes()
        ends = 4 * np.cumsum(done)
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


class TextTokenizer:
    """Token counts and ids of texts, equal to those of the ``tokenizers`` library for the file.

    The file's rules (composed characters, lower case, its split pattern) turn a text into words;
    each word is encoded once and remembered. The library itself encodes texts that hold one of the
    file's special strings, or a character that Python's Unicode tables do not know yet, while the
    library's may.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec["added_tokens"]]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = regex.compile(pattern)
        self.latin = re.compile(pattern.replace(r"[^\s\p{L}\p{N}]", r"(?:[^\s\w]|_)").replace(r"[\p{L}]", r"[^\W\d_]")
                                .replace(r"[\p{N}]", r"\d"))
        self.transducer = WordTransducer(spec["model"])
        self.merger = WordMerger(spec["model"])
        self.assigned: set[str] = set()
        self.counts: dict[str, int] = {}
        self.ids: dict[str, bytes] = {}

    def _words(self, text: str) -> list[str]:
        if not text.isascii():      # letters are lowered one by one, so a final sigma has no form of its own
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        # For plain Latin text the standard library's classes mean the same, at half the time.
        return (self.split if UNLIKE_LATIN.search(text) else self.latin).findall(text.lower())

    def _needs_library(self, text: str) -> bool:
        if any(s in text for s in self.special):
            return True
        if text.isascii():
            return False
        new = set(text) - self.assigned
        self.assigned.update(c for c in new if unicodedata.category(c) != "Cn")
        return not new <= self.assigned

    def count(self, text: str) -> int:
        """Number of tokens of ``text``."""
        if self._needs_library(text):
            return len(self.library.encode(text, add_special_tokens=False).ids)
        known = self.counts
        if len(known) > MAX_KNOWN:
            known.clear()
        words = self._words(text)
        for word in set(words).difference(known):
            known[word] = self.transducer.count(word.encode())
        return sum(map(known.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as little-endian unsigned 32-bit numbers."""
        known: dict[str, bytes] = self.ids
        split: list[list[str] | None] = []
        if len(known) > MAX_KNOWN:
            known.clear()
        new: set[str] = set()
        for text in texts:
            split.append(None if self._needs_library(text) else self._words(text))
            new.update(set(split[-1] or ()).difference(known))
        words = [(w, w.encode()) for w in new]
        short = [(w, b) for w, b in words if len(b) <= WordMerger.LONGEST]
        if short:
            known.update(zip((w for w, _ in short), self.merger.encode([b for _, b in short])))
        known.update((w, array("I", self.transducer.encode(b)).tobytes()) for w, b in words if len(b) > WordMerger.LONGEST)
        return [b"".join(map(known.__getitem__, words)) if words is not None
                else array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
                for text, words in zip(texts, split)]


@lru_cache(maxsize=2)
def load(path: str) -> TextTokenizer:
    """The tokenizer of ``path``, compiled once per process."""
    return TextTokenizer(path)
