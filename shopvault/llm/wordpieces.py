"""Encoding text word by word with a public tokenizer file.

A byte-pair tokenizer splits a text into words before it merges anything, and never joins
what a space separates. So a text can be cut at its spaces, every distinct word cut into its
letter runs, numbers and signs, each of these merged once by the tokenizers library, and the
ids put one after another.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import cache
from operator import attrgetter
from string import punctuation

import numpy as np
import regex

#: Words that a task remembers; when they double, those not seen lately go.
MEMORY_WORDS = 200_000
#: The same if a table holds the frequent words: few of the others come again soon.
RARE_WORDS = 50_000
#: How the byte-level tokenizer splits a text.
BYTE_LEVEL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_ID = attrgetter("id")
_WIDE_GAP = re.compile(r" [\s\x1c-\x1f\x85]")
_WORD_START = re.compile(r"(?= [^\s\x1c-\x1f\x85])")


class WordEncoder:
    """Splits texts into words and encodes words, exactly as the tokenizer file would encode the texts."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        told = json.loads(definition)
        split = told["pre_tokenizer"]
        if split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not told["normalizer"]:
            self.words, self._prepare, parts, self._gap = _spaced_words, str, BYTE_LEVEL_PARTS, " "
        elif split["type"] == "Sequence" and [n["type"] for n in told["normalizer"]["normalizers"]] == ["NFC", "Replace", "Lowercase"] and split["pretokenizers"][0]["behavior"] == "Removed":
            self.words, self._prepare, parts, self._gap = _bare_words, _lowered, split["pretokenizers"][0]["pattern"]["Regex"], ""
        else:
            raise ValueError("this kind of tokenizer can't be applied word by word")
        self._special = {t["content"]: np.array([t["id"]], np.uint32).tobytes() for t in told["added_tokens"]}
        self._opening = os.path.commonprefix(list(self._special))
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self.size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        self._parts = regex.compile(parts)
        self._letters = {b: letter for letter, b in _byte_letters().items()}
        self._new: dict[str | bytes, bytes] = {}
        self._old: dict[str | bytes, bytes] = {}
        self._merged: dict[str, bytes] = {}
        self._most = MEMORY_WORDS

    def encode_word(self, word: str | bytes) -> bytes:
        """The ids of a word, as little-endian unsigned 32-bit integers."""
        text, merged, found = word if isinstance(word, str) else word.decode(), self._merged, []
        for run in self._cut.split(text) if self._opening in text else (text,):
            if run in self._special:
                found.append(self._special[run])
                continue
            run = self._prepare(run)
            stem = run.rstrip(punctuation)
            if stem.removeprefix(self._gap).isalpha():
                # Most words are just letters, with or without signs after them.
                parts = (stem, run[len(stem) :]) if len(stem) < len(run) else (stem,)
            else:
                parts = self._parts.findall(run)
            for part in parts:
                ids = merged.get(part)
                if ids is None:
                    # ASCII letters stand for themselves in the vocabulary.
                    letters = part if part.isascii() and part.isalpha() else part.encode().decode("latin-1").translate(self._letters)
                    ids = merged[part] = array("I", map(_ID, self._tokenizer.model.tokenize(letters))).tobytes()
                found.append(ids)
        if len(merged) > 2 * self._most:
            merged.clear()
        return b"".join(found)

    def encode(self, text: str, table: dict[str | bytes, bytes] | None = None) -> np.ndarray:
        """The ids of a text. Words come from ``table`` if it has them; others are encoded once and remembered."""
        words, new, old = self.words(text), self._new, self._old
        self._most = RARE_WORDS if table else MEMORY_WORDS
        found = list(map((table or new).get, words))
        for at in [i for i, ids in enumerate(found) if ids is None]:
            word = words[at]
            ids = new.get(word)
            if ids is None:
                ids = old.get(word)
                new[word] = ids = self.encode_word(word) if ids is None else ids
            found[at] = ids
        if len(new) > self._most:
            self._new, self._old = {}, new
        return np.frombuffer(b"".join(found), np.uint32)

    def forget(self) -> None:
        """Free all remembered words. A Python process outlives its task, and the next one may need the memory for something else."""
        self._new, self._old, self._merged = {}, {}, {}

    def pieces(self) -> list[str]:
        """The piece of every id in the vocabulary, special tokens included."""
        return [self._tokenizer.id_to_token(i) or "" for i in range(self.size)]


def _lowered(text: str) -> str:
    """Composed and in lower case, letter by letter: a capital sigma doesn't depend on its place."""
    return text.lower() if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _spaced_words(text: str) -> list[str]:
    """The text, cut before every space that a word follows. For tokenizers that keep white space."""
    if "\0" in text or _WIDE_GAP.search(text):
        return _WORD_START.split(text)
    return text.replace(" ", "\0 ").split("\0")


def _bare_words(text: str) -> list[bytes]:
    """What lies between ASCII white space, in UTF-8. For tokenizers that drop white space and case.

    A-Z are put in lower case here, unless that could turn something into a special token.
    """
    data = text.encode()
    return (data if b"<|" in data else data.lower()).split()


@cache
def encoder_for(definition: str) -> WordEncoder:
    """One encoder for each tokenizer in a process."""
    return WordEncoder(definition)


def tokenizer_definition(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


@cache
def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the other bytes for the code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def piece_bytes(piece: str) -> bytes:
    """The bytes that a piece of a byte-level vocabulary stands for."""
    letters = _byte_letters()
    return bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
