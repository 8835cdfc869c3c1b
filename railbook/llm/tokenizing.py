"""Fast exact encoding with a ``tokenizers`` file.

tiktoken merges whole texts several times faster than tokenizers and gives the same ids,
for the two kinds of BPE file that it can follow:

- byte-level BPE, which cuts a text by one pattern and changes nothing in it;
- word BPE, which normalises a text, drops its white space and marks the end of each word.
  Here the words are parted first, and a blank behind each one stands for that mark.

tokenizers encodes texts that hold an added token, and all texts for any other file.
"""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from string import punctuation

WORD_END = "</w>"  # end of the last token of a word, where a vocabulary marks it

# How byte-level BPE cuts a text before it merges.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# tiktoken gives up on runs of about a million blanks.
BLANKS = 100_000
LONG_BLANK = re.compile(rf"\s{{{BLANKS}}}")

# How word BPE normalises a text and cuts it into words.
NORMALIZERS = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# What this pattern takes apart from letters, for the characters that UNUSUAL leaves.
MARK = re.compile(r"'(?:[stmd]|re|ve|ll)|(?:[^\s\w]|_)+|[\d¹²³¼½¾]")
# All but Latin and Cyrillic letters, Han, kana and common marks. On these, Python and tokenizers agree
# about letters, digits and lower case, and none of them is composed with another.
UNUSUAL = re.compile("[^\0-\x1b\x20-ɏЀ-џ‐-‧、。ぁ-ゖァ-ヺ一-龥]")
# Python counts these control characters as white space, tokenizers do not.
CONTROL = re.compile("[\x1c-\x1f]")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _kind(file: dict) -> str | None:
    """``bytes`` or ``words`` for a file whose steps are those described above, otherwise None."""
    model, cut = file["model"], file.get("pre_tokenizer") or {}
    options = ("dropout", "continuing_subword_prefix", "byte_fallback", "ignore_merges")
    if model.get("type") != "BPE" or any(model.get(o) for o in options) or file.get("truncation") or file.get("padding"):
        return None
    if cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut["add_prefix_space"]:
        return None if file.get("normalizer") or model.get("end_of_word_suffix") else "bytes"
    split, *letters = cut.get("pretokenizers") or [{}]
    if (
        model.get("end_of_word_suffix") == WORD_END
        and (file.get("normalizer") or {}).get("normalizers") == NORMALIZERS
        and split == {"type": "Split", "pattern": {"Regex": WORD}, "behavior": "Removed", "invert": True}
        and [(x["type"], x.get("use_regex"), x.get("add_prefix_space")) for x in letters] == [("ByteLevel", False, False)]
    ):
        return "words"
    return None


def _merger(model: dict, words: bool):
    """A BPE model as a tiktoken encoding, or None if the order of its merges isn't that of its ids."""
    import tiktoken

    vocab, letters = model["vocab"], _byte_letters()
    alphabet = [c + end for c in letters for end in (("", WORD_END) if words else ("",))]
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    order = [max(vocab.get(t, -1) for t in alphabet), *(vocab.get(t, -1) for t in merged)]
    if any(t not in vocab for t in alphabet) or any(a >= b for a, b in zip(order, order[1:], strict=False)):
        return None
    ranks = {}
    for token in alphabet + merged:
        body = token.removesuffix(WORD_END) if words else token
        ranks[bytes(map(letters.__getitem__, body)) + b" " * (body != token)] = vocab[token]
    return tiktoken.Encoding("merges", pat_str="[^ ]+ " if words else BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})


def _parted(word: str) -> str:
    """A lower-case word without unusual characters, with blanks between its letters, digits and marks."""
    bare = word.rstrip(punctuation)
    if not bare or bare.isalpha():
        return f"{bare} {word[len(bare) :]}"
    return MARK.sub(r" \g<0> ", word)


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as opened:
            file = json.load(opened)
        kind = _kind(file)
        self.words = kind == "words"
        self.merger = _merger(file["model"], self.words) if kind else None
        self._unusual = functools.lru_cache(maxsize=100_000)(self._parted_by_tokenizer)

    def _parted_by_tokenizer(self, word: str) -> str:
        plain = self.tokenizer.normalizer.normalize_str(word)
        return " ".join(plain[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def _word_text(self, text: str) -> str | None:
        """The normalised words of a text, each with a blank behind it; None if Python would cut it elsewhere."""
        if not UNUSUAL.search(text):
            words = [w if w.isalpha() else _parted(w) for w in text.lower().split()]
        elif CONTROL.search(text):
            return None
        else:
            words = [self._unusual(w) if UNUSUAL.search(w) else _parted(w.lower()) for w in text.split()]
        return " ".join(words) + " "

    def _mergeable(self, text: str) -> str | None:
        """A text as tiktoken takes it, or None if tokenizers must encode it."""
        if self.merger is None or any(a in text for a in self.added):
            return None
        if self.words:
            return self._word_text(text)
        return None if len(text) >= BLANKS and LONG_BLANK.search(text) else text

    def encode(self, text: str) -> bytes:
        plain = self._mergeable(text)
        if plain is None:
            ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        else:
            ids = self.merger.encode_ordinary(plain)
        return array("I", ids).tobytes()


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a file, kept for the life of the Python worker."""
    return TextEncoder(path)
