"""Byte-pair encoding split at forced boundaries.

A merge can only join bytes that stand side by side inside some token of the
vocabulary. Wherever a text holds a pair of bytes that no token holds, every
encoding has a cut, so the fragments between such cuts can be encoded on their
own and their ids concatenated. White space is the commonest such cut; inside
words, rarer pairs give more.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from .texts import map_texts

# Control characters that mark, inside the encoder only, the end of a word and a cut within one.
WORD_END, CUT = "\0", "\1"
#: Words whose ids an encoder remembers; it starts anew when it holds more.
REMEMBERED = 1 << 18


class FragmentEncoder:
    """Encodes with the vocabulary of a ``tokenizers`` JSON file of the kind whose words carry an end mark.

    The fragments go to a fast rank-based encoder, which merges any two
    neighbours that spell a token. That finds the same merges as the file's
    merge list wherever each token's own text encodes to that token.
    """

    def __init__(self, path: str):
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.names = np.array([t for t, _ in sorted(self.whole.get_vocab().items(), key=lambda x: x[1])], object)

        spelling = {ord(c): b for b, c in _byte_letters().items()}
        self.ids, ranks = np.zeros(len(vocab), "<u4"), {}
        self.inside = np.zeros((256, 256), bool)
        merges = [m if isinstance(m, str) else " ".join(m) for m in spec["model"]["merges"]]
        single = [t for t in vocab if len(t.removesuffix(suffix)) == 1]
        # Single bytes come first, then a word's last byte with its end mark, then the merges in order.
        order = sorted(single, key=len) + [m.replace(" ", "") for m in merges]
        for token in dict.fromkeys(order):
            body = bytes(spelling[ord(c)] for c in token.removesuffix(suffix))
            codes = list(body)
            self.inside[codes[:-1], codes[1:]] = True
            ended = token.endswith(suffix) and token != suffix
            if WORD_END.encode() in body or CUT.encode() in body:
                continue
            self.ids[len(ranks)] = vocab[token]
            ranks[body + WORD_END.encode() * ended] = len(ranks)
        # Every byte has a token with the end mark, so the last token of a word always carries it.
        self.ended = np.zeros(len(ranks) + 2, bool)
        self.ended[[rank for token, rank in ranks.items() if token.endswith(WORD_END.encode())]] = True
        self.known: dict[str, bytes] = {}
        self.inside[:, 0] = True
        self.marks = len(ranks)
        ranks |= {WORD_END.encode(): self.marks, CUT.encode(): self.marks + 1}
        self.ranked = tiktoken.Encoding("fragments", pat_str=f"[^{WORD_END}{CUT}]+{WORD_END}?|{CUT}", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text, as little-endian unsigned 32-bit integers."""
        if text.isascii() or _is_latin(text):
            plain = text.lower()
        elif any(unicodedata.category(c) == "Cn" for c in set(text)):
            plain = None  # Letters younger than this Python's tables: only the tokenizer knows them.
        else:
            plain = self.whole.normalizer.normalize_str(text)
        if plain is None or WORD_END in text or CUT in text or any(s in text for s in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4")
        words = self.words.findall(plain)
        if not words:
            return np.zeros(0, "<u4")
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) > REMEMBERED:
                self.known.clear()
                new = list(set(words))
            self.known.update(zip(new, self._encode_words(new)))
        return np.frombuffer(b"".join([self.known[word] for word in words]), "<u4")

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word, all encoded at once."""
        found = self.ranked.encode_to_numpy(self._cut(WORD_END.join(words) + WORD_END), disallowed_special=())
        found = found[found < self.marks]
        ids = self.ids[found].tobytes()
        ends = (4 * (np.flatnonzero(self.ended[found]) + 1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _cut(self, marked: str) -> str:
        """Mark the pairs of bytes that no token holds, except where a word ends anyway."""
        data = np.frombuffer(marked.encode(), np.uint8)
        cuts = ~self.inside[data[:-1], data[1:]] & (data[:-1] != 0) & (data[1:] & 0xC0 != 0x80)
        if not cuts.any():
            return marked
        return np.insert(data, np.flatnonzero(cuts) + 1, ord(CUT)).tobytes().decode()

    def decode(self, ids: np.ndarray) -> str:
        """The text that the tokenizer's own decode gives, special tokens included."""
        return " ".join(self.names[ids].tolist())


def _is_latin(text: str) -> bool:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte: itself, or the next free one from U+0100."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or b >= 0xAE]
    rest = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def encoder(path: str) -> FragmentEncoder:
    """One encoder per worker process and file, shared by its tasks."""
    return FragmentEncoder(path)


def encode_documents(docs: DataFrame, tokenizer: str, keep: list[str]) -> DataFrame:
    """``keep`` columns, ``ids`` (array of int) and ``decoded`` text for every row.

    A null text counts as empty: no ids and an empty decoded text.
    """

    def make():
        bpe = encoder(tokenizer)

        def run(texts):
            found = [bpe.encode(t or "") for t in texts]
            return {"ids": [ids.astype(np.int32) for ids in found], "decoded": [bpe.decode(ids) for ids in found]}

        return run

    return map_texts(docs, make, "ids array<int>, decoded string", keep)


def digest_documents(docs: DataFrame, tokenizer: str, keep: list[str]) -> DataFrame:
    """``keep`` columns with the token count and SHA-256 of the ids and of the decoded text.

    For comparing two runs or two encoders without storing every id: a null or
    empty text has 0 tokens and the digests of empty input.
    """

    def make():
        bpe = encoder(tokenizer)

        def run(texts):
            found = [bpe.encode(t or "") for t in texts]
            return {
                "n_tokens": [len(ids) for ids in found],
                "ids_sha256": [hashlib.sha256(ids.tobytes()).hexdigest() for ids in found],
                "decoded_sha256": [hashlib.sha256(bpe.decode(ids).encode()).hexdigest() for ids in found],
            }

        return run

    return map_texts(docs, make, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep)
