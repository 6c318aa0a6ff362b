"""A BPE vocabulary with end-of-word suffixes, and trie-based batch encoding of words.

An encoding is valid if and only if every pair of adjacent tokens stays unmerged when encoded in isolation (Berglund and
van der Merwe 2023). The encoding of a prefix is therefore that of a shorter prefix plus one final token, so words with
a common prefix can share the computation.
"""

import json
import math
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import groupby
from pathlib import Path

import regex
import tokenizers

# Bytes that a byte-level vocabulary maps to themselves. The rest map to consecutive code points starting at 256.
_PRINTABLE = [
    *range(ord("!"), ord("~") + 1),
    *range(ord("¡"), ord("¬") + 1),
    *range(ord("®"), ord("ÿ") + 1),
]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHAR = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(n) for n, byte in enumerate(_UNPRINTABLE, 256)
}

# A word is a string of symbols: its bytes, with 256 added to the last one. Tokens are indexed in creation order:
# first the 512 base symbols, then the merges by priority.
_WORD_END = 256
_NUM_SYMBOLS = 512
_NO_TOKEN = -1
_NORMALIZERS = ["NFC", "Replace", "Lowercase"]
_LINE = regex.compile(r"[^\n]*\n?")


class Vocabulary:
    """A vocabulary loaded from a `tokenizers` JSON file that lowercases, drops whitespace and marks word ends."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        normalizers = (spec["normalizer"] or {}).get("normalizers", [])
        if (
            not model.get("end_of_word_suffix")
            or spec["decoder"]
            or [n["type"] for n in normalizers] != _NORMALIZERS
        ):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer with word ends."
            )
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        token_to_id = model["vocab"] | self.special_ids
        self.spellings = [None] * (max(token_to_id.values()) + 1)
        for token_string, token_id in token_to_id.items():
            self.spellings[token_id] = token_string
        word_pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word_or_line_end = regex.compile(
            word_pattern.replace(r"\s", r"\p{White_Space}") + r"|\n"
        )
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(word_pattern + r"|\n"), "removed", True
        )
        special_patterns = sorted(
            map(regex.escape, self.special_ids), key=len, reverse=True
        )
        self._special = regex.compile(f"({'|'.join(special_patterns) or '(?!)'})")

        tokens = [
            _BYTE_TO_CHAR[byte] + suffix
            for suffix in ("", model["end_of_word_suffix"])
            for byte in range(256)
        ]
        token_to_index = {token: index for index, token in enumerate(tokens)}
        token_symbols = [chr(symbol) for symbol in range(_NUM_SYMBOLS)]
        self._halves: list[tuple[int, int] | None] = [None] * _NUM_SYMBOLS
        for merge in model["merges"]:
            left, right = (
                token_to_index[part]
                for part in (merge.split(" ") if isinstance(merge, str) else merge)
            )
            token_to_index[tokens[left] + tokens[right]] = len(tokens)
            tokens.append(tokens[left] + tokens[right])
            token_symbols.append(token_symbols[left] + token_symbols[right])
            self._halves.append((left, right))
        self._merges = {pair: index for index, pair in enumerate(self._halves) if pair}
        self._packed_ids = [
            token_to_id[token].to_bytes(4, "little") for token in tokens
        ]
        # Index every token suffix so that a backward search knows when to stop.
        self._endings = {
            symbols[start:]: _NO_TOKEN
            for symbols in token_symbols
            for start in range(1, len(symbols))
        }
        self._endings |= {symbols: index for index, symbols in enumerate(token_symbols)}

    def pieces(self, text: str) -> list[str]:
        """Pre-tokenize `text` into special tokens, normalized words and newlines, in order."""
        pieces = []
        for index, part in enumerate(self._special.split(text)):
            pieces += [part] if index % 2 else self._words(part)
        return pieces

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Yield each word with its token ids, packed as four little-endian bytes each. The words must be distinct.

        The trie is traversed depth-first. `last_tokens[i]` and `starts[i]` hold the final token and its start position
        in the encoding of the path up to symbol `i`. They are computed once per node and reused for all words below it.
        """
        path: list[str] = []
        last_tokens: list[int] = []
        starts: list[int] = []
        pair_cache: dict[tuple[int, int], bool] = {}
        stack = [(0, *edge) for edge in _build_trie(words).items()]
        while stack:
            depth, first_symbol, node = stack.pop()
            del path[depth:], last_tokens[depth:], starts[depth:]
            is_leaf = isinstance(node, tuple)
            for symbol in node[0][depth:] if is_leaf else first_symbol:
                start, suffix = len(path), symbol
                path.append(symbol)
                while True:
                    token = self._endings[suffix]
                    if token != _NO_TOKEN:
                        if not start:
                            break
                        pair = last_tokens[start - 1], token
                        if (is_valid_pair := pair_cache.get(pair)) is None:
                            is_valid_pair = pair_cache[pair] = self._stay_apart(*pair)
                        if is_valid_pair:
                            break
                    start -= 1
                    suffix = path[start] + suffix
                last_tokens.append(token)
                starts.append(start)
            if is_leaf:
                ids, end = [], len(path)
                while end:
                    ids.append(self._packed_ids[last_tokens[end - 1]])
                    end = starts[end - 1]
                yield node[1], b"".join(reversed(ids))
            else:
                stack += [(depth + 1, *edge) for edge in node.items()]

    def _words(self, text: str) -> list[str]:
        """Normalize and split `text`. Libraries agree on Unicode 3.2 characters but vary in support for newer ones."""
        if not (
            newer_chars := {
                char
                for char in set(text)
                if unicodedata.ucd_3_2_0.category(char) == "Cn"
            }
        ):
            return self._settled_words(text)
        words = []
        for use_fast_path, lines in groupby(
            _LINE.findall(text), newer_chars.isdisjoint
        ):
            words += (self._settled_words if use_fast_path else self._recent_words)(
                "".join(lines)
            )
        return words

    def _settled_words(self, text: str) -> list[str]:
        # The tokenizer lowercases each character independently, so a capital sigma never becomes a final sigma.
        return self._word_or_line_end.findall(
            unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        )

    def _recent_words(self, text: str) -> list[str]:
        """Slow path: normalize and split using the Unicode tables of `tokenizers`, whose ids must be matched."""
        composed = tokenizers.normalizers.NFC().normalize_str(text)
        lowercased = tokenizers.normalizers.Lowercase().normalize_str(composed)
        return [word for word, _ in self._splitter.pre_tokenize_str(lowercased)]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo the merges of two tokens in reverse order and check that no cross-boundary merge takes priority."""
        rank_limit = math.inf
        while self._merges.get((left, right), math.inf) >= rank_limit:
            if max(left, right) < _NUM_SYMBOLS:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                # Merges of equal rank apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = right + 1
                right = self._halves[right][0]
        return False


def _build_trie(words: Iterable[str]) -> dict:
    """Build a trie of nested dicts keyed by symbol. A single-word branch collapses to a `(symbols, word)` leaf."""
    root: dict = {}
    # Inserting in sorted order allocates neighbouring nodes consecutively, which improves memory locality.
    for word in sorted(words):
        data = word.encode()
        leaf = (data[:-1].decode("latin-1") + chr(data[-1] + _WORD_END), word)
        node = root
        for depth, symbol in enumerate(leaf[0], 1):
            child = node.setdefault(symbol, leaf)
            if child is leaf:
                break
            if isinstance(child, tuple):
                child = node[symbol] = {child[0][depth]: child}
            node = child
    return root
