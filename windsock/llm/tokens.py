"""Count tokens with a tokenizer that is compiled to a finite-state transducer.

Token lists are never materialised. Texts are encoded as symbols and split into fixed-length chunks
regardless of word boundaries, and `transducer` processes all chunks of a batch in lockstep.
"""

from __future__ import annotations

import json
import re
import unicodedata
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from windsock.llm.batches import with_text_columns
from windsock.llm.transducer import (
    SPACE,
    NUM_SYMBOLS,
    WORD_END,
    Transducer,
    compute_cumulative_counts,
)
from windsock.llm.words import CharTable, to_code_points

_CHUNK_SIZE = 128
# The pipeline settings a tokenizer file must declare, in the file's own format.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SUPPORTED_CONFIG = {
    "normalizer": {
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    "pre_tokenizer": {
        "pretokenizers": [
            {
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
    "model": {
        "type": "BPE",
        "dropout": None,
        "end_of_word_suffix": "</w>",
        "ignore_merges": False,
    },
}
_SPECIAL_TOKEN_FLAGS = {"single_word": False, "normalized": False}
_BLANK, _LETTER, _DIGIT, _OTHER = range(4)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, max_states: int = 400_000
) -> DataFrame:
    """Add `n_tokens`, matching `tokenizers` on the full text with no special tokens added.

    The file is only needed on the driver. It must define a byte-level BPE over lowercased words
    with an end-of-word suffix. Special tokens within a text count as one each, and null or blank
    texts have zero tokens. Runs as a single scan with no shuffle. Worker memory depends on the
    longest text and on `max_states`, above which compiled states are evicted and rebuilt.
    """
    config_json = Path(tokenizer_file).read_text(encoding="utf-8")
    _validate_tokenizer_config(json.loads(config_json))
    # Each worker deserialises a broadcast once, so later tasks reuse the counter cached in it.
    config_broadcast = docs.sparkSession.sparkContext.broadcast(
        {"description": config_json}
    )

    def count_batch(texts: list[str]) -> list[np.ndarray]:
        cache = config_broadcast.value
        if "counter" not in cache:
            cache["counter"] = TokenCounter(
                json.loads(cache["description"]), max_states
            )
        return [cache["counter"].count(texts)]

    return with_text_columns(docs, "n_tokens long", count_batch, piece_chars=2**20)


class TokenCounter:
    """Counts tokens in batches of texts using a parsed tokenizer config."""

    def __init__(self, description: dict, max_states: int):
        self._transducer = Transducer(_encode_merges(description["model"]))
        self._max_states = max_states
        special_tokens = sorted(
            (token["content"] for token in description["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        # Delegate character handling to `tokenizers` to match its Unicode version.
        self._compose = normalizers.NFC().normalize_str
        lower = normalizers.Lowercase().normalize_str
        self._lowered = CharTable(
            lambda char: SPACE if _classify_char(char) == _BLANK else ord(lower(char))
        )
        self._kinds = CharTable(_classify_char)

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if len(self._transducer) > self._max_states:
            self._transducer.forget()
        plain_texts, special_counts = zip(
            *(self._special.subn(" ", text) for text in texts)
        )
        symbols, ends = self._symbols(
            [self._composed(text) + " " for text in plain_texts]
        )
        padding = -np.diff(ends, prepend=0) % _CHUNK_SIZE
        chunks = np.insert(symbols, np.repeat(ends, padding), SPACE).reshape(
            -1, _CHUNK_SIZE
        )
        totals = compute_cumulative_counts(self._transducer, chunks)
        return (
            np.diff(totals[(ends + np.cumsum(padding)) // _CHUNK_SIZE - 1], prepend=0)
            + special_counts
        )

    def _composed(self, text: str) -> str:
        text = text if unicodedata.is_normalized("NFC", text) else self._compose(text)
        # The dotted capital I is the only character that lowercases to two code points.
        return text.replace("İ", "i̇")

    def _symbols(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return lowercased bytes with word ends marked, and each text's end offset.

        Every text must end in a space.
        """
        codes = self._lowered(to_code_points("".join(texts)))
        char_classes = self._kinds(codes)
        is_word_end = (char_classes != np.roll(char_classes, -1)) | (
            char_classes == _DIGIT
        )
        apostrophes = np.flatnonzero(codes == ord("'"))
        apostrophes = apostrophes[char_classes[apostrophes - 1] != _OTHER]
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(contraction, 1):
                matches = matches[codes[matches + offset] == ord(letter)]
            is_word_end[matches], is_word_end[matches + len(contraction)] = False, True

        utf8 = np.frombuffer(codes.tobytes().decode("utf-32-le").encode(), np.uint8)
        last_bytes = np.flatnonzero(np.roll(utf8, -1) & 0xC0 != 0x80)
        symbols = utf8.astype(np.int16)
        symbols[last_bytes[np.flatnonzero(is_word_end)]] += WORD_END
        return symbols, last_bytes[np.cumsum([len(text) for text in texts]) - 1] + 1


def _classify_char(char: str) -> int:
    for char_class, pattern in (
        (_BLANK, r"\s"),
        (_LETTER, r"\p{L}"),
        (_DIGIT, r"\p{N}"),
    ):
        if not pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(char):
            return char_class
    return _OTHER


def _encode_merges(model: dict) -> list[tuple[int, int]]:
    """Convert the BPE merges from token strings to transducer token ids, preserving order."""
    # Tokenizer files map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
    unprintable = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    token_ids = {chr(byte): byte for byte in range(256) if byte not in unprintable}
    token_ids |= {chr(256 + index): byte for index, byte in enumerate(unprintable)}
    suffix = model["end_of_word_suffix"]
    token_ids |= {char + suffix: byte + WORD_END for char, byte in token_ids.items()}
    if not token_ids.keys() <= model["vocab"].keys():
        raise ValueError(
            "The vocabulary must hold every byte, with and without a word end."
        )
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left + right in token_ids or left not in token_ids or right not in token_ids:
            raise ValueError("Each merge must make a new token out of earlier ones.")
        token_ids[left + right] = NUM_SYMBOLS + len(merges)
        merges.append((token_ids[left], token_ids[right]))
    return merges


def _validate_tokenizer_config(description: dict) -> None:
    expected_flags = [_SPECIAL_TOKEN_FLAGS] * len(description.get("added_tokens", ()))
    for section, expected in (
        _SUPPORTED_CONFIG | {"added_tokens": expected_flags}
    ).items():
        if not _matches_expected(description.get(section), expected):
            raise ValueError(
                f"The tokenizer's {section} cannot be compiled; it must match {expected}."
            )
    _encode_merges(description["model"])


def _matches_expected(found, wanted) -> bool:
    """Return whether the parsed JSON `found` recursively matches `wanted`, ignoring extra keys."""
    if isinstance(wanted, dict):
        return isinstance(found, dict) and all(
            _matches_expected(found.get(k), v) for k, v in wanted.items()
        )
    if isinstance(wanted, list) and isinstance(found, list):
        return len(found) == len(wanted) and all(map(_matches_expected, found, wanted))
    return found == wanted
