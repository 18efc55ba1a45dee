"""Load a tokenizer file into a serialisable form shipped with the job, so executors do not need the file."""

from __future__ import annotations

import base64
import codecs
import json
import os
import string
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest, in order, to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_BYTE_TABLE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
_CHARACTER_TO_BYTE = {character: byte for byte, character in enumerate(_BYTE_TABLE)}

_MAX_WHITESPACE_CODE_POINT = 0x3000


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary(NamedTuple):
    """A serialised tokenizer: JSON text for the tokenizers library, or the bytes of a SentencePiece model.

    ``safe_cuts[a, b]`` is true if splitting a text between bytes ``a`` and ``b`` never changes its token ids.
    """

    serialised: str | bytes
    n_ids: int
    safe_cuts: np.ndarray

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``.json`` tokenizer, ``.tiktoken`` rank file or ``.model``, with truncation and padding disabled."""
        file = Path(path)
        no_splits = np.zeros((256, 256), bool)
        if file.suffix == ".model":
            return cls(
                file.read_bytes(),
                SentencePieceProcessor(model_file=str(file)).vocab_size(),
                no_splits,
            )
        tokenizer = (
            _load_rank_file(file)
            if file.suffix == ".tiktoken"
            else Tokenizer.from_file(str(file))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        serialised = tokenizer.to_str()
        config = json.loads(serialised)
        safe_splits = (
            _build_safe_split_table(config["added_tokens"])
            if _is_plain_byte_level(config)
            else no_splits
        )
        return cls(serialised, max(tokenizer.get_vocab().values()) + 1, safe_splits)

    def may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of whether the text can safely be split after each byte, excluding the last."""
        return self.safe_cuts.ravel().take(
            _substitute_lead_bytes(data)[:-1].astype(np.uint16) << 8 | data[1:]
        )

    def open(self) -> Callable[[list[str]], list[bytes]]:
        """Return a batch encoder that emits packed ids without BOS/EOS tokens, using only the task's single core."""
        if isinstance(self.serialised, bytes):
            processor = SentencePieceProcessor(model_proto=self.serialised)
            return lambda texts: [
                array("I", ids).tobytes()
                for ids in processor.encode(texts, num_threads=1)
            ]
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.serialised)
        tokenize = tokenizer.model.tokenize

        def encode(texts: list[str]) -> list[bytes]:
            encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [array("I", encoding.ids).tobytes() for encoding in encodings]

        def encode_word(word: str) -> bytes:
            byte_level_word, _ = codecs.charmap_decode(
                word.encode(), "strict", _BYTE_TABLE
            )
            return array(
                "I", [token.id for token in tokenize(byte_level_word)]
            ).tobytes()

        def encode_byte_level(texts: list[str]) -> list[bytes]:
            """Encode texts, skipping costly pre-tokenization for alphabetic words, which are a single regex match."""
            word_mask = [text.removeprefix(" ").isalpha() for text in texts]
            non_word_ids = iter(
                encode(
                    [
                        text
                        for text, is_word in zip(texts, word_mask, strict=True)
                        if not is_word
                    ]
                )
            )
            return [
                encode_word(text) if is_word else next(non_word_ids)
                for text, is_word in zip(texts, word_mask, strict=True)
            ]

        return encode_byte_level if self.safe_cuts.any() else encode

    def token_bytes(self) -> dict[int, bytes]:
        """Map each token id of a byte-level vocabulary to its raw bytes."""
        if not self.safe_cuts.any():
            raise ValueError(
                "Only the ids of a byte-level BPE vocabulary stand for exact bytes."
            )
        config = json.loads(self.serialised)
        vocab_items = config["model"]["vocab"].items()
        base_tokens = {
            token_id: bytes(map(_CHARACTER_TO_BYTE.get, token))
            for token, token_id in vocab_items
        }
        return base_tokens | {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }


def _load_rank_file(file: Path) -> Tokenizer:
    """Build a BPE tokenizer from a rank file. Two tokens merge if their concatenation is a token, lowest rank first."""
    ranks = {
        base64.b64decode(token).decode("latin-1").translate(_BYTE_TABLE): int(rank)
        for token, rank in (
            line.split() for line in file.read_bytes().splitlines() if line
        )
    }
    merges = [
        (token[:split], token[split:])
        for token in sorted(ranks, key=ranks.get)
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer applies the standard byte-level split pattern to unmodified text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        == ("ByteLevel", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        and all(
            set(token["content"]) & set(string.punctuation)
            for token in config["added_tokens"]
        )
    )


def _substitute_lead_bytes(data: np.ndarray) -> np.ndarray:
    """Replace the UTF-8 continuation byte with the lead byte for U+00C0 to U+07FF, a range with no whitespace."""
    substituted = data.copy()
    np.copyto(
        substituted[1:], data[:-1], where=(data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    )
    return substituted


def _build_safe_split_table(added_tokens: list[dict]) -> np.ndarray:
    """Build the lookup table of byte pairs that are safe to split, excluding pairs inside added tokens.

    No match of the split pattern crosses from non-whitespace to whitespace, or from alphanumerics to punctuation.
    """
    is_safe = np.zeros((256, 256), bool)
    is_safe[:, list(string.whitespace.encode())] = True
    is_safe[
        [
            chr(code).encode()[-1]
            for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
            if chr(code).isspace()
        ]
    ] = False
    is_safe[
        np.ix_(
            list((string.ascii_letters + string.digits).encode()),
            list(string.punctuation.encode()),
        )
    ] = True
    for token in added_tokens:
        token_bytes = np.frombuffer(token["content"].encode(), np.uint8)
        is_safe[token_bytes[:-1], token_bytes[1:]] = is_safe[
            _substitute_lead_bytes(token_bytes)[:-1], token_bytes[1:]
        ] = False
    return is_safe
