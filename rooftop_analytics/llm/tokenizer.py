"""A tokenizer loaded from a ``tokenizers`` JSON file that can be serialised and sent to executors."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np

DEFAULT_FILE_NAME = "byte_bpe_50k.json"

# Split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_LONG_RUN = 4096


class TokenizerFile:
    """A tokenizer definition loaded from a file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""

    def __init__(self, path: str | None = None):
        if not (path or "TOKENIZER_DIR" in os.environ):
            raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
        self._json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE_NAME)
        ).read_text("utf-8")
        config = json.loads(self._json)
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._ranks = _build_merge_ranks(config) if _is_plain_byte_bpe(config) else None

    def encode(self, text: str) -> np.ndarray:
        """Encode the full text to the same token ids as ``tokenizers``, without adding special tokens.

        For plain byte-level BPE, ``tiktoken`` gives the same result four times as fast, so it is used
        unless the text contains an added token or a very long run (see ``_has_long_run``).
        """
        if (
            self._ranks
            and not _has_long_run(text)
            and not any(token in text for token in self._added_tokens)
        ):
            return self._fast.encode_to_numpy(text, disallowed_special=())
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _fast(self):
        import tiktoken

        return tiktoken.Encoding(
            "bytes",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self):
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_str(self._json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _has_long_run(text: str) -> bool:
    """Check whether any aligned block of ``_LONG_RUN`` characters is all whitespace or contains no spaces."""
    blocks = (
        text[end - _LONG_RUN : end] for end in range(_LONG_RUN, len(text), _LONG_RUN)
    )
    return any(" " not in block or block.isspace() for block in blocks)


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether the tokenizer uses only byte-level splitting and BPE merges, with ids assigned in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    extra_options = (
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if config["normalizer"] or pre_tokenizer["add_prefix_space"] or any(extra_options):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    n_byte_tokens = sum(len(token) == 1 for token in model["vocab"])
    return n_byte_tokens == 256 and merged_ids == sorted(set(merged_ids))


def _build_merge_ranks(config: dict) -> dict[bytes, int]:
    model = config["model"]
    unprintable_bytes = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    code_point_to_byte = dict(enumerate(unprintable_bytes, 0x100))
    merged_tokens = {"".join(merge).replace(" ", "") for merge in model["merges"]}
    return {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if len(token) == 1 or token in merged_tokens
    }
