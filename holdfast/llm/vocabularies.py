"""Readers for byte-level BPE vocabulary files. Files are read once and their tables are shipped in task closures."""

import base64
import json
import os
from pathlib import Path
from typing import NamedTuple

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes that map to their own code point in a vocabulary's JSON. The rest map, in order, to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class MergeRules(NamedTuple):
    """A BPE vocabulary defined by its merge rules.

    Attributes:
        byte_ids: Token id of each of the 256 bytes.
        merges: The ``(left, right, merged)`` token ids of each merge, in ascending rank order.
        special_ids: Mapping from special token to id. These strings always encode as a single token.
    """

    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    special_ids: dict[bytes, int]


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Give the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    return os.path.join(directory, filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks also serve as token ids."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some bytes have no token."
        )
    return ranks


def read_merge_rules(path: str) -> MergeRules:
    """Read merge rules from a ``tokenizers`` JSON file. Options that would change token ids raise ``ValueError``."""
    config = json.loads(Path(path).read_bytes())
    _require_plain_byte_level(config, path)
    token_ids = config["model"]["vocab"]
    unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_to_char = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
        byte: chr(n) for n, byte in enumerate(unprintable, 256)
    }
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in config["model"]["merges"]
    )
    return MergeRules(
        [token_ids[byte_to_char[byte]] for byte in range(256)],
        [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in pairs
        ],
        {token["content"].encode(): token["id"] for token in config["added_tokens"]},
    )


def _require_plain_byte_level(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = (model.get("type"), pre_tokenizer.get("type")) == (
        "BPE",
        "ByteLevel",
    )
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
