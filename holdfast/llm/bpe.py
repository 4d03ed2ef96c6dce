"""Byte-level BPE encoding, using longest-match search with backtracking, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is *compatible*: merging the
pair's bytes in isolation yields those two tokens. The encoder therefore never merges the text. An Aho-Corasick
automaton, over bytes decoded as Latin-1, finds the tokens starting at each position. The encoder takes the longest one
compatible with the previous token, and backtracks if there is none. A prefix has only one encoding, so a failed
position is never retried, and the running time is linear in the text length (van Antwerpen and Neubeck, 2024).

Encoding and decoding are each a single scan with no shuffle.
"""

import math
import struct
from collections.abc import Callable, Hashable, Mapping
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from holdfast.llm.batches import slice_batches, map_texts
from holdfast.llm.segments import PreTokenizer, to_binary_array, flatten_bytes

# Size limit for each of a task's caches, such as those for pre-tokens and token pairs.
_MAX_CACHE_ENTRIES = 300_000
_ID_BYTES = 4


class _BoundedCache(dict):
    """A memoization cache that is cleared entirely when it reaches its size limit."""

    def __init__(self, function: Callable) -> None:
        self.function = function

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self[key] = self.function(key)
        return result


class _MergeStep(NamedTuple):
    """One step in a token's merge history: its first and last symbols, and the rank of the next merge."""

    first: str
    last: str
    next_rank: float


class BacktrackingEncoder:
    """A BPE encoder that produces the same ids as ``tiktoken`` for the same ranks and the standard split pattern."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._splitter = PreTokenizer()
        self._automaton = None

    def _start(self) -> None:
        """Initialize the automaton and caches, which are faster to build in a task than to serialize and ship."""
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, token)
        self._automaton.make_automaton()
        self._histories = _BoundedCache(self._history)
        self._compatible = _BoundedCache(self._are_compatible)
        self._encoded = _BoundedCache(self._encode_pretoken)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, packed as little-endian unsigned 32-bit integers."""
        if self._automaton is None:
            self._start()
        pretokens = self._splitter.split(texts)
        packed = [
            self._encoded[pretoken]
            for pretoken in pretokens.distinct.to_numpy(zero_copy_only=False)
        ]
        data, offsets = flatten_bytes(
            pa.array(packed, pa.large_binary()).take(pretokens.codes)
        )
        return to_binary_array(data, offsets[pretokens.offsets])

    def _encode_pretoken(self, pretoken: bytes) -> bytes:
        text = pretoken.decode("latin-1")
        tokens = [text] if text in self._ranks else self._backtrack(text)
        return struct.pack(f"<{len(tokens)}I", *map(self._ranks.get, tokens))

    def _backtrack(self, text: str) -> list[str]:
        candidates = [[] for _ in text]
        for last_index, token in self._automaton.iter(text):
            candidates[last_index + 1 - len(token)].append(token)
        tokens = [""]
        position = 0
        end = len(text)
        compatible = self._compatible
        while position < end:
            if not candidates[position]:
                position -= len(tokens.pop())
            elif compatible[tokens[-1], token := candidates[position].pop()]:
                tokens.append(token)
                position += len(token)
        return tokens[1:]

    def _are_compatible(self, pair: tuple[str, str]) -> bool:
        """Replay both tokens' merges in rank order, checking that no merge across their boundary takes priority.

        The empty token marks the start of the text. A token that is unreachable by merging cannot follow any token.
        """
        left_steps = self._histories[pair[0]]
        right_steps = self._histories[pair[1]]
        if right_steps[-1].first != pair[1]:
            return False
        if not pair[0]:
            return True
        left = right = 0
        while True:
            (_, left_symbol, left_rank), (right_symbol, _, right_rank) = (
                left_steps[left],
                right_steps[right],
            )
            boundary_rank = self._ranks.get(left_symbol + right_symbol, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if right_rank < left_rank:
                right += 1
            elif left_rank < math.inf:
                left += 1
            else:
                return True

    def _history(self, token: str) -> list[_MergeStep]:
        """Return the merge steps for a token's bytes in isolation: lowest rank first, leftmost on ties."""
        symbols, steps = list(token) or [""], []
        while True:
            ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(symbols)
            ]
            steps.append(
                _MergeStep(symbols[0], symbols[-1], min(ranks, default=math.inf))
            )
            if steps[-1].next_rank == math.inf:
                return steps
            merge_index = ranks.index(steps[-1].next_rank)
            symbols[merge_index : merge_index + 2] = [
                symbols[merge_index] + symbols[merge_index + 1]
            ]


class Decoder:
    """Decodes token ids back into bytes."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ids = pa.array(ranks.values(), pa.uint32())
        self._tokens = pa.array(list(ranks), pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each row of ids to bytes, or to null if the row is null, truncated or contains an unknown id."""
        is_aligned = pc.equal(
            pc.bit_wise_and(pc.binary_length(ids), _ID_BYTES - 1), 0
        ).fill_null(False)
        data, offsets = flatten_bytes(pc.if_else(is_aligned, ids, b""))
        tokens = self._tokens.take(pc.index_in(data.view("<u4"), self._ids))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets // _ID_BYTES, tokens, mask=pc.invert(is_aligned)
            ),
            b"",
        )


def encode_documents(
    documents: DataFrame, ranks: Mapping[bytes, int], decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and each text's token ``ids`` as little-endian uint32 values. There are no special tokens.

    ``decode_again`` adds the ``decoded`` bytes of those ids in the same pass, for round-trip validation.

    A null or empty text has no ids. Each input row produces one output row, so duplicate rows and a null ``doc_id``
    are preserved, and an empty input produces an empty result. Other columns are ignored.
    """
    encoder = BacktrackingEncoder(ranks)
    decoder = Decoder(ranks)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = encoder.encode(texts)
        return [ids, decoder.decode(ids)] if decode_again else [ids]

    return map_texts(
        documents,
        encode,
        "ids binary, decoded binary" if decode_again else "ids binary",
    )


def decoded(ids: Column | str, ranks: Mapping[bytes, int]) -> Column:
    """Apply :meth:`Decoder.decode` to a column of stored token ids."""
    decoder = Decoder(ranks)

    def decode(packed_ids: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"ids": packed_ids})], "ids")
        return pa.chunked_array(
            [decoder.decode(batch["ids"]) for batch in slices], pa.binary()
        ).combine_chunks()

    return arrow_udf(decode, "binary")(ids)
