"""Count tokens using vectorized BPE merges.

The distinct pre-tokens in a batch form the rows of a ragged array of symbols. In each iteration, all rows
simultaneously merge every occurrence of their own lowest-ranked pair. A row is finished when it has no mergeable
pairs, and its remaining symbols are its tokens. The job is a single scan with no shuffle.
"""

from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from holdfast.llm.batches import map_texts
from holdfast.llm.ragged import bounded_ranges, lengths_to_offsets, ranges
from holdfast.llm.segments import PreTokenizer, flatten_bytes
from holdfast.llm.vocabularies import MergeRules, read_merge_rules

TOKEN_LIMIT = 1024

_NO_RANK = np.iinfo(np.uint32).max

# Symbols per merge batch. Larger batches use more memory; smaller ones need more iterations overall.
_SYMBOL_BATCH_SIZE = 2**19


class BatchBpeTokenizer:
    """A batched byte-level BPE tokenizer that produces the same token IDs as the ``tokenizers`` library."""

    def __init__(self, rules: MergeRules) -> None:
        left, right, self._results = np.array(rules.merges, np.int32).reshape(-1, 3).T
        self._byte_ids = np.array(rules.byte_ids, np.int32)
        self._special = pa.array(list(rules.special_ids), pa.large_binary())
        self._special_ids = np.array(list(rules.special_ids.values()), np.int32)
        # End each row with a sentinel that appears in no merge rule, so merges cannot cross row boundaries.
        self._row_end = 1 + int(
            np.concatenate(
                [self._byte_ids, self._results, self._special_ids, left, right]
            ).max()
        )
        self._pairs = pd.Index(self._pair_keys(left, right))
        self._splitter = PreTokenizer(tuple(rules.special_ids))

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a tokenizer from a ``tokenizers`` JSON file."""
        return cls(read_merge_rules(path))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        pretokens = self._splitter.split(texts)
        _, counts = self._merge(pretokens.distinct)
        return np.diff(lengths_to_offsets(counts[pretokens.codes])[pretokens.offsets])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        pretokens = self._splitter.split(texts)
        token_ids, counts = self._merge(pretokens.distinct)
        ids_by_pretoken = pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), token_ids
        ).take(pretokens.codes)
        return (
            ids_by_pretoken.values.to_numpy(),
            ids_by_pretoken.offsets.to_numpy()[pretokens.offsets],
        )

    def _merge(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges and return the concatenated token IDs and the token count per pre-token."""
        spans = list(
            bounded_ranges(pc.binary_length(pretokens).to_numpy(), _SYMBOL_BATCH_SIZE)
        ) or [(0, 0)]
        token_ids, counts = zip(
            *(self._merge_together(pretokens[start:end]) for start, end in spans)
        )
        return np.concatenate(token_ids), np.concatenate(counts)

    def _merge_together(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        symbols, lengths = self._first_symbols(pretokens)
        output_offsets = lengths_to_offsets(lengths)
        active_rows = np.arange(len(lengths))
        token_ids = np.full(len(symbols), self._row_end, np.int32)
        counts = np.zeros(len(lengths), np.int64)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(active_rows):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            is_done = min_ranks == _NO_RANK
            keep_mask = target_ranks != _NO_RANK
            token_ids[
                ranges(output_offsets[active_rows[is_done]], lengths[is_done])
            ] = symbols[~keep_mask]
            counts[active_rows[is_done]] = lengths[is_done] - 1

            merge_indices = _select_non_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_indices] = self._results[ranks[merge_indices]]
            keep_mask[merge_indices + 1] = False
            is_new = np.zeros(len(symbols), bool)
            is_new[merge_indices] = True
            active_rows = active_rows[~is_done]
            lengths = np.add.reduceat(keep_mask, starts, dtype=np.int32)[~is_done]
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            new_indices = np.flatnonzero(is_new[keep_indices])
            for left in (new_indices - 1, new_indices):
                ranks[left] = self._ranks(symbols[left], symbols[left + 1])
        return token_ids[token_ids != self._row_end], counts

    def _first_symbols(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbols and row lengths: one row per pre-token, one symbol per byte or special token."""
        special_indices = pc.index_in(pretokens, self._special).fill_null(-1).to_numpy()
        is_special = special_indices >= 0
        data, offsets = flatten_bytes(
            pc.if_else(is_special, pa.scalar(b"?", pa.large_binary()), pretokens)
        )
        symbols = self._byte_ids[data]
        symbols[offsets[:-1][is_special]] = self._special_ids[
            special_indices[is_special]
        ]
        return np.insert(symbols, offsets[1:], self._row_end), np.diff(offsets) + 1

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) * (self._row_end + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Unknown pairs yield -1, which wraps to ``_NO_RANK`` as a uint32."""
        return self._pairs.get_indexer(self._pair_keys(left, right)).astype(np.uint32)


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in ``aaaa``), starting with the first."""
    is_run_start = np.diff(positions, prepend=-2) != 1
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) & 1 == 0]


def count_tokens(
    documents_df: DataFrame, tokenizer: BatchBpeTokenizer, limit: int = TOKEN_LIMIT
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for each document, without truncation.

    No BOS or EOS token is added, and a special token in the text counts as one token. Null or empty text has zero
    bytes and zero tokens. Each input row produces one output row, so duplicates and null IDs are preserved and empty
    input gives an empty result. Other columns are ignored.
    """

    def count_bytes_and_tokens(texts: pa.Array) -> tuple:
        return pc.binary_length(texts), tokenizer.count(texts)

    counts_df = map_texts(
        documents_df, count_bytes_and_tokens, "n_bytes long, n_tokens long"
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)
