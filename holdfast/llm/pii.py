"""Pseudonymise PII with realistic surrogates derived from a secret key, so that the text still reads naturally.

Across the corpus, all mentions of an entity map to the same surrogate, distinct entities get distinct surrogates, and
no surrogate equals an entity in the corpus. Collisions are resolved by joins over the deduplicated entities, so
frequently mentioned entities do not skew them. Texts pass through Python once to detect mentions, and the
replacements are applied with built-in Spark functions.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    inline,
    isnull,
    length,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from holdfast.llm.batches import (
    Batches,
    parse_arrow_schema,
    slice_batches,
    configure_arrow_batch_size,
    sanitize_text,
)
from holdfast.llm.entities import EntityFinder, Mention
from holdfast.llm.expressions import slice_by_byte_offsets, let
from holdfast.llm.surrogates import surrogate, written_like
from holdfast.runtime import checkpointed
from holdfast.skew import join_salted

# Edits are broadcast up to this total size. Above it, they are joined to the documents with a shuffle.
MAX_BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_EDIT = 160
_MAX_ATTEMPTS = 64
_ENTITY_KEYS = ["kind", "identity"]
_ROW_KEYS = ["id_hash", "text_hash"]
_MENTION_SCHEMA = (
    "id_hash long, text_hash long, start long, end long, kind string, identity string, mention string, "
    "kept_from long, kept_to long, resumes_at long"
)


def replace_pii(documents: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates, and add or overwrite a ``replacements`` column.

    Each replacement has a ``kind``, ``start`` and ``end`` (code-point offsets in the original text) and ``surrogate``.
    Covers names; street, email and network addresses; phone, card, bank account and social security numbers; and
    secrets (:mod:`holdfast.llm.entities`). Barring collisions, a surrogate depends only on the key and the entity.

    Null texts and texts without mentions are unchanged. Each input row produces one output row, so duplicate rows and
    null ids are preserved and empty input returns an empty result. Other columns pass through unchanged.
    """
    if not key:
        raise ValueError("Surrogates need a secret key.")
    configure_arrow_batch_size(documents.sparkSession)
    documents = documents.drop("replacements")
    keyed = documents.select(xxhash64("doc_id"), xxhash64("text"), struct("*")).toDF(
        *_ROW_KEYS, "row"
    )
    mentions = checkpointed(
        _extract_mentions(
            keyed.select(*_ROW_KEYS, sanitize_text("row.text").alias("text"))
        )
    )
    surrogates = assign_surrogates(mentions, key)
    edits = checkpointed(
        _build_edits(join_salted(mentions, surrogates, _ENTITY_KEYS, "id_hash"))
    )

    n_bytes = (
        edits.select(inline("edits"))
        .agg(F.sum(octet_length("surrogate") + _BYTES_PER_EDIT))
        .first()[0]
        or 0
    )
    with_edits = keyed.join(
        broadcast(edits) if n_bytes <= MAX_BROADCAST_BYTES else edits, _ROW_KEYS, "left"
    )
    text = when(isnull("edits"), col("row.text")).otherwise(
        let(sanitize_text("row.text").cast("binary"), _apply_edits)
    )
    output_fields = "kind", "start", "end", "surrogate"
    replacements = transform(
        "edits",
        lambda edit: struct(*(edit[name].alias(name) for name in output_fields)),
    )
    columns = (
        (text if name.lower() == "text" else col("row")[name]).alias(name)
        for name in documents.columns
    )
    return with_edits.select(
        *columns, coalesce(replacements, array()).alias("replacements")
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``identity``) a unique ``surrogate`` that matches no existing identity.

    Each iteration generates a candidate for every pending entity. An unused candidate is assigned to the entity with
    the smallest (``kind``, ``identity``) among those that generated it, and the remaining entities are retried.
    """
    pending = checkpointed(entities.select(*_ENTITY_KEYS).distinct())
    identities = pending.select(col("identity").alias("surrogate"))
    assigned = pending.withColumn("surrogate", col("identity")).limit(0)
    for attempt in count():
        if pending.isEmpty():
            return assigned
        if attempt == _MAX_ATTEMPTS:
            raise RuntimeError(
                f"Entities of kind {pending.first().kind} fill nearly all the values of their format."
            )
        candidates = pending.withColumn("surrogate", _propose_surrogate(key, attempt))
        available = candidates.join(
            identities.union(assigned.select("surrogate")), "surrogate", "left_anti"
        )
        accepted = available.groupBy("surrogate").agg(
            F.min(struct(*_ENTITY_KEYS)).alias("entity")
        )
        accepted = checkpointed(accepted.select("entity.*", "surrogate"))
        assigned = assigned.union(accepted)
        pending = checkpointed(pending.join(accepted, _ENTITY_KEYS, "left_anti"))


def _propose_surrogate(key: str, attempt: int) -> Column:
    def generate_candidates(kinds: pa.Array, identities: pa.Array) -> pa.Array:
        entities = zip(kinds.to_pylist(), identities.to_pylist())
        return pa.array(
            [surrogate(key.encode(), *entity, attempt) for entity in entities],
            pa.string(),
        )

    return arrow_udf(generate_candidates, "string")(*_ENTITY_KEYS)


def _extract_mentions(texts: DataFrame) -> DataFrame:
    finder = EntityFinder()
    schema = parse_arrow_schema(_MENTION_SCHEMA)

    def find_mentions(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            rows = []
            for row_idx, mentions in finder.mentions(batch["text"]).items():
                *row_key, text = (column[row_idx].as_py() for column in batch.columns)
                rows += [
                    (*row_key, *mention_fields)
                    for mention_fields in _add_byte_offsets(text, mentions)
                ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))

    return texts.mapInArrow(find_mentions, _MENTION_SCHEMA)


def _add_byte_offsets(text: str, mentions: list[Mention]) -> Iterator[tuple]:
    """Yield each mention with its text, the byte range of the gap since the previous one, and its end byte offset."""
    char_end = byte_end = 0
    for mention in mentions:
        mention_text = text[mention.start : mention.end]
        gap_start = byte_end
        gap_end = gap_start + len(text[char_end : mention.start].encode())
        char_end = mention.end
        byte_end = gap_end + len(mention_text.encode())
        yield *mention, mention_text, gap_start, gap_end, byte_end


def _build_edits(mentions: DataFrame) -> DataFrame:
    """Collect each text's ``edits`` in position order, with each surrogate formatted to match the original mention."""

    def match_format(
        texts: pa.Array, kinds: pa.Array, surrogates: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                written_like,
                texts.to_pylist(),
                kinds.to_pylist(),
                surrogates.to_pylist(),
            ),
            pa.string(),
        )

    formatted = mentions.withColumn(
        "surrogate", arrow_udf(match_format, "string")("mention", "kind", "surrogate")
    )
    edit = struct(
        "start", "end", "kind", "surrogate", "kept_from", "kept_to", "resumes_at"
    )
    return formatted.groupBy(*_ROW_KEYS).agg(
        sort_array(collect_set(edit)).alias("edits")
    )


def _apply_edits(encoded: Column) -> Column:
    def concat_gap_and_surrogate(edit: Column) -> Column:
        return concat(
            slice_by_byte_offsets(encoded, edit.kept_from, edit.kept_to), edit.surrogate
        )

    parts = transform("edits", concat_gap_and_surrogate)
    suffix = slice_by_byte_offsets(
        encoded, element_at("edits", -1).resumes_at, length(encoded)
    )
    return concat(array_join(parts, ""), suffix)
