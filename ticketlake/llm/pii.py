"""Pseudonymize personal data with keyed surrogates that are consistent across the corpus.

The text stays natural for training and keeps its coreferences: all mentions of an entity map to one
surrogate, regardless of document, case or formatting. Spark checks every candidate surrogate
against all other surrogates and all real values, and regenerates it on collision. Distinct entities
therefore stay distinct, and no surrogate equals another person's real data in the corpus.
"""

import hashlib
from functools import partial, reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.llm.corpus import (
    IDENTITY_COLUMNS,
    identity,
    join_results,
    alias_columns,
    valid_utf8_text,
    with_derived_columns,
)
from ticketlake.llm.entities import find_mentions, may_have_mentions
from ticketlake.llm.surrogates import generate_surrogate, format_surrogate
from ticketlake.llm.texts import text_udf
from ticketlake.operators.skew import salted_join
from ticketlake.sources.scratch import materialize

_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_MENTIONS_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
_REWRITE_RESULT_TYPE = pa.struct(
    [("text", pa.string()), ("entities", pa.list_(pa.struct(_SPAN_FIELDS)))]
)


def replace_personal_data(docs: DataFrame, key: bytes | None = None) -> DataFrame:
    """Pseudonymize ``text`` and add ``entities``: each surrogate's ``start``, ``end`` and ``kind``.

    Names, e-mail and IP addresses, phone, card, account and social security numbers and secrets are
    replaced. Surrogates preserve the script, format and check digit validity, and names preserve
    gender. Null texts and texts without entities are unchanged. See ``ticketlake.llm`` for other
    edge cases.

    The same ``key`` produces the same surrogates in another corpus, barring collisions. The default
    key is a digest of all detected values, so reruns are deterministic and deriving the key requires
    knowing every value. Pass a key if the corpus has so few entities that they could be guessed.

    Only documents that pass the entity prefilter are materialized, searched and shuffled.
    """
    may_have_pii = text_udf(may_have_mentions, pa.bool_())(valid_utf8_text())
    candidate_docs = materialize(docs.filter(may_have_pii))
    passthrough_docs = docs.filter(~may_have_pii).withColumn("entities", F.array())
    return _replace_mentions(candidate_docs, key).unionByName(passthrough_docs)


def _replace_mentions(docs: DataFrame, key: bytes | None) -> DataFrame:
    detect_udf = text_udf(_detect_mentions, _MENTIONS_TYPE)
    detected = docs.select(
        *alias_columns(identity()), detect_udf(valid_utf8_text()).alias("mentions")
    )
    mentions = detected.select(*IDENTITY_COLUMNS, F.inline_outer("mentions")).dropna(
        subset="kind"
    )
    mentions = materialize(mentions)
    entities = materialize(mentions.select("kind", "value").distinct())
    surrogates = assign_surrogates(entities, key or _hash_entities(entities))

    edit = F.struct("start", "end", "kind", "surrogate")
    edits = (
        salted_join(
            mentions, surrogates, ["kind", "value"], spread_by="doc_id", how="inner"
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.sort_array(F.collect_set(edit)).alias("edits"))
    )
    text_to_rewrite = F.when(F.col("entities").isNotNull(), valid_utf8_text())
    return with_derived_columns(
        join_results(docs, identity(), edits, "entities"),
        text_udf(_rewrite_texts, _REWRITE_RESULT_TYPE)(
            text_to_rewrite, "entities.edits"
        ),
        lambda result: {
            "text": F.coalesce(result.text, "text"),
            "entities": result.entities,
        },
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a unique ``surrogate`` that is not a real value.

    Each attempt generates a candidate for every unassigned entity. Candidates that equal a real
    value or an assigned surrogate are rejected, and ties go to the first entity in sort order.
    """
    reserved = entities.select(F.col("value").alias("surrogate"))
    priority_window = Window.partitionBy("surrogate").orderBy(
        F.asc_nulls_first("kind"), "value"
    )
    pending, assigned_batches = entities, []
    for attempt in count():
        propose_udf = text_udf(
            partial(_propose_surrogates, key=key, attempt=attempt), pa.string()
        )
        candidates = pending.select(
            "kind", "value", propose_udf("value", "kind").alias("surrogate")
        )
        combined = candidates.unionByName(reserved, allowMissingColumns=True)
        combined = combined.withColumn(
            "granted", F.row_number().over(priority_window) == 1
        )
        checked_candidates = materialize(combined.dropna(subset="kind"))
        assigned_batches.append(checked_candidates.filter("granted").drop("granted"))
        reserved = reserved.unionByName(assigned_batches[-1].select("surrogate"))
        pending = checked_candidates.filter(~F.col("granted"))
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, assigned_batches)


def _hash_entities(entities: DataFrame) -> bytes:
    """Compute an order-independent hash of all entities."""
    digest = F.sha2(F.concat_ws(" ", "kind", "value"), 256)
    parts = (
        F.conv(F.substring(digest, 1 + 15 * n, 15), 16, 10).cast("bigint")
        for n in range(4)
    )
    checksums = entities.agg(*map(F.bit_xor, parts)).first()
    return hashlib.sha256(repr(tuple(checksums)).encode()).digest()


def _detect_mentions(texts: pa.Array) -> pa.Array:
    return pa.array(map(find_mentions, texts.to_pylist()), _MENTIONS_TYPE)


def _propose_surrogates(
    values: pa.Array, kinds: pa.Array, key: bytes, attempt: int
) -> pa.Array:
    entities = zip(kinds.to_pylist(), values.to_pylist())
    return pa.array(
        [generate_surrogate(key, *entity, attempt) for entity in entities], pa.string()
    )


def _rewrite_texts(texts: pa.Array, edits: pa.Array) -> pa.Array:
    return pa.array(
        map(_apply_edits, texts.to_pylist(), edits.to_pylist()), _REWRITE_RESULT_TYPE
    )


def _apply_edits(
    text: str | None, edits: list[dict] | None
) -> tuple[str | None, list[tuple]]:
    if not edits:
        return None, []
    segments, spans, cursor, offset = [], [], 0, 0
    for start, end, kind, surrogate in map(dict.values, edits):
        replacement = format_surrogate(kind, surrogate, text[start:end])
        segments += [text[cursor:start], replacement]
        spans.append((start + offset, start + offset + len(replacement), kind))
        cursor = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*segments, text[cursor:]]), spans
