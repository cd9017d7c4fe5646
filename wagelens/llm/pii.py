"""Pseudonymize personal data (PII) with surrogates that preserve readability and referential integrity.

Mentions are detected once and deduplicated into entities, so an address in a third of all documents is one row.
Candidates are derived per entity from a secret key, and corpus-wide joins reject any that collide with a real value or
another entity's surrogate. The mapping is therefore consistent and one-to-one, and no real value is reused as a
surrogate. Only dates of birth may be reused, since in a large corpus every date is someone's birth date.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.errors import WagelensError
from wagelens.llm import documents, entities, names, surrogates, tasks
from wagelens.llm.documents import KEY_COLUMNS
from wagelens.operators.lookup import salted_join
from wagelens.sources.scratch import materialize, materialize_with_metrics

MAX_ATTEMPTS = 256

_ENTITY_COLUMNS = entities.Entity._fields
_MENTIONS_SCHEMA = "key_id bigint, key_hash bigint, start int, end int, kind string, value string, gender string"
_CANDIDATES_SCHEMA = (
    "kind string, value string, gender string, attempt int, surrogate string"
)


class NoFreeSurrogateError(WagelensError, RuntimeError):
    """Raised when the corpus contains nearly every possible value of a format, such as all IPv4 addresses."""


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace names, birth dates, street, e-mail and IP addresses, phone, card, bank and identity numbers, and secrets.

    Every row is returned with its new ``text``, ``n_entities`` (the number of mentions replaced) and their
    ``entity_kinds`` in order. The result is deterministic for a given secret ``key`` and corpus; in another corpus an
    entity keeps its surrogate unless it collides there. If a given name's gender cannot be inferred from context, it is
    resolved by majority vote across documents, with ties broken alphabetically, falling back to the name's suffix and
    then to the key. Raw PII is written to scratch space, which must be secured like the input.

    Null texts and texts without personal data are unchanged. Texts of any length are scanned in full. If several
    entities select the same candidate, it is assigned to the first in alphabetical order. Duplicate rows get the same
    result, and ids may be null or non-unique. Empty input gives empty output. Other columns pass through unscanned,
    unless an output column has the same name.
    """
    if not key:
        raise ValueError("the key must not be empty")
    mentions = materialize(
        tasks.map_batches(
            documents.select_texts(docs, *KEY_COLUMNS), _detect, _MENTIONS_SCHEMA
        )
    )
    resolved_entities = materialize(_resolve_entity_gender(mentions))
    distinct_entities = resolved_entities.select(
        "kind", "value", F.col("settled_gender").alias("gender")
    ).distinct()
    assignments = assign_surrogates(distinct_entities, key).withColumnRenamed(
        "gender", "settled_gender"
    )
    surrogate_lookup = resolved_entities.join(
        assignments, ["kind", "value", "settled_gender"]
    )
    edit = F.struct("start", "end", "kind", "surrogate")
    joined = salted_join(mentions, surrogate_lookup, _ENTITY_COLUMNS, KEY_COLUMNS)
    edits = joined.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(edit)).alias("edits")
    )

    text_to_edit = F.when(F.col("edits").isNotNull(), F.col("text"))
    kinds = F.coalesce("edits.kind", F.array())
    output_columns = {
        "text": F.coalesce(
            F.arrow_udf(_apply_edits, "string")(text_to_edit, "edits"), "text"
        ),
        "n_entities": F.size(kinds).cast("long"),
        "entity_kinds": kinds,
    }
    may_contain_pii = F.arrow_udf(entities.may_have_mentions, "boolean")("text")
    result = documents.join_sparse_findings(
        documents.standardize_columns(docs), edits, may_contain_pii
    ).withColumns(output_columns)
    return documents.restore_columns(result, docs, ["n_entities", "entity_kinds"])


def assign_surrogates(distinct_entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``(kind, value, gender)``. Only birth dates may match a real value."""
    pending = materialize(distinct_entities)
    originals = pending.filter(F.col("kind") != entities.BIRTH_DATE)
    reserved = originals.select(F.col("value").alias("surrogate"))
    assignments = []
    attempts = range(2)
    while attempts.start < MAX_ATTEMPTS:
        candidates = tasks.map_batches(
            pending, _propose, _CANDIDATES_SCHEMA, key=key, attempts=attempts
        )
        available = candidates.join(reserved, "surrogate", "left_anti")
        first_available = available.groupBy(*_ENTITY_COLUMNS).agg(
            F.min_by("surrogate", "attempt").alias("surrogate")
        )
        deduplicated = first_available.groupBy("surrogate").agg(
            F.min(F.struct(*_ENTITY_COLUMNS)).alias("entity")
        )
        assignments.append(materialize(deduplicated.select("entity.*", "surrogate")))
        pending, metrics = materialize_with_metrics(
            pending.join(assignments[-1], list(_ENTITY_COLUMNS), "left_anti"),
            n=F.count("*"),
        )
        if not metrics["n"]:
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(assignments[-1].select("surrogate"))
        attempts = range(attempts.stop, attempts.stop + surrogates.ATTEMPTS_PER_LENGTH)
    raise NoFreeSurrogateError(
        f"no free surrogate for some {pending.first().kind} after {MAX_ATTEMPTS} attempts"
    )


def _resolve_entity_gender(mentions: DataFrame) -> DataFrame:
    """Return the distinct entities with their surrogate gender. A window partition has at most one row per gender."""
    is_unknown = F.col("gender") == names.UNKNOWN
    frequency_window = Window.partitionBy("kind", "value").orderBy(
        is_unknown, F.desc("n_docs"), "gender"
    )
    resolved_gender = F.when(
        is_unknown, F.first("gender").over(frequency_window)
    ).otherwise(F.col("gender"))
    doc_counts = mentions.groupBy(*_ENTITY_COLUMNS).agg(
        F.count_distinct(*KEY_COLUMNS).alias("n_docs")
    )
    return doc_counts.select(*_ENTITY_COLUMNS, resolved_gender.alias("settled_gender"))


def _detect(batches: tasks.Batches) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches):
        records = [
            (row_index, mention.start, mention.end, *mention.entity)
            for row_index, mentions in entities.find_mentions(batch["text"])
            for mention in mentions
        ]
        if records:
            row_indices, *fields = map(list, zip(*records))
            yield tasks.select_columns(batch, KEY_COLUMNS, row_indices) | dict(
                zip(("start", "end", *_ENTITY_COLUMNS), fields)
            )


def _propose(
    batches: tasks.Batches, key: bytes, attempts: range
) -> Iterator[tasks.Columns]:
    for batch in batches:
        batch_entities = [entities.Entity(**row) for row in batch.to_pylist()]
        for attempt in attempts:
            candidates = [
                surrogates.candidate(key, entity, attempt) for entity in batch_entities
            ]
            yield tasks.select_columns(batch, _ENTITY_COLUMNS) | {
                "attempt": [attempt] * len(batch_entities),
                "surrogate": candidates,
            }


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.Array:
    def replace_mentions(text: str, text_edits: list[dict]) -> str:
        segments, cursor = [], 0
        for edit in text_edits:
            replacement = entities.format_like_mention(
                edit["kind"], text[edit["start"] : edit["end"]], edit["surrogate"]
            )
            segments += [text[cursor : edit["start"]], replacement]
            cursor = edit["end"]
        return "".join(segments) + text[cursor:]

    pairs = zip(texts.to_pylist(), edits.to_pylist())
    return pa.array(
        [
            replace_mentions(text, text_edits) if text_edits else None
            for text, text_edits in pairs
        ],
        texts.type,
    )
