"""Score documents with a hidden Markov language model trained on the corpus itself.

Hidden states emit symbols. Each of the most frequent words has its own symbol. Every other word is hashed to a class
by its first and last byte, and its probability within that class is proportional to its smoothed count. The model
therefore covers the full corpus vocabulary and unseen words, while the data shipped to tasks stays fixed in size.

All word counts are stored in a distributed table. Counts of the most frequent words are broadcast, and the rest are
looked up with a join that salts words occurring in very many of the scored texts. In each Baum-Welch iteration, every
partition sums the expected counts of its training texts, and Spark aggregates the partial sums.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm import arrays, documents, hmm, tasks
from wagelens.operators.lookup import salted_join
from wagelens.sources import folders
from wagelens.sources.scratch import materialize
from wagelens.sources.versions import Versions

# End-of-text token. It cannot collide with a real word.
END_TOKEN = " "

_KIND = "language model"
_SYMBOL_TYPE = np.dtype("<u2")
# Longer words are never broadcast, which also bounds the broadcast size in bytes.
_MAX_SHARED_WORD_LENGTH = 64
# A task flushes its word counts once it has buffered this many.
_MAX_BUFFERED_COUNTS = 1 << 20
_SYMBOL_BYTES_PER_PASS = 16 << 20

_WORD_COUNTS_SCHEMA = "word string, word_class int, count bigint"
_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, symbols binary, n_shared bigint, shared_log_counts double, "
    "rare_words array<string>, rare_uses array<int>"
)
_SCORED_SCHEMA = (
    "row_no bigint, doc_id bigint, held_out boolean, n_shared bigint, shared_log_counts double, "
    "n_tokens bigint, symbol_score double"
)


@dataclass(frozen=True)
class LanguageModelSettings:
    """Model size and training hyperparameters."""

    n_states: int = 8
    iterations: int = 5
    word_symbols: int = 4096
    word_classes: int = 509
    # Number of most frequent words whose counts are broadcast instead of joined. Does not affect results.
    shared_words: int = 1 << 18
    # Additive smoothing, applied to the count of every word and of one unseen word per class.
    smoothing: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            self.word_symbols > self.shared_words
            or self.word_symbols + self.word_classes > 1 << 16
        ):
            raise ValueError(
                "word symbols must be among the shared words, and all symbols must fit 16 bits"
            )


class _Lexicon(NamedTuple):
    """The broadcast words and their counts, most frequent first."""

    words: pa.Array
    counts: np.ndarray


class _Vocabulary:
    """The stored counts of all training words, plus the bounded summary that is shipped to tasks."""

    def __init__(self, counts: DataFrame, settings: LanguageModelSettings) -> None:
        self.counts, self.settings = counts, settings
        self._lexicon, self.masses, self.n_tokens, self.n_words = _summarise_vocabulary(
            counts, settings
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Materialize each text as a symbol sequence, along with the rare words whose counts still need a join."""
        lexicon = df.sparkSession.sparkContext.broadcast(self._lexicon)
        encoded = tasks.map_batches(
            df, _encode_texts, _ENCODED_SCHEMA, lexicon=lexicon, settings=self.settings
        )
        return materialize(
            encoded.withColumn("row_no", F.monotonically_increasing_id())
        )


@dataclass(frozen=True)
class LanguageModel:
    """A model that is trained once, for instance on trusted text, and can then score any other corpus."""

    vocabulary: _Vocabulary
    states: hmm.Model

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
    ) -> LanguageModel:
        """Train on all rows. Edge cases and empty input are handled as in ``score_documents``."""
        return _train(docs, F.lit(False), settings)[0]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load the latest committed model, raising an error if there is none."""
        versions = Versions(spark, path, _KIND)
        manifest = versions.require()
        counts = spark.read.schema(_WORD_COUNTS_SCHEMA).parquet(
            versions.location(manifest["words"])
        )
        hmm_params = np.load(
            io.BytesIO(
                folders.read_metadata_file(spark, versions.location(manifest["states"]))
            )
        )
        return cls(
            _Vocabulary(counts, LanguageModelSettings(**manifest["settings"])),
            hmm.Model(**hmm_params),
        )

    def save(self, path: str) -> None:
        """Overwrite the model at ``path``. If the save fails, the previous version remains current."""
        spark = self.vocabulary.counts.sparkSession
        buffer = io.BytesIO()
        versions = Versions(spark, path, _KIND)
        parts = {label: versions.new_part(label) for label in ("words", "states")}
        self.vocabulary.counts.write.parquet(versions.location(parts["words"]))
        np.savez(buffer, **self.states._asdict())
        folders.create_file_atomically(
            spark, versions.location(parts["states"]), buffer.getvalue()
        )
        versions.commit(
            {**parts, "settings": asdict(self.vocabulary.settings)}, parts.values()
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score documents with this model, returning the columns of ``score_documents`` except ``held_out``."""
        texts = documents.select_texts(docs).withColumn("held_out", F.lit(True))
        return _score_encoded(self, self.vocabulary.encode(texts)).drop("held_out")


def default_holdout() -> Column:
    """Return a predicate that selects a deterministic 10% holdout by a checksum of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string")) % 10 == 0


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> DataFrame:
    """Train on the documents not matching ``held_out``, a predicate on ``doc_id`` and ``text``, then score every row.

    Tokens are the ASCII-lowercased words plus one end token. Each output row has ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under
    a smoothed unigram model), ``score`` (exact log10 probability under the HMM) and its ``perplexity``.

    A null or empty text consists of only the end token, and texts are never truncated for training or scoring. Every
    row is counted and scored, including duplicates. A row whose predicate is null, e.g. due to a null id, is not held
    out. Word frequency ties are broken by byte order. Without training rows all words are unknown, and empty input
    gives empty output. Other columns are ignored. Training rounds to single precision, so the last digits of ``score``
    depend on the input partitioning.
    """
    return _score_encoded(
        *_train(docs, default_holdout() if held_out is None else held_out, settings)
    )


def baum_welch_step(sequences: DataFrame, model: hmm.Model) -> hmm.Model:
    """Re-estimate the model from the ``symbols`` column (uint16 bytes). Only aggregated counts reach the driver."""
    partial_counts = tasks.map_batches(
        sequences.select("symbols"), _expect, "cell int, count double", model=model
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    sizes = [table.size for table in model]
    flat_counts = np.bincount(
        totals["cell"].to_numpy(), totals["count"].to_numpy(), sum(sizes)
    )
    count_tables = (
        part.reshape(table.shape)
        for part, table in zip(np.split(flat_counts, np.cumsum(sizes)), model)
    )
    return hmm.Model.estimated(hmm.Counts(*count_tables))


def _train(
    docs: DataFrame, held_out: Column, settings: LanguageModelSettings
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows that are not held out. Return the model and all rows encoded with its vocabulary."""
    texts = documents.select_texts(docs).withColumn(
        "held_out", F.coalesce(held_out, F.lit(False))
    )
    partial_counts = tasks.map_batches(
        texts.filter("NOT held_out").select("text"),
        _count_words,
        _WORD_COUNTS_SCHEMA,
        settings=settings,
    )
    counts = materialize(
        partial_counts.groupBy("word", "word_class").agg(F.sum("count").alias("count"))
    )
    vocabulary = _Vocabulary(counts, settings)
    encoded = vocabulary.encode(texts)
    hmm_model = hmm.Model.seeded(vocabulary.masses, settings.n_states, settings.seed)
    for _ in range(settings.iterations):
        hmm_model = baum_welch_step(encoded.filter("NOT held_out"), hmm_model)
    return LanguageModel(vocabulary, hmm_model), encoded


def _score_encoded(model: LanguageModel, encoded: DataFrame) -> DataFrame:
    vocabulary = model.vocabulary
    sequences = encoded.drop("rare_words", "rare_uses")
    scored = tasks.map_batches(
        sequences, _score, _SCORED_SCHEMA, model=model.states, masses=vocabulary.masses
    )
    log_counts = F.col("shared_log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    log_total = math.log10(
        vocabulary.n_tokens + vocabulary.settings.smoothing * (vocabulary.n_words + 1)
    )
    score = F.col("symbol_score") + log_counts
    return scored.join(
        _rare_word_totals(encoded, vocabulary).hint("merge"), "row_no", "left"
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_shared") + F.coalesce("n_rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _summarise_vocabulary(
    word_counts: DataFrame, settings: LanguageModelSettings
) -> tuple[_Lexicon, np.ndarray, int, int]:
    """Return the lexicon, each symbol's smoothed count (classes first), the token count and the vocabulary size."""
    short_words = word_counts.filter(F.octet_length("word") <= _MAX_SHARED_WORD_LENGTH)
    # Without this threshold, each task would send its local top ``shared_words`` words to a single final task.
    min_count = _count_threshold(short_words, settings.shared_words)
    top_words = (
        short_words.filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"), "word")
        .limit(settings.shared_words)
        .toArrow()
    )
    lexicon = _Lexicon(
        top_words["word"].combine_chunks(), top_words["count"].to_numpy()
    )

    aggregations = F.sum("count").alias("tokens"), F.count("*").alias("words")
    class_stats = word_counts.groupBy("word_class").agg(*aggregations).toArrow()
    n_tokens = class_stats["tokens"].to_numpy()
    n_words = class_stats["words"].to_numpy()
    word_masses = lexicon.counts[: settings.word_symbols] + settings.smoothing
    class_masses = np.full(settings.word_classes, settings.smoothing)
    class_masses[class_stats["word_class"].to_numpy()] += (
        n_tokens + settings.smoothing * n_words
    )
    np.subtract.at(
        class_masses,
        top_words["word_class"].to_numpy()[: settings.word_symbols],
        word_masses,
    )
    return (
        lexicon,
        np.concatenate([class_masses, word_masses]),
        int(n_tokens.sum()),
        int(n_words.sum()),
    )


def _count_threshold(word_counts: DataFrame, n: int) -> int:
    """Return the largest power of two that at least ``n`` word counts reach, or 1 if there are fewer than ``n`` words."""
    running_total = 0
    for exponent, n_words in sorted(
        word_counts.groupBy(F.length(F.bin("count")) - 1).count().collect(),
        reverse=True,
    ):
        if (running_total := running_total + n_words) >= n:
            return 1 << exponent
    return 1


def _rare_word_totals(encoded: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    term_freqs = encoded.select(
        "row_no", F.inline(F.arrays_zip("rare_words", "rare_uses"))
    ).toDF("row_no", "word", "uses")
    log_count = F.log10(F.coalesce("count", F.lit(0)) + vocabulary.settings.smoothing)
    return (
        salted_join(term_freqs, vocabulary.counts, ["word"], ["row_no"], "left")
        .groupBy("row_no")
        .agg(
            F.sum(F.when(F.col("count").isNotNull(), F.col("uses"))).alias(
                "n_rare_known"
            ),
            F.sum(F.col("uses") * log_count).alias("rare_log_counts"),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts, returning the dictionary of distinct tokens, each token's index into it and per-text offsets."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    dictionary = pa.concat_arrays(
        [encoded.dictionary, pa.array([END_TOKEN], words.type)]
    )
    return (
        dictionary,
        np.insert(encoded.indices.to_numpy(), offsets[1:], len(dictionary) - 1),
        offsets + np.arange(len(offsets)),
    )


def _word_classes(words: pa.Array, n_classes: int) -> np.ndarray:
    data, offsets = arrays.to_byte_buffer(words)
    return (
        data[offsets[:-1]].astype(np.int64) * 83 + data[offsets[1:] - 1]
    ) % n_classes


def _count_words(
    batches: tasks.Batches, settings: LanguageModelSettings
) -> Iterator[tasks.Columns]:
    def merge_counts(tables: list[pa.Table]) -> tasks.Columns:
        totals = (
            pa.concat_tables(tables)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        words = totals["word"].combine_chunks()
        counts = totals["count_sum"].combine_chunks()
        return {
            "word": words,
            "word_class": _word_classes(words, settings.word_classes),
            "count": counts,
        }

    buffer = []
    for batch in tasks.slice_batches(batches):
        dictionary, token_ids, _ = _tokenize(batch["text"])
        buffer.append(pa.table({"word": dictionary, "count": np.bincount(token_ids)}))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield merge_counts(buffer)
            buffer = []
    if buffer:
        yield merge_counts(buffer)


def _encode_texts(
    batches: tasks.Batches, lexicon: Broadcast, settings: LanguageModelSettings
) -> Iterator[tasks.Columns]:
    log_counts = np.append(np.log10(lexicon.value.counts + settings.smoothing), 0)
    for batch in tasks.slice_batches(batches):
        dictionary, token_ids, offsets = _tokenize(batch["text"])
        rank = pc.index_in(dictionary, lexicon.value.words).fill_null(-1).to_numpy()
        has_symbol = (rank >= 0) & (rank < settings.word_symbols)
        symbol = np.where(
            has_symbol,
            settings.word_classes + rank,
            _word_classes(dictionary, settings.word_classes),
        )
        row_indices = arrays.parent_indices(np.diff(offsets))
        is_rare = (rank < 0)[token_ids]
        pair_keys, term_freqs = np.unique(
            row_indices[is_rare] * len(dictionary) + token_ids[is_rare],
            return_counts=True,
        )
        rare_offsets = np.searchsorted(
            pair_keys, np.arange(len(offsets)) * len(dictionary)
        )
        yield tasks.select_columns(batch, ["doc_id", "held_out"]) | {
            "symbols": arrays.to_binary_array(
                symbol.astype(_SYMBOL_TYPE)[token_ids], offsets
            ),
            "n_shared": np.add.reduceat(~is_rare, offsets[:-1], dtype=np.int64),
            "shared_log_counts": np.add.reduceat(
                log_counts[rank][token_ids], offsets[:-1]
            ),
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets, dictionary.take(pair_keys % len(dictionary))
            ),
            "rare_uses": pa.ListArray.from_arrays(rare_offsets, term_freqs),
        }


def _decode_sequences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.to_byte_buffer(batch["symbols"])
    return data.view(_SYMBOL_TYPE), offsets // _SYMBOL_TYPE.itemsize


def _expect(batches: tasks.Batches, model: hmm.Model) -> Iterator[tasks.Columns]:
    totals = np.zeros(sum(table.size for table in model))
    for batch in tasks.slice_batches(batches, "symbols", _SYMBOL_BYTES_PER_PASS):
        totals += np.concatenate(
            hmm.expected_counts(model, *_decode_sequences(batch)), axis=None
        )
    nonzero_indices = np.flatnonzero(totals)
    yield {"cell": nonzero_indices, "count": totals[nonzero_indices]}


def _score(
    batches: tasks.Batches, model: hmm.Model, masses: np.ndarray
) -> Iterator[tasks.Columns]:
    """Score symbol sequences. ``symbol_score`` omits only the word counts, the numerators of P(word | symbol)."""
    for batch in tasks.slice_batches(batches, "symbols", _SYMBOL_BYTES_PER_PASS):
        symbols, offsets = _decode_sequences(batch)
        log_likelihood = hmm.log_likelihoods(model, symbols, offsets) / math.log(10)
        yield tasks.select_columns(batch, batch.schema.names) | {
            "n_tokens": np.diff(offsets),
            "symbol_score": log_likelihood
            - np.add.reduceat(np.log10(masses)[symbols], offsets[:-1]),
        }
