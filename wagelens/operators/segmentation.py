"""Chinese word segmentation with a lexicon learned from the corpus itself.

Job cards contain jargon that general-purpose dictionaries lack. An n-gram of any length is accepted as a word if it
is frequent, has varied neighbours on both sides (following Feng et al., "Accessor Variety Criteria for Chinese Word
Extraction", 2004), does not split a cohesive bigram at either boundary, and is not just two such n-grams that
co-occur about as often as expected by chance.

All steps operate on *runs*: distinct contiguous sequences of Chinese characters, each with its count as
``weight`` and a hash as ``run_id``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.operators.lookup import LookupTable
from wagelens.operators.parsing import with_computed
from wagelens.operators.tasks import repartition_by_row_count
from wagelens.sources.scratch import materialize

# An n-gram or character is part of a longer word if a single neighbour exceeds this share of its occurrences.
MAX_NEIGHBOUR_SHARE = 0.7
# Minimum lift (observed / expected co-occurrence) for two words to form a compound word.
MIN_COMPOUND_LIFT = 5.0

# Maximum n-gram length in the first pass. The limit then doubles while frequent n-grams can still be extended.
_INITIAL_MAX_LENGTH = 6
_RUNS_PER_TASK = 100_000


def learn_words(runs: DataFrame, n_texts: int, min_count: int) -> DataFrame:
    """Learn the words of two or more characters that occur at least ``min_count`` times in ``n_texts`` texts."""
    run_chars = _with_characters(repartition_by_row_count(runs, _RUNS_PER_TASK))
    starts = _explode_start_positions(run_chars)
    length_range = (2, _INITIAL_MAX_LENGTH)
    frequent = []
    bigrams = _find_cohesive_bigrams(starts, min_count)
    while True:
        ngrams = _generate_ngrams(starts, *length_range)
        frequent.append(
            materialize(
                _compute_neighbour_stats(ngrams, bigrams).filter(
                    F.col("count") >= min_count
                )
            )
        )
        # An n-gram that always follows the same character cannot be the prefix of a word, so it is not extended.
        is_extendable = (F.length("word") == length_range[1]) & (
            F.col("commonest_before") < F.col("count")
        )
        prefixes = LookupTable.of(
            frequent[-1].filter(is_extendable).select("word"), ["word"]
        )
        if not prefixes.n_bytes:
            break
        # Extend only the first occurrence in each run to avoid quadratic cost on repetitive runs.
        occurrences = prefixes.join(ngrams, ["run_id"], "left_semi").groupBy(
            "run_id", "word"
        )
        starts = run_chars.join(
            occurrences.agg(F.min("start").alias("start")).drop("word"), "run_id"
        )
        length_range = (length_range[1] + 1, 2 * length_range[1])

    max_neighbour_count = F.greatest(
        "commonest_before", "commonest_after", "tight_before", "tight_after"
    )
    is_standalone = max_neighbour_count <= MAX_NEIGHBOUR_SHARE * F.col("count")
    lexicon = LookupTable.of(
        reduce(DataFrame.union, frequent).filter(is_standalone).select("word", "count"),
        ["word"],
    )
    return lexicon.table.join(
        _find_low_lift_compounds(lexicon, n_texts), "word", "left_anti"
    ).select("word")


def find_occurrences(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Find every ``start`` position of each ``word`` in each run, including matches inside longer words."""
    chars, start = F.col("characters"), F.col("start")
    starts = _explode_start_positions(_with_characters(runs)).withColumn(
        "opening", F.array_join(F.slice(chars, start, 2), "")
    )
    candidates = LookupTable.of(
        words.withColumn("opening", F.left("word", F.lit(2))), ["opening"]
    ).join(starts, ["run_id"])
    is_full_match = F.array_join(F.slice(chars, start, F.length("word")), "") == F.col(
        "word"
    )
    return candidates.filter(is_full_match).select("run_id", "start", "word")


def segment(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Segment each run into ``words`` by forward maximum matching, skipping unmatched characters."""
    sort_key = F.struct("start", (-F.length("word")).alias("shortness"), "word")
    initial_state = F.struct(
        F.lit(1).alias("next"), F.array().cast("array<string>").alias("words")
    )
    final_state = F.aggregate(
        F.sort_array(F.collect_list(sort_key)),
        initial_state,
        lambda acc, match: F.when(match["start"] < acc["next"], acc).otherwise(
            F.struct(
                (match["start"] + F.length(match["word"])).alias("next"),
                F.array_append(acc["words"], match["word"]).alias("words"),
            )
        ),
    )
    return (
        find_occurrences(runs, words)
        .groupBy("run_id")
        .agg(final_state["words"].alias("words"))
    )


def _with_characters(runs: DataFrame) -> DataFrame:
    return with_computed(runs, characters=F.split("run", ""))


def _explode_start_positions(run_chars: DataFrame) -> DataFrame:
    return run_chars.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("characters")))
    )


def _generate_ngrams(starts: DataFrame, min_length: int, max_length: int) -> DataFrame:
    """Generate each n-gram in the length range, with its ``start`` and the characters ``before`` and ``after`` it."""
    chars = F.col("characters")
    start = F.col("start")
    length = F.col("length")
    return (
        starts.withColumn(
            "length", F.explode(F.sequence(F.lit(min_length), F.lit(max_length)))
        )
        .filter(start + length - 1 <= F.size(chars))
        .select(
            "run_id",
            "weight",
            start,
            F.array_join(F.slice(chars, start, length), "").alias("word"),
            F.get(chars, start - 2).alias("before"),
            F.get(chars, start + length - 1).alias("after"),
        )
    )


def _count_neighbours(ngrams: DataFrame) -> DataFrame:
    """Count occurrences (``n``) per word, ``side`` and ``neighbour``, and add the boundary bigram as ``pair``."""
    word = F.col("word")
    neighbour = F.col("neighbour")
    left_bigram = F.when(
        F.col("side") == "before", F.concat(neighbour, F.left(word, F.lit(1)))
    )
    return (
        ngrams.unpivot(["word", "weight"], ["before", "after"], "side", "neighbour")
        .groupBy(word, "side", neighbour)
        .agg(F.sum("weight").alias("n"))
        .withColumn(
            "pair", left_bigram.otherwise(F.concat(F.right(word, F.lit(1)), neighbour))
        )
    )


def _find_cohesive_bigrams(starts: DataFrame, min_count: int) -> LookupTable:
    """Find frequent bigrams in which one character rarely occurs without the other."""
    neighbours = materialize(_count_neighbours(_generate_ngrams(starts, 1, 1)))
    totals = neighbours.groupBy("word", "side").agg(F.sum("n").alias("count"))
    is_cohesive = (F.col("n") >= min_count) & (
        F.col("n") > MAX_NEIGHBOUR_SHARE * F.col("count")
    )
    bigrams = (
        neighbours.join(totals, ["word", "side"])
        .filter(is_cohesive)
        .select("pair")
        .distinct()
    )
    return LookupTable.of(bigrams.withColumn("is_tight", F.lit(True)), ["pair"])


def _compute_neighbour_stats(
    ngrams: DataFrame, cohesive_bigrams: LookupTable
) -> DataFrame:
    """Compute each word's ``count`` and, per side, its top neighbour frequency and count of split cohesive bigrams."""
    aggs = []
    for side in ("before", "after"):
        n = F.when(
            (F.col("side") == side) & F.col("neighbour").isNotNull(), F.col("n")
        ).otherwise(0)
        aggs += [
            F.max(n).alias(f"commonest_{side}"),
            F.sum(F.when(F.col("is_tight"), n)).alias(f"tight_{side}"),
        ]
    neighbours = cohesive_bigrams.join(_count_neighbours(ngrams), ["word"], "left")
    return neighbours.groupBy("word").agg((F.sum("n") / 2).alias("count"), *aggs)


def _find_low_lift_compounds(lexicon: LookupTable, n_texts: int) -> DataFrame:
    compound = F.col("compound")
    split_pos = F.col("cut")
    parts = (
        lexicon.table.toDF("compound", "together")
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.length(compound) - 1)))
        .withColumn(
            "word",
            F.explode(
                F.array(F.left(compound, split_pos), F.substr(compound, split_pos + 1))
            ),
        )
    )
    splits = (
        lexicon.join(parts, ["compound"])
        .groupBy(compound, "together", split_pos)
        .agg(
            F.count("*").alias("free_halves"),
            (F.product("count") / n_texts).alias("by_chance"),
        )
    )
    is_low_lift = (F.col("free_halves") == 2) & (
        F.col("together") < MIN_COMPOUND_LIFT * F.col("by_chance")
    )
    return splits.filter(is_low_lift).select(compound.alias("word"))
