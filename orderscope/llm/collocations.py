"""Per-language collocation mining from a single table of n-gram count stripes.

The stripes provide every statistic needed: their entries give phrase counts, their totals give the
counts on both sides of each split, and their largest entries identify phrases that mostly occur
inside a longer phrase.

- Null or empty text has no words. Long texts are never truncated.
- A null `lang` is treated as `und`. Duplicate rows are all counted.
- Score ties are broken by count, then by the phrase's UTF-8 bytes.
- Empty input yields no phrases. Only `lang` and `text` are read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    call_function,
    coalesce,
    col,
    desc,
    explode,
    instr,
    isnull,
    length,
    lit,
    map_values,
    sequence,
    size,
    split,
    struct,
    substring,
)

from orderscope.llm.numbering import add_global_row_number
from orderscope.llm.stored import store
from orderscope.llm.stripes import count_stripes, explode_stripes
from orderscope.operators.joins import salted_lookup

UNKNOWN_LANGUAGE = "und"
MIN_COUNT = 30
MAX_PHRASE_WORDS = 4
SUBSUMING_PERCENT = 80
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_PHRASE_WORDS,
    subsuming_percent: int = SUBSUMING_PERCENT,
) -> DataFrame:
    """Return each `phrase` of 2 to `max_words` words with count `a >= min_count` in its `lang`.

    `score` is the Dice coefficient `2a / (l + r)` in integer millionths, where `l` and `r` are the
    counts of the two sides of the lowest-scoring split, `cut` (the earliest on ties). `n` is the
    language's total word count. A phrase is dropped if a single longer phrase accounts for at least
    `subsuming_percent` percent of its occurrences.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("A phrase has at least two words and occurs at least once")
    texts = docs.select(coalesce("lang", lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    stripes = count_stripes(texts, max_words, min_count)
    prefix_stats = stripes.groupBy("lang", "prefix").agg(
        F.sum("total").alias("total"),
        F.max(array_max(map_values("next"))).alias("largest"),
    )
    prefix_stats = store(prefix_stats)
    phrases = explode_stripes(stripes.filter(col("prefix") != "")).withColumnRenamed(
        "count", "a"
    )
    scored = _score_weakest_splits(
        _drop_subsumed_phrases(phrases, prefix_stats, subsuming_percent), prefix_stats
    )
    lang_totals = prefix_stats.filter(col("prefix") == "").select(
        "lang", col("total").alias("n")
    )
    with_totals = salted_lookup(store(scored), lang_totals, "lang", spread_by="phrase")
    return with_totals.select("lang", "phrase", "a", "l", "r", "n", "score", "cut")


def top_collocations(collocations: DataFrame, top_k: int) -> DataFrame:
    """Return the `top_k` rows of `mine_collocations` per language, with a 1-based `rank`."""
    numbered = add_global_row_number(
        collocations, "lang", [desc("score"), desc("a"), "phrase"]
    )
    rank = (col("number") + 1).alias("rank")
    other_cols = collocations.drop("lang").columns
    return numbered.filter(col("number") < top_k).select("lang", rank, *other_cols)


def _drop_subsumed_phrases(
    phrases: DataFrame, prefix_stats: DataFrame, percent: int
) -> DataFrame:
    """Drop phrases that are subsumed by a longer phrase.

    Extending a phrase never increases its count, so only one-word extensions need checking: the
    largest entry in the phrase's own stripe, and the entries that end with the phrase.
    """
    right_extensions = prefix_stats.select("lang", "prefix", "largest").dropna()
    suffix = substring("phrase", instr("phrase", " ") + 1, length("phrase"))
    extensions = right_extensions.union(phrases.select("lang", suffix, "a")).toDF(
        "lang", "phrase", "longer"
    )
    grouped = phrases.unionByName(extensions, allowMissingColumns=True).groupBy(
        "lang", "phrase"
    )
    counts = grouped.agg(F.max("a").alias("a"), F.max("longer").alias("longer")).dropna(
        subset=["a"]
    )
    return counts.filter(
        isnull("longer") | (_widen_count("longer") * 100 < _widen_count("a") * percent)
    )


def _score_weakest_splits(phrases: DataFrame, prefix_stats: DataFrame) -> DataFrame:
    words = split("phrase", " ")
    split_pos = col("cut")
    splits = phrases.withColumn("cut", explode(sequence(lit(1), size(words) - 1)))
    sides = {
        "l": F.slice(words, 1, split_pos),
        "r": F.slice(words, split_pos + 1, size(words)),
    }
    splits = splits.withColumns(
        {f"{name}_side": array_join(sides[name], " ") for name in sides}
    )
    for name in sides:
        # Salt the join to handle skew: many phrases start or end with the same common word.
        join_key = f"{name}_side"
        totals = prefix_stats.select("lang", "prefix", "total").toDF(
            "lang", join_key, name
        )
        splits = salted_lookup(
            store(splits), totals, join_key, spread_by="phrase", within=["lang"]
        )
    score = call_function(
        "div",
        _widen_count("a") * (2 * SCORE_SCALE),
        _widen_count("l") + _widen_count("r"),
    )
    weakest_split = F.min(struct(score.alias("score"), "cut", "l", "r")).alias(
        "weakest"
    )
    scored = splits.groupBy("lang", "phrase", "a").agg(weakest_split)
    return scored.select("lang", "phrase", "a", "weakest.*")


def _widen_count(count_col: str) -> Column:
    """Cast a count to decimal so that products stay exact beyond 64 bits."""
    return col(count_col).cast("decimal(20, 0)")
