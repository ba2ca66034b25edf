"""Exact deduplication by deterministic block ids, using only DataFrame functions.

Texts are split into fixed-size blocks, which are sorted and assigned an id (the ``name`` column)
by rank. Adjacent pairs of ids are then assigned ids in the same way, level by level, until each
document has a single id (after Karp, Miller and Rosenberg, 1972). Two texts are equal if and only
if they end with the same id at the same level. Hashes only select the bucket (the ``run`` column)
in which a value is sorted, so hash collisions cannot cause false matches.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloudspend.llm.corpus import WHITESPACE_CHARS, select_texts
from cloudspend.llm.steps import stored_steps
from cloudspend.storage.scratch import Stage, materialize

BLOCK_CHARS = 1024

# An id holds the value's bucket number in its high bits and its rank there in its low bits.
RUN_BITS, RANK_BITS = 24, 38

# Hot values are detected in a 1-in-N document sample, and need a minimum count in that sample.
# Sampling only affects where a value's id is assigned. Every document is still processed.
SAMPLE_ONE_IN, LEAST_SIGHTINGS = 32, 8


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space."""
    # A single space is the common case and needs no replacement, so the pattern skips it.
    return F.regexp_replace(
        text, rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))", " "
    )


def exact_duplicates(documents: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Group documents with equal normalized text, marking the smallest id of each group as kept.

    Returns ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for every document. Null and empty
    texts form one group, and whitespace-only texts another. A text of n blocks takes log2(n)
    levels; shorter texts drop out as they finish. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    with stored_steps(documents.sparkSession) as stage:
        content_ids = _compute_content_ids(select_texts(documents), block_chars, stage)
        groups = content_ids.groupBy("level", "name").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        # Materialize so that adaptive query execution can split a skewed group in the join.
        duplicate_groups = stage(groups.filter(F.col("group_size") > 1))
        keep_id = F.coalesce("keep_id", "doc_id")
        return materialize(
            content_ids.join(duplicate_groups, ["level", "name"], "left").select(
                "doc_id",
                keep_id.alias("keep_id"),
                F.coalesce("group_size", F.lit(1)).alias("group_size"),
                (keep_id == F.col("doc_id")).alias("kept"),
            )
        )


def _compute_content_ids(texts: DataFrame, block_chars: int, stage: Stage) -> DataFrame:
    """Reduce each document to a single id, and return its final ``level`` and ``name``."""
    blocks = _split_into_blocks(texts, block_chars)
    n_blocks = texts.count()
    levels = []
    while n_blocks or not levels:
        pairs = stage(
            _pair_adjacent_ids(
                _assign_value_ids(blocks, _find_hot_values(blocks, n_blocks, stage))
            )
        )
        levels.append(
            pairs.filter("whole").select(
                "doc_id",
                F.lit(len(levels)).alias("level"),
                F.col("value.left").alias("name"),
            )
        )
        blocks = pairs.filter(~F.col("whole")).drop("whole")
        n_blocks = blocks.count()
    return reduce(DataFrame.unionByName, levels)


def _split_into_blocks(texts: DataFrame, block_chars: int) -> DataFrame:
    """Return one row per block: ``position``, ``value`` and its document's ``last`` position."""
    pattern = F.lit(rf"(?s).{{1,{block_chars}}}|\A\z")
    blocks = F.regexp_extract_all(normalize_whitespace(F.col("text")), pattern, 0)
    split_df = texts.select("doc_id", blocks.alias("blocks"))
    return split_df.withColumn("last", F.size("blocks") - 1).select(
        "doc_id", "last", F.posexplode_outer("blocks").alias("position", "value")
    )


def _find_hot_values(blocks: DataFrame, n_blocks: int, stage: Stage) -> DataFrame:
    """Find values frequent enough to fill a shuffle partition, and assign each a negative id."""
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_count = max(LEAST_SIGHTINGS, n_blocks // (n_partitions * SAMPLE_ONE_IN))
    sample = blocks.filter(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_ONE_IN)) == 0)
    hot_values = sample.groupBy("value").count().filter(F.col("count") >= min_count)
    bucketed_df = hot_values.withColumn("run", _hash_to_run("value"))
    return stage(bucketed_df.select("value", (-_rank_based_id()).alias("hot_name")))


def _assign_value_ids(blocks: DataFrame, hot_values: DataFrame) -> DataFrame:
    """Replace each ``value`` with an id (``name``) that is unique to that value.

    Rows with a hot value get their id from the join. Their value is nulled, and they are spread
    across all buckets to avoid skew.
    """
    is_cold = F.col("hot_name").isNull()
    bucketed_df = blocks.join(hot_values, "value", "left").withColumns(
        {
            "run": F.when(is_cold, _hash_to_run("value")).otherwise(
                _hash_to_run("doc_id", "position")
            ),
            "value": F.when(is_cold, F.col("value")),
        }
    )
    value_id = F.coalesce("hot_name", _rank_based_id())
    return bucketed_df.select("doc_id", "last", "position", value_id.alias("name"))


def _pair_adjacent_ids(block_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids into the next level's blocks, padding odd counts with the unused id 0."""

    def get_id_at(parity: int) -> Column:
        return F.sum(
            F.when(F.col("position") % 2 == parity, F.col("name")).otherwise(0)
        )

    return block_ids.groupBy(
        "doc_id",
        (F.col("last") == 0).alias("whole"),
        F.shiftright("last", 1).alias("last"),
        F.shiftright("position", 1).alias("position"),
    ).agg(
        F.struct(get_id_at(0).alias("left"), get_id_at(1).alias("right")).alias("value")
    )


def _hash_to_run(*columns: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - RUN_BITS)


def _rank_based_id() -> Column:
    rank = F.dense_rank().over(Window.partitionBy("run").orderBy("value"))
    return F.shiftleft("run", RANK_BITS) + rank
