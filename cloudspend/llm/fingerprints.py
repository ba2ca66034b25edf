"""I-Match fingerprints with randomized lexicons, using only DataFrame functions.

Very common and very rare terms carry little information. The lexicon holds the terms in between,
and a document's signature is the hash of its sorted distinct lexicon terms (Chowdhury et al.,
2002). Changing one term changes that hash, so additional signatures are computed over random
subsets of the lexicon (Kolcz et al., 2004). The subsets here range from the whole lexicon to a
small fraction of it: large ones tolerate only minor edits, while small ones also tolerate heavy
edits, so the matching signatures indicate how similar two texts are. A text with too few in-band
terms is padded with its other terms, so every text with at least one term has a fingerprint.
"""

from collections.abc import Callable, Sequence
from math import log
from random import Random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudspend.llm.corpus import select_texts
from cloudspend.llm.steps import stored_steps
from cloudspend.storage.scratch import materialize

TERM_PATTERN = r"[\p{L}\p{N}]+"

# Terms that occur in 0.1% to 10% of the distinct texts.
IDF_BAND = (log(10), log(1000))

# Signatures use at least MIN_TERMS of a text's terms, or half of them if that is fewer, and always
# at least MIN_SHARE of them.
MIN_TERMS = 16
MIN_SHARE = 0.25

# Number of subsets at each size: the whole lexicon, a random half, a quarter, and so on.
SUBSET_COUNTS = (1, 2, 2, 3, 6, 8, 10, 8, 8, 4, 4)

# Broadcast threshold, equal to 16 MB of term ids. Larger lexicons use a shuffle join.
BROADCAST_TERMS = 2_000_000


def build_lexicon(
    documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the ``term`` ids that are not too rare, with ``in_band`` false for too common ones.

    The band is an inclusive range of inverse document frequency: ln(texts / texts with the term).
    Texts with the same term set count once, including empty ones. Near duplicates count
    separately, so a large cluster of them inflates the frequency of its own terms. A term is
    therefore too common only if it remains so after excluding texts made mostly of common terms.

    Terms are lowercased runs of letters and digits, and their ids are 64-bit hashes.
    """
    min_idf, max_idf = idf_band
    doc_terms = select_texts(documents).select(
        "doc_id", F.sort_array(_extract_term_ids()).alias("terms")
    )
    with stored_steps(documents.sparkSession) as stage:
        distinct_docs = stage(
            doc_terms.groupBy("terms").agg(F.min("doc_id").alias("doc_id"))
        )
        n_texts = distinct_docs.count()
        terms = distinct_docs.withColumn("n_terms", F.size("terms")).select(
            "doc_id", "n_terms", F.explode("terms").alias("term")
        )
        idf = F.log(F.lit(n_texts) / F.col("count"))
        counts = stage(terms.groupBy("term").count().filter(idf <= max_idf))
        common_terms = _broadcast_if_small(counts.filter(idf < min_idf).select("term"))
        excluded_docs = stage(
            terms.join(common_terms, "term")
            .groupBy("doc_id", "n_terms")
            .agg(F.collect_list("term").alias("terms"))
            .filter(2 * F.size("terms") > F.col("n_terms"))
        )
        excluded_counts = (
            excluded_docs.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
        )
        adjusted_count = F.col("count") - F.coalesce("in_crowd", F.lit(0))
        adjusted_idf = F.log(
            F.try_divide(F.lit(n_texts - excluded_docs.count()), adjusted_count)
        )
        in_band = (idf >= min_idf) | (adjusted_count == 0) | (adjusted_idf >= min_idf)
        joined_counts = counts.join(
            excluded_counts.toDF("term", "in_crowd"), "term", "left"
        )
        return materialize(joined_counts.select("term", in_band.alias("in_band")))


def signatures(
    documents: DataFrame,
    lexicon: DataFrame,
    subsets: Sequence[int] = SUBSET_COUNTS,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's ``signatures``: one hash per subset, null if it has no term in it.

    Equal texts have equal signatures. Only texts with no terms, such as null and empty ones, have
    all-null signatures. Long texts are not truncated. Rows with a null id are dropped, rows are
    deduplicated by id, other columns are ignored, and empty input produces empty output.
    """
    terms = select_texts(documents).select(
        "doc_id", F.explode_outer(_extract_term_ids()).alias("term")
    )
    flagged_terms = terms.join(_broadcast_if_small(lexicon), "term", "left")
    signature_terms = flagged_terms.groupBy("doc_id").agg(
        _collect_signature_terms().alias("terms")
    )
    rng = Random(seed)
    hashes = [
        _hash_subset(F.col("terms"), n_mask_bits, rng)
        for n_mask_bits, count in enumerate(subsets)
        for _ in range(count)
    ]
    empty_hash = F.xxhash64(F.array().cast("array<long>"))
    nullable_hashes = F.transform(
        F.array(*hashes), lambda value: F.when(value != empty_hash, value)
    )
    return signature_terms.select("doc_id", nullable_hashes.alias("signatures"))


def estimate_similarity(
    left: Column, right: Column, subsets: Sequence[int] = SUBSET_COUNTS
) -> Column:
    """Estimate the fraction of signature terms that two texts share, given their signatures.

    Subsets start to match once they are too small to contain a differing term, and are ignored
    once they are too small to contain any term. If they match across h halvings of the lexicon,
    about 1 in 2 ** h terms differs. Returns 1 for equal signatures and for two texts with no terms.
    """
    # The last level also represents all smaller subsets, which together would match as often.
    level_weights = [*[1] * (len(subsets) - 1), 2]
    subset_weights = F.lit(
        [weight / n for weight, n in zip(level_weights, subsets) for _ in range(n)]
    )

    def estimate_overlap(predicate: Callable[[Column, Column], Column]) -> Column:
        matches = F.zip_with(left, right, predicate)
        matched_weights = F.zip_with(
            matches, subset_weights, lambda is_match, weight: F.when(is_match, weight)
        )
        return 1 - 0.5 ** F.aggregate(
            F.array_compact(matched_weights), F.lit(0.0), lambda acc, x: acc + x
        )

    max_overlap = estimate_overlap(lambda a, b: F.coalesce(a, b).isNotNull())
    return F.coalesce(
        F.try_divide(estimate_overlap(lambda a, b: a == b), max_overlap), F.lit(1.0)
    )


def format_signatures(hashes: Column) -> Column:
    """Format signatures as colon-separated hexadecimal, with an empty string for each null."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda value: F.hex(value)), ":", "")
    )


def _extract_term_ids() -> Column:
    """Return the distinct term ids of the ``text`` column."""
    terms = F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0)
    return F.array_distinct(F.transform(terms, lambda term: F.xxhash64(term)))


def _broadcast_if_small(terms: DataFrame) -> DataFrame:
    return F.broadcast(terms) if terms.count() <= BROADCAST_TERMS else terms


def _collect_signature_terms() -> Column:
    """Collect a text's in-band terms, padded with its rare terms and then its common terms.

    Terms missing from the lexicon are rare. Only the shortfall is added, smallest id first, so
    that similar texts select similar terms and there is no discontinuity at the minimum count.
    """
    term, in_band = F.col("term"), F.col("in_band")
    band_terms, rare_terms, common_terms = (
        F.collect_list(F.when(condition, term))
        for condition in (in_band, in_band.isNull(), ~in_band)
    )
    n_terms = F.size(band_terms) + F.size(rare_terms) + F.size(common_terms)
    n_required = F.ceil(
        F.greatest(F.least(F.lit(MIN_TERMS), n_terms / 2), n_terms * MIN_SHARE)
    )
    n_missing = (n_required - F.size(band_terms)).cast("int")
    padding = F.slice(
        F.concat(F.sort_array(rare_terms), F.sort_array(common_terms)), 1, n_missing
    )
    return F.sort_array(
        F.when(n_missing > 0, F.concat(band_terms, padding)).otherwise(band_terms)
    )


def _hash_subset(terms: Column, n_mask_bits: int, rng: Random) -> Column:
    """Hash the terms whose ids match a random pattern at ``n_mask_bits`` random bit positions."""
    mask = sum(1 << bit for bit in rng.sample(range(63), n_mask_bits))
    bit_pattern = rng.getrandbits(63) & mask
    return F.xxhash64(
        F.filter(terms, lambda term: term.bitwiseAND(mask) == bit_pattern)
    )
