"""Incremental secret scanning across file versions, with a ledger of previous scan results.

Each file version is a blob, content-addressed by the SHA-256 of its text. The ledger records the
result for each (blob, rule version) pair, including empty results. A run scans only the pairs
missing from the ledger and joins the findings back to every path that references the blob. Copies
and unchanged files are therefore scanned once, and changing a rule reruns only that rule. The
implementation uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloudspend.llm.steps import stored_steps
from cloudspend.storage.scratch import materialize

LEDGER_SCHEMA = (
    "blob_id binary, rule_version string, spans array<struct<start: long, end: long>>"
)
FINDINGS_TYPE = "array<struct<kind: string, start: long, end: long>>"

_SOURCE_COLUMNS = ["blob_id", "source"]


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that reports the leftmost non-overlapping matches of a Java regex.

    The pattern must never match the empty string. A match is dropped if its capture group
    ``secret_group`` has fewer than ``least_chars`` characters.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    least_chars: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, so that changing a rule invalidates its stored findings."""
        return sha256(repr(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        secret_group=2,
        least_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published formats of private keys, JWTs, service tokens and passwords in URLs.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    # A bare header also matches and is then dropped, so a long run of headers is scanned only once.
    SecretRule("jwt", r"eyJhbGci[\w-]{4,}+(\.[\w-]{8,}+\.[\w-]{8,}+)?", secret_group=1),
    SecretRule("service_token", r"(?:gh[opsur]_|xox[abprs]-)[A-Za-z0-9-]{24,}"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/:@]+@"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES


@dataclass(frozen=True)
class Ledger:
    """A Parquet table with one row per scanned blob and rule version. It never stores secret text.

    The table is append-only and each row is self-contained, so an interrupted run is safe to retry.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Ledger":
        """Open the ledger in ``folder``, creating it if it does not exist."""
        ledger = cls(spark, folder)
        empty_df = spark.range(0).select(
            F.lit(None).cast(f"struct<{LEDGER_SCHEMA}>").alias("row")
        )
        ledger.append(empty_df.select("row.*"))
        return ledger

    def entries(self) -> DataFrame:
        """Read all ledger entries."""
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)

    def append(self, entries: DataFrame) -> None:
        """Append scan results to the ledger."""
        entries.write.mode("append").parquet(self.folder)


def scan_for_secrets(
    versions: DataFrame,
    ledger: Ledger,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Incrementally scan the ``text`` of all versions, update the ledger, and return the findings.

    Returns, for each row of ``versions``, its ``path_columns`` (e.g. repository, path and commit)
    and ``findings``: kind, start and exclusive end in code points, ordered by start and then by
    rule order. Null and empty texts have no findings, and long texts are not truncated. Path
    columns are passed through, so null and duplicate paths are reported like any other. Other
    columns are ignored, and empty input produces empty output.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashed_versions = versions.select(
        F.struct(*path_columns).alias("path"),
        F.unhex(F.sha2(text, 256)).alias("blob_id"),
        text.alias("text"),
    )
    paths = materialize(hashed_versions.drop("text"))
    with stored_steps(versions.sparkSession) as stage:
        # Materialize so Spark knows when few blobs are pending and avoids shuffling the other texts.
        pending = stage(_find_pending_blobs(paths, ledger, rules))
        sources = hashed_versions.withColumn("source", F.xxhash64("path")).join(
            pending, _SOURCE_COLUMNS
        )
        ledger.append(_scan_blobs(sources.dropDuplicates(_SOURCE_COLUMNS), rules))
    # Materialize so AQE can split skewed join partitions when many paths share a blob.
    blob_findings = materialize(_collect_findings_by_blob(ledger, rules))
    findings = F.coalesce("findings", F.array().cast(FINDINGS_TYPE))
    return paths.join(blob_findings, "blob_id", "left").select(
        "path.*", findings.alias("findings")
    )


def _find_pending_blobs(
    paths: DataFrame, ledger: Ledger, rules: Sequence[SecretRule]
) -> DataFrame:
    """Return blobs with pending rule versions (``due``), each with one ``source`` path hash."""
    blobs = paths.groupBy("blob_id").agg(F.min(F.xxhash64("path")).alias("source"))
    scanned = (
        ledger.entries()
        .groupBy("blob_id")
        .agg(F.collect_set("rule_version").alias("seen"))
    )
    pending = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    with_pending = blobs.join(scanned, "blob_id", "left").select(
        *_SOURCE_COLUMNS, pending.alias("due")
    )
    return with_pending.filter(F.size("due") > 0)


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Apply each blob's pending rules and return the new ledger rows.

    Spark does not expose match offsets, so they are computed as a running sum of the lengths of the
    matches and the gaps between them.
    """
    scans = [
        F.when(F.array_contains("due", rule.version), _extract_matches(rule))
        for rule in rules
    ]
    scanned = blobs.select("blob_id", F.inline(F.array(*scans))).dropna(
        subset="rule_version"
    )
    matches = scanned.select(
        "blob_id", "rule_version", "least_chars", F.inline_outer("matches")
    )
    lengths = matches.select(
        "blob_id",
        "rule_version",
        "place",
        F.length("gap").alias("gap"),
        F.length("match").alias("match"),
        (F.length("secret") >= F.col("least_chars")).alias("counts"),
    )
    match_window = Window.partitionBy("blob_id", "rule_version").orderBy("place")
    with_offsets = lengths.repartition("blob_id").withColumn(
        "end", F.sum(F.col("gap") + F.col("match")).over(match_window)
    )
    span = F.struct((F.col("end") - F.col("match")).alias("start"), "end")
    spans = F.collect_list(F.when(F.col("counts"), span))
    return with_offsets.groupBy("blob_id", "rule_version").agg(spans.alias("spans"))


def _extract_matches(rule: SecretRule) -> Column:
    """Extract a rule's matches from ``text``, each with its preceding gap.

    A text with no matches is scanned only once.
    """
    pattern = F.lit(rule.pattern)
    matches = F.arrays_zip(
        F.sequence(F.lit(0), F.regexp_count("text", pattern)).alias("place"),
        F.split("text", pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
        F.regexp_extract_all("text", pattern, rule.secret_group).alias("secret"),
    )
    return F.struct(
        F.lit(rule.version).alias("rule_version"),
        F.lit(rule.least_chars).alias("least_chars"),
        F.when(F.col("text").rlike(rule.pattern), matches).alias("matches"),
    )


def _collect_findings_by_blob(ledger: Ledger, rules: Sequence[SecretRule]) -> DataFrame:
    """Aggregate the findings of the given rules per blob, omitting blobs with no findings."""
    rule_index = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    spans = ledger.entries().select(
        "blob_id", rule_index.cast("int").alias("rule"), F.inline("spans")
    )
    kinds = F.lit([rule.kind for rule in rules])
    findings = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "rule", "end"))),
        lambda span: F.struct(F.element_at(kinds, span.rule), span.start, span.end),
    )
    by_blob = spans.filter(F.col("rule") > 0).groupBy("blob_id")
    return by_blob.agg(findings.cast(FINDINGS_TYPE).alias("findings"))
