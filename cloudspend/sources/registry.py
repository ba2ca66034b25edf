"""Parse the account registry: JSON documents of the form ``{ou: {account_id: role_arn}}``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloudspend.functions.documents import deduplicate_json_members, with_document
from cloudspend.operators.spans import build_value_intervals
from cloudspend.schemas import ACCOUNT_KEY, REGISTRY_VERSIONS
from cloudspend.storage.scratch import materialize

# Members are parsed as strings, since only the last value of a duplicate key needs a valid type.
# Every string in the document is prefixed first to distinguish it from other JSON types.
MEMBERS_TYPE = "map<string, string>"
STRING_PREFIX = "="
JSON_STRING_PATTERN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files as registry versions, treating each as its own single-version deployment."""
    file_id = F.xxhash64("_metadata.file_path")
    return spark.read.text(path, wholetext=True).select(
        file_id.alias("version_id"),
        file_id.alias("deployment_id"),
        F.col("_metadata.file_modification_time").alias("applied_at"),
        F.col("value").alias("role_map"),
    )


def with_entries(versions_df: DataFrame) -> DataFrame:
    """Add ``entries``, an array of (ou, account_id, role_arn); null for a malformed document.

    A well-formed document is a single complete JSON object whose values are objects with string
    values. For duplicate keys, the last value is used.
    """

    def parse_ou(member: Column) -> Column:
        json_object = F.when(member["value"].startswith("{"), member["value"])
        accounts = F.from_json(json_object, MEMBERS_TYPE)
        return F.struct(
            _strip_string_prefix(member["key"]).alias("ou"), accounts.alias("accounts")
        )

    def build_entries(org_unit: Column) -> Column:
        return F.transform(
            deduplicate_json_members(org_unit["accounts"]),
            lambda account: F.struct(
                org_unit["ou"],
                _strip_string_prefix(account["key"]).alias("account_id"),
                _strip_string_prefix(account["value"]).alias("role_arn"),
            ),
        )

    all_roles_are_strings = F.forall(
        "entries", lambda entry: entry["role_arn"].isNotNull()
    )
    prefixed_json = F.regexp_replace(
        "role_map", JSON_STRING_PATTERN, f'"{STRING_PREFIX}$1'
    )
    org_units = F.transform(deduplicate_json_members(F.col("document")), parse_ou)
    return (
        versions_df.withColumn("marked", prefixed_json)
        .transform(with_document, "document", F.col("marked"), MEMBERS_TYPE)
        .withColumn("entries", F.flatten(F.transform(org_units, build_entries)))
        .withColumn("entries", F.when(all_roles_are_strings, F.col("entries")))
        .drop("marked", "document")
    )


def get_current_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version for each deployment, with its parsed ``entries``."""
    latest_version = F.max(F.struct("applied_at", "version_id", "role_map")).alias(
        "newest"
    )
    return with_entries(
        versions_df.groupBy("deployment_id")
        .agg(latest_version)
        .select("deployment_id", "newest.*")
    )


def get_registered_accounts(versions_df: DataFrame) -> DataFrame:
    """Return one row per currently registered OU and account, with its minimum ``role_arn``.

    A deployment with a malformed document contributes no accounts. There is no fallback to an
    older version, since that could query accounts that were meant to be removed.
    """
    entries_df = get_current_versions(versions_df).select(F.inline("entries"))
    return entries_df.groupBy(*ACCOUNT_KEY).agg(F.min("role_arn").alias("role_arn"))


def find_malformed_deployments(versions_df: DataFrame) -> DataFrame:
    """Return the current versions whose documents cannot be parsed."""
    return (
        get_current_versions(versions_df)
        .filter(F.col("entries").isNull())
        .select(*REGISTRY_VERSIONS)
    )


def build_membership_intervals(versions_df: DataFrame) -> DataFrame:
    """Build ``[valid_from, valid_to)`` membership intervals per deployment, OU and account.

    Malformed versions are skipped, and ties on ``applied_at`` resolve to the last version. Most
    versions repeat the previous document, so only those that change it are exploded.
    """
    valid_versions_df = materialize(
        with_entries(versions_df)
        .filter(F.col("entries").isNotNull())
        .withColumn("digest", F.sha2("role_map", 256))
        .drop("role_map")
    )
    version_intervals_df = build_value_intervals(
        valid_versions_df,
        keys=["deployment_id"],
        at="applied_at",
        values=["digest"],
        precedence=["version_id", "digest"],
    )
    # An entry is added when its version interval starts and removed when it ends, unless the next
    # version adds it again at the same timestamp.
    events = F.array(
        F.struct(F.col("valid_from").alias("changed_at"), F.lit(True).alias("listed")),
        F.struct(F.col("valid_to").alias("changed_at"), F.lit(False).alias("listed")),
    )
    membership_key = ["deployment_id", *ACCOUNT_KEY]
    changes_df = (
        version_intervals_df.join(
            valid_versions_df.select("version_id", "entries"), "version_id"
        )
        .select("deployment_id", "valid_from", "valid_to", F.inline("entries"))
        .select(*membership_key, F.inline(events))
        .filter(F.col("changed_at").isNotNull())
    )
    intervals_df = build_value_intervals(
        changes_df, keys=membership_key, at="changed_at", values=["listed"]
    )
    return intervals_df.filter("listed").select(
        *membership_key, "valid_from", "valid_to"
    )


def _strip_string_prefix(value: Column) -> Column:
    return F.when(value.startswith(STRING_PREFIX), F.substr(value, F.lit(2)))
