"""Tests for reading the account registry. All documents, including malformed ones, are synthetic."""

from cloudspend.sources.registry import (
    build_membership_intervals,
    read_documents,
    get_registered_accounts,
    with_entries,
)
from cloudspend.storage import tables
from tests.building import ANN, BOB, at, document, values, versions
from tests.messy import BAD_DOCUMENTS


def test_account_in_two_ous_is_listed_twice(spark):
    versions_df = versions(
        spark, document(old=[BOB]), document(shop=[ANN], lab=[ANN, BOB], empty=[])
    )
    assert values(get_registered_accounts(versions_df), "ou", "account_id") == [
        ("lab", ANN),
        ("lab", BOB),
        ("shop", ANN),
    ]


def test_duplicate_json_key_uses_last_value(spark):
    raw_json = (
        '{"a": {"1": 5}, "b": {"2": null, "3": "r", "2": "new"}, "a": {"4": "s"}}'
    )
    assert values(get_registered_accounts(versions(spark, raw_json))) == [
        ("a", "4", "s"),
        ("b", "2", "new"),
        ("b", "3", "r"),
    ]


def test_only_last_value_of_duplicate_ou_must_be_an_object(spark):
    valid_doc = '{"a": 5, "a": {"1": "\\"{r"}}'
    invalid_doc = '{"a": {"1": "r"}, "a": 5}'
    assert values(get_registered_accounts(versions(spark, valid_doc))) == [
        ("a", "1", '"{r')
    ]
    assert values(get_registered_accounts(versions(spark, invalid_doc))) == []


def test_only_objects_of_objects_of_strings_are_well_formed(spark):
    parsed_df = with_entries(versions(spark, "{}", '{"a": {}}', *BAD_DOCUMENTS))
    assert values(parsed_df.filter("entries IS NOT NULL"), "role_map") == [
        '{"a": {}}',
        "{}",
    ]


def test_membership_intervals_track_moved_and_readded_accounts(spark):
    shop_doc = document(shop=[ANN])
    new_role_doc = shop_doc.replace("role", "other role")
    versions_df = versions(
        spark,
        shop_doc,
        shop_doc,
        new_role_doc,
        "[",
        document(lab=[ANN]),
        "{}",
        shop_doc,
    )
    assert values(
        build_membership_intervals(versions_df), "valid_from", "valid_to", "ou"
    ) == [
        (at("2024-01-01"), at("2024-01-05"), "shop"),
        (at("2024-01-05"), at("2024-01-06"), "lab"),
        (at("2024-01-07"), None, "shop"),
    ]


def test_reads_registry_from_plain_json_files(spark, tmp_path):
    (tmp_path / "one.json").write_text(document(shop=[ANN]) + "\n")
    (tmp_path / "two.json").write_text(document(lab=[BOB]))
    accounts_df = get_registered_accounts(read_documents(spark, str(tmp_path)))
    assert values(accounts_df, "ou", "account_id") == [("lab", BOB), ("shop", ANN)]
