"""Tests for the tables that queries write as side outputs, read back with a plain Parquet reader."""

import pytest

from anteroom import Site
from anteroom.functions.scores import nan_as_null
from anteroom.operators.stages import STORES
from anteroom.plans import community, edits, edits_sql, histories, stages
from anteroom.rules import KEY, SCORES, VERSION_KEY
from tests.support import to_multiset, rows_in, run_sql


@pytest.fixture(scope="module")
def site(spark, hostile_folder):
    return Site(spark, hostile_folder)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: nan_as_null(
        spark.read.parquet(str(tmp_path / "run-000000" / name))
    )


def test_new_versions_are_appended_to_stored_history(spark, site, tmp_path, stored):
    added = edits.append_versions(spark, site.folder, tmp_path)
    columns = [*VERSION_KEY, "title", *SCORES]
    before = nan_as_null(site.table("revisions"))
    assert rows_in(stored("history"), *columns) == rows_in(before, *columns) + rows_in(
        added, *columns
    )


def test_updated_versions_replace_rows_in_stored_history(spark, site, tmp_path, stored):
    updated = edits.update_versions(spark, site.folder, tmp_path)
    columns = [*VERSION_KEY, "body", "last_edited"]
    unchanged = site.table("revisions").join(updated, VERSION_KEY, "left_anti")
    assert rows_in(stored("history"), *columns) == rows_in(
        unchanged, *columns
    ) + rows_in(updated, *columns)


def test_published_versions_are_stored_in_live_table(spark, site, tmp_path, stored):
    published = stages.publish_staged_versions(spark, site.folder, tmp_path).drop(
        "change"
    )
    assert stored("live").columns == site.table("live_copies").columns
    assert rows_in(stored("live"), *published.columns) == rows_in(published)


def test_rejected_versioned_commands_are_stored_with_reason(
    spark, site, hostile_folder, tmp_path, stored
):
    edits.apply_versioned_commands(spark, site.folder, tmp_path)
    _, outcomes = run_sql(edits_sql.VERSIONED_COMMAND_OUTCOMES, hostile_folder)
    assert rows_in(stored("refused"), "seq", "outcome") == to_multiset(
        (r[0], r[3]) for r in outcomes if r[3] != "applied"
    )


def test_banned_authors_records_are_stored_as_spam(spark, data_dir, tmp_path, stored):
    site = Site(spark, data_dir / "sf0.01")
    banned_authors = (
        community.ban_spam_authors(spark, site.folder, tmp_path)
        .select("author_id")
        .distinct()
    )
    banned_author_records = site.types.classify(
        stored("records").join(banned_authors, "author_id")
    )
    assert set(rows_in(banned_author_records, "state")) == {("spam",)}
    tables = site.table("submissions"), stored("records")
    before, after = (df.join(banned_authors, "author_id", "left_anti") for df in tables)
    assert rows_in(after, *KEY, *SCORES) == rows_in(nan_as_null(before), *KEY, *SCORES)


def test_cascade_delete_removes_reply_trees_from_stored_records(
    spark, site, tmp_path, stored
):
    deleted = community.cascade_delete_replies(spark, site.folder, tmp_path)
    assert rows_in(stored("records"), "id") + rows_in(deleted, "id") == rows_in(
        site.table("submissions"), "id"
    )


def test_purge_removes_old_spam_from_stored_tables(spark, site, tmp_path, stored):
    purged = histories.purge_old_spam(spark, site.folder, tmp_path)
    removed_counts = dict(purged.groupBy("source").sum("rows_removed").collect())
    for source, name in (("submissions", "records"), ("revisions", "history")):
        assert (
            stored(name).count() == site.table(source).count() - removed_counts[source]
        )
    stage_fallbacks = purged.dropna(subset="stage_version")
    assert rows_in(stage_fallbacks, *KEY, "stage_version") <= rows_in(
        stored("stage"), *VERSION_KEY
    )
    assert rows_in(stored("live"), *VERSION_KEY) <= rows_in(
        stored("history"), *VERSION_KEY
    )


def test_subtype_stores_preserve_all_columns_and_match_base_table_versions(
    spark, data_dir, tmp_path, stored
):
    site = Site(spark, data_dir / "sf0.001")
    stages.reconcile_subtype_stages(spark, site.folder, tmp_path)
    for store in STORES:
        reviews = stored(f"review_{store}")
        listings = stored(f"listing_{store}")
        assert stored(store).columns == site.table("revisions").columns
        assert rows_in(reviews, *VERSION_KEY) == rows_in(
            stored(store).filter("item_type LIKE '%Review'"), *VERSION_KEY
        )
        assert rows_in(listings, *VERSION_KEY) < rows_in(stored(store), *VERSION_KEY)
        assert rows_in(reviews) < rows_in(site.table("review_details"))
        assert rows_in(listings) < rows_in(site.table("listing_details"))
