"""Tests that each streaming job matches its batch equivalent despite restarts, crashes and duplicate files."""

import itertools
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfline import schemas
from shelfline.operators.dedupe import get_earliest_records
from shelfline.queries import cleaning_sql, warehouse_sql
from shelfline.sources.parquet import read_table, table_path
from shelfline.sources.versions import VersionedTables
from shelfline.streaming import catalog, edits, ingest, progress
from tests import plain_python as plain
from tests.building import make_arrow_table, edit, make_payload, get_physical_plan
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
    collect_sorted_tuples,
)


class LandingZone:
    """A streaming source directory that receives a table's rows as one Parquet file per batch."""

    def __init__(self, parent_dir: Path, table: str) -> None:
        self.path = str(parent_dir / "landing")
        self._schema = schemas.TABLES[table]
        self._clock = itertools.count(1_700_000_000)
        os.mkdir(self.path)

    def deliver(self, *batches: list[dict]) -> None:
        for rows, timestamp in zip(batches, self._clock):
            pq.write_table(
                make_arrow_table(self._schema, rows), f"{self.path}/{timestamp}.parquet"
            )
            os.utime(f"{self.path}/{timestamp}.parquet", (timestamp, timestamp))


@pytest.fixture
def crashing(monkeypatch):
    """Return a helper that runs a stream and crashes it after a batch is committed but before it is checkpointed."""

    def run_with_crash(run_stream) -> None:
        original_commit = VersionedTables.commit

        def commit_then_fail(*args, **kwargs):
            original_commit(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTables, "commit", commit_then_fail)
            run_stream()

    return run_with_crash


def test_ingests_each_product_exactly_once(spark, odd_dir, tmp_path, out, crashing):
    def run_stream():
        return ingest.resume_ingest(spark, landing.path, out, files_per_batch=1)

    rows = sorted(read_table_rows(odd_dir, "sightings"), key=lambda row: row["seq"])
    landing = LandingZone(tmp_path, "sightings")
    landing.deliver(rows[:40], rows[40:90])
    initial_product_keys = {(row["source"], row["product_id"]) for row in rows[:90]}
    assert run_stream().summary == {
        "batches": 2,
        "added_products": len(initial_product_keys),
    }

    landing.deliver(rows[90:], rows[40:90])
    crashing(run_stream)
    assert collect_sorted_tuples(run_stream().rows) == collect_sorted_tuples(
        get_earliest_records(read_table(spark, odd_dir, "sightings"))
    )
    assert run_stream().summary == {"batches": 0, "added_products": 0}


def test_streaming_catalog_matches_batch_catalog(
    spark, odd_dir, tmp_path, out, crashing
):
    def run_stream():
        return catalog.stream_clean_catalog(
            spark, landing.path, table_path(odd_dir, "category_rules"), out, 1
        )

    rows = read_table_rows(odd_dir, "raw_catalog")
    landing = LandingZone(tmp_path, "raw_catalog")
    landing.deliver(rows[400:], rows[:100])
    crashing(run_stream)
    assert not catalog.read_catalog(spark, out).isEmpty()
    landing.deliver(rows[100:400], rows[400:])
    assert_matches_sql(run_stream().rows, odd_dir, cleaning_sql.CLEAN_CATALOG)


def test_out_of_order_edits_match_batch_result(spark, odd_dir, tmp_path, out, crashing):
    def run_stream():
        return edits.stream_row_edits(
            spark, landing.path, odd_dir, out, files_per_batch=1
        )

    rows = sorted(
        read_table_rows(odd_dir, "row_edits"), key=lambda row: -row["edit_id"]
    )
    landing = LandingZone(tmp_path, "row_edits")
    landing.deliver(rows[:150])
    assert not run_stream().rows.isEmpty()
    landing.deliver(rows[100:300], rows[300:])
    crashing(run_stream)
    products_df = run_stream().rows

    assert_matches_sql(products_df.drop("id"), odd_dir, warehouse_sql.EDITED_PRODUCTS)
    id_pairs = collect_sorted_tuples(products_df, "old_id", "id")
    max_existing_id = max(row["id"] for row in read_table_rows(odd_dir, "products"))
    assert len({new_id for _, new_id in id_pairs}) == len(id_pairs)
    assert all(
        new_id > max_existing_id if old_id is None else new_id == old_id
        for old_id, new_id in id_pairs
    )

    rejected_edits_sql = f"""
        SELECT edit_id FROM row_edits WHERE target_table = 'products' AND edit_kind <> 'delete'
        EXCEPT SELECT edit_id FROM {warehouse_sql.accepted_edits("insert")}
        EXCEPT SELECT edit_id FROM {warehouse_sql.accepted_edits("update")}"""
    assert_matches_sql(
        edits.read_refused_edits(spark, out).select("edit_id"),
        odd_dir,
        rejected_edits_sql,
    )


def test_late_and_duplicate_responses_are_counted_once_by_event_hour(
    spark, odd_dir, tmp_path, out, crashing
):
    def run_stream():
        return progress.stream_crawl_progress(
            spark, landing.path, out, files_per_batch=1
        )

    rows = sorted(
        read_table_rows(odd_dir, "payloads"),
        key=lambda row: row["fetched_at"],
        reverse=True,
    )
    landing = LandingZone(tmp_path, "payloads")
    landing.deliver(rows[:120])
    assert not run_stream().rows.isEmpty()
    landing.deliver(rows[100:250], rows[250:] + rows[:30])
    crashing(run_stream)

    hourly_metrics = {}
    for row in plain.deduplicate_by(rows, "payload_id"):
        body, is_markup = row["body"] or "", row["kind"] in ("sitemap", "product_page")
        failed = not body or (
            not is_markup and plain.parse_json(body) is plain.INVALID_JSON
        )
        key = (
            row["fetched_at"].replace(minute=0, microsecond=0, tzinfo=None),
            row["source"],
            row["kind"],
        )
        hourly_metrics[key] = [
            sum(pair)
            for pair in zip(hourly_metrics.get(key, (0, 0, 0)), (1, failed, len(body)))
        ]
    assert_same_rows(
        collect_sorted_tuples(run_stream().rows),
        [(*key, *metrics) for key, metrics in hourly_metrics.items()],
    )


def test_inserts_with_extreme_edit_ids_get_sequential_ids(
    spark, empty_dir, tmp_path, out
):
    landing = LandingZone(tmp_path, "row_edits")
    large_id_edit = edit(2**62 + 1, "insert", name="Kem")
    landing.deliver(
        [large_id_edit], [large_id_edit, edit(-(2**63), "insert", name="Son")]
    )
    products_df, _ = edits.stream_row_edits(
        spark, landing.path, empty_dir, out, files_per_batch=1
    )
    assert collect_sorted_tuples(products_df, "id", "name") == [(1, "Kem"), (2, "Son")]


def sightings(*product_ids: str | None) -> list[dict]:
    return [
        {"seq": seq, "source": "shop_a", "product_id": product_id}
        for seq, product_id in enumerate(product_ids)
    ]


def test_small_batch_prunes_stored_key_scan(spark, make, out):
    store = ingest.open_store(spark, out, key_buckets=10)
    store.commit(
        append={
            "keys": spark.range(50_000).selectExpr(
                "to_json(array('shop_a', string(2 * id))) as key"
            )
        }
    )
    batch_df = make(
        schemas.SIGHTING, *sightings("4242", *map(str, range(1, 100_000, 500)))
    )
    (keys_df,) = ingest.get_candidate_keys(batch_df, store)
    assert keys_df.collect() == [('["shop_a","4242"]',)]
    scan = keys_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 6000


def test_stored_keys_are_not_shuffled(
    spark, at_scale, make, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(ingest, "MAX_PROBES", 3)
    landing = LandingZone(tmp_path, "sightings")
    landing.deliver(sightings("1", None), sightings("2"))
    ingest.resume_ingest(spark, landing.path, out, files_per_batch=1, key_buckets=3)
    unseen_df = ingest.get_unseen_products(
        make(schemas.SIGHTING, *sightings("1", "2", "3", None)),
        ingest.open_store(spark, out),
    )
    plan = get_physical_plan(unseen_df)
    assert (
        plan.count("Bucketed: true") == 2
        and plan.count("Exchange hashpartitioning(key") == 1
    )
    assert collect_sorted_tuples(unseen_df, "product_id") == [("3",)]


def test_late_payload_reads_only_its_id_block_partition(spark, make, tmp_path, out):
    landing = LandingZone(tmp_path, "payloads")
    block_size = 2**20
    landing.deliver(
        [
            make_payload(block_index * block_size, "listing", {})
            for block_index in range(4)
        ]
    )
    progress.stream_crawl_progress(spark, landing.path, out)
    for path in Path(out).rglob("block=[12]/*.parquet"):
        path.write_text(
            "damage made up for the test, which would fail any read of this block"
        )
    batch_df = make(
        "payload_id long", (0,), (1,), (3 * block_size,), (3 * block_size + 1,)
    )
    assert collect_sorted_tuples(
        progress.get_uncounted_responses(batch_df, out), "payload_id"
    ) == [(1,), (3 * block_size + 1,)]
