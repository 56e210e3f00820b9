import json
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from shelfline import schemas
from shelfline.sources import delimited, json_files, metastore, versions
from shelfline.sources.inputs import load_log
from shelfline.sources.parquet import read_table, write_parquet
from shelfline.sources.stored_reports import REPORTS
from shelfline.sources.versions import VersionedTables
from tests import odd_tables
from tests.building import read_csv_records, list_data_files, settings
from tests.comparing import assert_same_rows, collect_sorted_tuples

CSV_EDGE_CASE_TEXTS = [*odd_tables.TEXTS, "\r", "\n", '""', '\\"', "\x00", "\\N", '" ,']


def test_backslash_escapes_round_trip(spark, make, out):
    texts = [
        *CSV_EDGE_CASE_TEXTS,
        "\\",
        "\\\\",
        '\\\\"',
        '"\\',
        "\t\\",
        "\\\t",
        "a\\\nb",
        "\r\n",
    ]
    flat_df = make(
        schemas.FLAT,
        *(
            {"id": 1, "name": name, "brand_name": brand_name}
            for name in texts
            for brand_name in texts
        ),
    )
    delimited.write_flat_tsv(flat_df, out)
    assert collect_sorted_tuples(
        delimited.read_flat_tsv(spark, out)
    ) == collect_sorted_tuples(flat_df)


def test_reads_tsv_written_with_spark_default_options(spark, make, out):
    names = ['Son 5" đỏ', "a\tb", "c:\\d", 'e\\"f', "g\nh", '"']
    flat_df = make(
        schemas.FLAT,
        *({"id": n, "name": name, "price": 12_000_000} for n, name in enumerate(names)),
    )
    flat_df.withColumn("price", col("price").cast("double")).coalesce(1).write.csv(
        out, sep="\t"
    )
    assert collect_sorted_tuples(
        delimited.read_flat_tsv(spark, out)
    ) == collect_sorted_tuples(flat_df)


@pytest.mark.parametrize("escape", [delimited.BACKSLASH, delimited.QUOTE])
@pytest.mark.parametrize(
    "damaged",
    [['2\t"open'], ['2\t"open', '3\t"again'], ['2\t"open', '3\t"shut"', '4\t5"']],
)
def test_unbalanced_quote_raises(spark, tmp_path, escape, damaged):
    # The malformed lines are synthetic test data.
    (tmp_path / "flat.tsv").write_text(
        "\n".join(['1\t"two\nlines"', *damaged, "9\tlast"])
    )
    with pytest.raises(ValueError, match="flat.tsv has an unbalanced quote"):
        delimited.read_flat_tsv(spark, str(tmp_path), escape=escape)


def test_preserves_leading_bom_character_in_first_value(spark, make, out):
    df = make("label string, total long", ("\N{BYTE ORDER MARK}Môi", 1))
    delimited.write_delimited(df, out, header=False)
    assert collect_sorted_tuples(
        delimited.read_delimited(spark, out, df.schema, ",", header=False)
    ) == collect_sorted_tuples(df)


def test_truncated_export_or_envelope_raises_with_file_name(spark, tmp_path):
    # Both files are synthetic and truncated to simulate a crash during the write.
    (tmp_path / "shop_a_1.json").write_text('[{"product_id": 1}, {"product_id": 2')
    (tmp_path / "capture.json").write_text('{"source": "a", "records": [{"url": "/"}')
    with pytest.raises(ValueError, match="shop_a_1.json is cut off"):
        json_files.read_latest_export(spark, str(tmp_path), "shop_a")
    with pytest.raises(ValueError, match="capture.json is cut off"):
        json_files.read_capture_exports(spark, f"{tmp_path}/capture.json")


def test_log_without_seq_is_ordered_by_file_and_position(spark, tmp_path):
    for file_name, prices in (("1.jsonl", range(3)), ("2.jsonl", range(3, 400))):
        (tmp_path / file_name).write_text(
            "".join(json.dumps({"price": price}) + "\n" for price in prices)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert [
            price
            for _, price in collect_sorted_tuples(
                load_log(spark, str(tmp_path)), "seq", "price"
            )
        ] == list(range(400))


@pytest.mark.parametrize(("delimiter", "header"), [(",", True), ("\t", False)])
def test_delimited_text_round_trips(spark, make, out, delimiter, header):
    df = make(
        "a string, b string",
        *((a, b) for a in CSV_EDGE_CASE_TEXTS for b in CSV_EDGE_CASE_TEXTS),
    )
    delimited.write_delimited(df, out, delimiter, header)
    assert collect_sorted_tuples(
        delimited.read_delimited(spark, out, df.schema, delimiter, header)
    ) == collect_sorted_tuples(df)
    python_records = [
        record for record in read_csv_records(out, delimiter) if record != ["a", "b"]
    ]
    assert sorted(python_records) == sorted(
        [a or "", b or ""] for a, b in collect_sorted_tuples(df)
    )


def test_write_parquet_splits_only_skewed_partition_into_multiple_files(spark, out):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "xxhash64(id) as value", "if(id % 100 = 0, 2, 1) as key"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k"}):
        write_parquet(df, out, "key")
    assert (
        len(list_data_files(f"{out}/key=1")) > 3
        and len(list_data_files(f"{out}/key=2")) == 1
    )


def test_reads_spreadsheet_export_with_or_without_bom(spark, tmp_path):
    text = 'name,price\r\n"Son ""Lụa"", đỏ",5\r\n"",\r\n'
    (tmp_path / "marked.csv").write_bytes(text.encode("utf-8-sig"))
    (tmp_path / "plain.csv").write_bytes(text.replace("\r", "").encode())
    df = delimited.read_catalog_csv(
        spark, str(tmp_path), schemas.struct(name=schemas.STRING, price=schemas.LONG)
    )
    assert collect_sorted_tuples(df) == [(None, None)] * 2 + [('Son "Lụa", đỏ', 5)] * 2


def test_read_export_csv_maps_columns_by_name_and_preserves_file_order(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "price,extra,name\n007,x,first\n,x,second\n", encoding="utf-8-sig"
    )
    (tmp_path / "2.csv").write_text(
        "price,extra,name\n1e3,a much larger file is read first,third\n"
    )
    df = delimited.read_export_csv(spark, str(tmp_path))
    assert df.columns == schemas.RAW_CATALOG.names
    ordered_rows = [
        row[1:] for row in collect_sorted_tuples(df, "row_no", "name", "price", "brand")
    ]
    assert ordered_rows == [
        ("first", "007", None),
        ("second", None, None),
        ("third", "1e3", None),
    ]


def test_unquoted_tsv_preserves_quotes_and_tolerates_malformed_lines(spark, tmp_path):
    lines = [
        '1\t"open \\\t a \tc\tb\t1500.0\t2.5\t7',
        "2\t\t\t\t\tn/a",
        "x",
        "3\t\t\t\t\t1.25E7\t\t\textra",
    ]
    (tmp_path / "flat.tsv").write_text("\n".join(lines))
    assert collect_sorted_tuples(
        delimited.read_flat_tsv(spark, str(tmp_path), layout=8, quoted=False)
    ) == [
        (None,) * 8,
        (1, '"open \\', " a ", "c", "b", 1500, 2.5, 7),
        (2, *(None,) * 7),
        (3, None, None, None, None, 12_500_000, None, None),
    ]


def test_flat_tsv_round_trips(spark, make, odd_dir, out):
    flat_df = read_table(spark, odd_dir, "flat_products").union(
        make(schemas.FLAT, {"id": -1, "price": 2**63 - 1})
    )
    delimited.write_flat_tsv(flat_df, out)
    assert_same_rows(
        collect_sorted_tuples(delimited.read_flat_tsv(spark, out)),
        collect_sorted_tuples(flat_df),
    )


def test_skips_truncated_lines_blank_lines_and_missing_logs(spark, tmp_path):
    # Synthetic log with the kind of corruption that a crash leaves behind.
    lines = [
        '{"seq": 1, "name": "", "tags": []}',
        "",
        '{"seq": 2, "name": "torn"',
        " ",
        '{"seq": 3}',
    ]
    (tmp_path / "job.jsonl").write_text("\n".join(lines))
    df = json_files.read_json_lines(
        spark, [str(tmp_path / "job.jsonl"), str(tmp_path / "missing")]
    )
    assert collect_sorted_tuples(df, "seq", "name", "tags") == [
        (1, "", []),
        (3, None, None),
    ]
    assert df.count() == 2


def test_keeps_records_with_mismatched_types(spark, tmp_path):
    record = {
        "product_id": 7,
        "price": "ask us",
        "star_breakdown": {"5": 12, "4": 0},
        "deal": {"slot": 1},
        "extra": 1,
    }
    (tmp_path / "job.jsonl").write_text(json.dumps(record))
    (tmp_path / "shop_a_1.json").write_text(json.dumps([record], indent=2))
    for df in (
        json_files.read_json_lines(spark, [f"{tmp_path}/job.jsonl"]),
        json_files.read_latest_export(spark, str(tmp_path), "shop_a"),
    ):
        (row,) = df.collect()
        assert (row.product_id, row.price, dict(row.star_breakdown)) == (
            "7",
            None,
            {5: 12, 4: 0},
        )
        assert json.loads(row.deal) == record["deal"]


def test_json_lines_round_trip(spark, odd_dir, out):
    sightings_df = read_table(spark, odd_dir, "sightings")
    json_files.write_json_lines(sightings_df, out)
    assert collect_sorted_tuples(
        json_files.read_json_lines(spark, [out])
    ) == collect_sorted_tuples(sightings_df)


def test_writing_export_preserves_other_exports_in_folder(spark, make, out):
    for seq, dataset in enumerate(["shop_a_1", "shop_a_2", "shop_a_2"]):
        json_files.write_json_arrays(
            make(schemas.SIGHTING, {"seq": seq, "dataset": dataset}), out
        )
    assert list(json_files.list_exports(spark, out)) == ["shop_a_1", "shop_a_2"]
    assert collect_sorted_tuples(
        json_files.read_latest_export(spark, out, "shop_a"), "seq"
    ) == [(2,)]


def test_large_export_is_split_into_multiple_json_arrays(spark, at_scale, odd_dir, out):
    sightings_df = read_table(spark, odd_dir, "sightings").withColumn(
        "dataset", lit("shop_a_1")
    )
    json_files.write_json_arrays(sightings_df, out, max_bytes=30_000)
    arrays = [json.loads(path.read_bytes()) for path in list_data_files(out)]
    assert len(arrays) > 5 and sum(map(len, arrays)) == sightings_df.count()
    assert max(path.stat().st_size for path in list_data_files(out)) < 36_000
    assert collect_sorted_tuples(
        json_files.read_latest_export(spark, out, "shop_a")
    ) == collect_sorted_tuples(sightings_df)


def test_latest_export_is_selected_by_lexicographic_name_order(spark, tmp_path):
    for name in ("shop_a_9", "shop_a_10", "shop_ab_99"):
        (tmp_path / f"{name}.json").write_text(
            json.dumps([{"name": name, "product_id": 7}], indent=2)
        )
    latest_df = json_files.read_latest_export(spark, str(tmp_path), "shop_a")
    assert collect_sorted_tuples(latest_df, "dataset", "name", "product_id") == [
        ("shop_a_9", "shop_a_9", "7")
    ]
    assert json_files.read_latest_export(spark, str(tmp_path), "shop_b").isEmpty()


def test_capture_envelope_schema_is_unchanged_when_export_is_split(
    spark, at_scale, odd_dir, tmp_path
):
    log_df = read_table(spark, odd_dir, "capture_log")
    json_files.write_capture_exports(log_df, f"{tmp_path}/whole")
    envelopes = [
        json.loads(path.read_bytes())
        for path in list_data_files(tmp_path / "whole")
        if path.stat().st_size
    ]
    expected_totals = collect_sorted_tuples(log_df.groupBy("export_name").count())
    assert (
        sorted((envelope["source"], envelope["total"]) for envelope in envelopes)
        == expected_totals
    )
    assert all(
        list(envelope) == ["exportedAt", "source", "total", "offset", "records"]
        for envelope in envelopes
    )

    json_files.write_capture_exports(log_df, f"{tmp_path}/split", max_bytes=20_000)
    assert len(list_data_files(tmp_path / "split")) > 2 * len(envelopes)
    unsplit_df, split_df = (
        json_files.read_capture_exports(spark, f"{tmp_path}/{name}")
        for name in ("whole", "split")
    )
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(unsplit_df)


@pytest.mark.parametrize("name", REPORTS)
def test_registered_report_schema_matches_computed_schema(make, name):
    assert (
        REPORTS[name].compute(make(schemas.FLAT)).schema.simpleString()
        == REPORTS[name].schema.simpleString()
    )


def test_register_external_table_does_not_drop_managed_table(spark, tmp_path):
    metastore.create_database(spark, "guarded", f"{tmp_path}/it's here")
    managed_df = metastore.save_table(spark.range(3), "guarded", "numbers")
    with pytest.raises(ValueError, match="not an external table"):
        metastore.register_external_table(
            spark, "guarded", "numbers", managed_df.schema, str(tmp_path)
        )
    assert spark.table("guarded.numbers").count() == 3


def test_multi_table_commit_is_atomic(spark, out):
    def open_tables() -> VersionedTables:
        return VersionedTables(
            spark, out, dict.fromkeys("ab", schemas.struct(id=schemas.LONG))
        )

    def get_row_counts(tables: VersionedTables) -> list[int]:
        return [df.count() for df in tables.read().values()]

    assert get_row_counts(open_tables()) == [0, 0]
    open_tables().commit(replace={"a": spark.range(1), "b": spark.range(2)})
    stale_snapshot = open_tables()
    with pytest.raises(PySparkException):
        open_tables().commit(
            replace={
                "a": spark.range(5),
                "b": spark.range(5).selectExpr("id div 0 as id"),
            }
        )
    assert get_row_counts(open_tables()) == [1, 2]

    open_tables().commit(replace={"a": spark.range(5)}, append={"b": spark.range(5)})
    assert get_row_counts(open_tables()) == [5, 7] and get_row_counts(
        stale_snapshot
    ) == [1, 2]
    with pytest.raises(FileExistsError):
        stale_snapshot.commit(append={"a": spark.range(1)})


def test_compaction_merges_recent_parts_and_skips_large_part(spark, out, monkeypatch):
    monkeypatch.setattr(versions, "MAX_PARTS", 3)
    tables = VersionedTables(spark, out, {"ids": schemas.struct(id=schemas.LONG)})
    large_part_files = tables.commit(append={"ids": spark.range(-50_000, 0)})[
        "ids"
    ].inputFiles()
    for _ in range(3):
        tables.commit(append={"ids": spark.range(5)})
        tables.compact("ids", lambda df: df.distinct())
    ids_df = tables.read()["ids"]
    assert (
        tables.parts("ids") == 2
        and ids_df.count() == 50_005
        and set(large_part_files) < set(ids_df.inputFiles())
    )
