"""Tests for importing files produced by external tools. All files, including the corrupt ones, are synthetic."""

import csv
import json
import math
import random

import pytest

from shelfline import schemas
from shelfline.plans import imports
from shelfline.sources.inputs import load_star
from tests.building import get_records_read, get_shuffle_bytes_written
from tests.comparing import collect_sorted_tuples

CATALOG_CSV_HEADER = ",".join(schemas.CATALOG.names)


def record(
    name: str, brand: str = "Lụa Đỏ", price: str = "10.0", discount: str = ""
) -> str:
    return f"shop_a,{name},{brand},Môi,,{price},,,{discount},1.0,,,"


def test_every_catalog_record_is_loaded_or_rejected(spark, tmp_path, out):
    unclosed_quote_record = f"{record('"open')}\n{record('swallowed')}"
    reject_reasons = {
        unclosed_quote_record: "unclosed_quote",
        record("long", price="ask") + ",x": "field_count",
        record("priceless", brand=" ", price="ask"): "bad_number",
        record("unbranded", brand="\N{NO-BREAK SPACE}"): "blank_dimension",
    }
    first, *others = reject_reasons
    (tmp_path / "in").mkdir()
    (tmp_path / "in/1.csv").write_text(
        "\n".join(
            [CATALOG_CSV_HEADER, first, record('"two\nlines"', discount="NaN"), *others]
        )
    )
    valid_records = [
        record("a", " LUA DO ", discount="inf"),
        record("b"),
        record("", ""),
    ]
    (tmp_path / "in/2.csv").write_text(
        "\r\n".join([CATALOG_CSV_HEADER, *valid_records]), encoding="utf-8-sig"
    )

    facts_df, summary = imports.import_catalog_csv(spark, f"{tmp_path}/in", out)
    assert collect_sorted_tuples(
        facts_df, "name", "brand_name", "price", "discount_percent"
    ) == [
        ("Unknown", "Unknown", 10, 0),
        ("a", "Lụa Đỏ", 10, math.inf),
        ("b", "Lụa Đỏ", 10, 0),
        ("two\nlines", "Lụa Đỏ", 10, 0),
    ]
    assert (
        summary.items()
        > {"loaded": 4, **dict.fromkeys(reject_reasons.values(), 1)}.items()
    )
    rejected_df = imports.read_rejected(spark, summary["rejected"])
    actual = collect_sorted_tuples(
        rejected_df.selectExpr("right(file, 5)", "line_no", "text", "reason")
    )
    assert actual == [
        ("1.csv", line_no, *rejection)
        for line_no, rejection in zip((2, 6, 7, 8), reject_reasons.items())
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(spark.read.parquet(summary["files"]))
    ] == [(5, 1, 4), (3, 3, 0)]

    (tmp_path / "headless.csv").write_text(record("a"))
    with pytest.raises(ValueError, match="headless.csv lacks source"):
        imports.import_catalog_csv(spark, f"{tmp_path}/headless.csv", out)
    assert collect_sorted_tuples(load_star(spark, out)["brands"]) == [
        (1, "Lụa Đỏ"),
        (2, "Unknown"),
    ]


def test_export_import_is_idempotent_and_skips_truncated_files_until_repaired(
    spark, tmp_path, out
):
    def write_export(
        name: str, records: list[dict], csv_records: list[dict] | None = None
    ) -> None:
        (export_dir / f"{name}.json").write_text(json.dumps(records, indent=2))
        with open(
            export_dir / f"{name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            writer = csv.DictWriter(
                file, ["sku", *imports.COMPARISON_SCHEMA.names], extrasaction="ignore"
            )
            writer.writeheader()
            writer.writerows(records if csv_records is None else csv_records)

    (export_dir := tmp_path / "exports").mkdir()
    product = {
        "product_id": 7,
        "name": 'Son "đỏ"\n]}',
        "price": 5,
        "star_breakdown": {"5": 2},
    }
    blank_record = {"source": "", "name": None}
    write_export(
        "a[1]",
        [product, product, blank_record, blank_record],
        [product, product | {"price": None}, {}],
    )
    write_export("empty", [])
    for filename, truncated_bytes in (("b.json", 2), ("c.csv", 9)):
        write_export(filename[0], [blank_record, product])
        (export_dir / filename).write_bytes(
            (export_dir / filename).read_bytes()[:-truncated_bytes]
        )
    (export_dir / "d.csv").write_text(",".join(imports.COMPARISON_SCHEMA.names))

    df, summary = imports.import_crawl_exports(spark, str(export_dir), out)
    assert collect_sorted_tuples(df, "dataset", "pos", "csv_agrees") == [
        ("a[1]", pos, pos % 2 == 0) for pos in range(4)
    ]
    assert collect_sorted_tuples(df.filter("pos = 0"), "name", "star_breakdown") == [
        (product["name"], [{"star": 5, "count": 2}])
    ]
    assert [tuple(counts.values()) for counts in summary["imported"].values()] == [
        (4, 3, 2),
        (0, 0, 0),
    ]
    assert (summary["succeeded"], summary["torn"], summary["missing"]) == (
        False,
        ["b.json", "c.csv"],
        ["d.json"],
    )

    for name in "bcd":
        write_export(name, [product])
    df, summary = imports.import_crawl_exports(spark, str(export_dir), out)
    assert (
        summary["succeeded"]
        and list(summary["imported"]) == list("bcd")
        and df.count() == 7
    )
    assert imports.import_crawl_exports(spark, str(export_dir), out).rows.count() == 7


def test_export_comparison_does_not_shuffle_full_records(
    at_scale, spark, tmp_path, out
):
    rng = random.Random(0)
    mismatched = {0, 31, 32, 63, 64, 199}
    records = [
        {"price": pos, "description_html": rng.randbytes(5000).hex()}
        for pos in range(200)
    ]
    csv_lines = (f",,,{-1 if pos in mismatched else pos}," for pos in range(200))
    (export_dir := tmp_path / "exports").mkdir()
    json_size = (export_dir / "a.json").write_text(json.dumps(records, indent=2))
    (export_dir / "a.csv").write_text(
        "\n".join([",".join(imports.COMPARISON_SCHEMA.names), *csv_lines])
    )

    shuffle_bytes_before = get_shuffle_bytes_written(spark)
    df, summary = imports.import_crawl_exports(spark, str(export_dir), out)
    assert get_shuffle_bytes_written(spark) - shuffle_bytes_before < json_size / 10
    expected = [
        (pos, record["description_html"], pos not in mismatched)
        for pos, record in enumerate(records)
    ]
    assert (
        collect_sorted_tuples(df, "pos", "description_html", "csv_agrees") == expected
    )
    assert summary["imported"] == {
        "a": {"json_records": 200, "csv_records": 200, "disagreeing": len(mismatched)}
    }


def test_export_is_not_rescanned_for_header_and_counts(spark, tmp_path, out):
    records = [{"name": "\n".join(["Son"] * 50), "price": pos} for pos in range(100)]
    (export_dir := tmp_path / "exports").mkdir()
    (export_dir / "a.json").write_text(json.dumps(records))
    csv_text = "\n".join(
        [
            ",".join(imports.COMPARISON_SCHEMA.names),
            *(',,"{name}",{price},'.format(**row) for row in records),
        ]
    )
    (export_dir / "a.csv").write_text(csv_text)

    records_read_before = get_records_read(spark)
    summary = imports.import_crawl_exports(spark, str(export_dir), out).summary
    assert get_records_read(spark) - records_read_before < 8 * csv_text.count("\n")
    assert summary["imported"] == {
        "a": {"json_records": 100, "csv_records": 100, "disagreeing": 0}
    }


@pytest.mark.parametrize("start", ["note", "\n\r\nnote", '"two\nlines"'])
def test_header_detection_handles_leading_blank_lines_and_multiline_fields(
    spark, tmp_path, out, start
):
    header = ",".join(imports.COMPARISON_SCHEMA.names)
    duplicates = [{"product_id": "7", "name": "Son\nđỏ"}] * 2
    exports = {
        "a": (
            [*duplicates, {}],
            f"{start},{header}\n" + ',,7,"Son\nđỏ",,\n' * 2 + "\n,,,,,\n",
        ),
        "b": ([{}], f"{header}\n"),
        "c": ([{}], ""),
        "d": ([{}], f'"broken"quote,{header}\n,,,,,\n'),
    }
    (export_dir := tmp_path / "exports").mkdir()
    for name, (records, csv_text) in exports.items():
        (export_dir / f"{name}.json").write_text(json.dumps(records, indent=2))
        (export_dir / f"{name}.csv").write_bytes(csv_text.encode())

    df, summary = imports.import_crawl_exports(spark, str(export_dir), out)
    counts = {
        name: tuple(metrics.values()) for name, metrics in summary["imported"].items()
    }
    assert counts == {"a": (3, 3, 0), "b": (1, 0, 1), "c": (1, 0, 1)} and summary[
        "torn"
    ] == ["d.csv"]
    assert collect_sorted_tuples(df.filter("csv_agrees"), "pos", "product_id") == [
        (0, "7"),
        (1, "7"),
        (2, None),
    ]
