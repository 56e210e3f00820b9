"""Tests for reading text files that are split into many blocks. All malformed input is synthetic."""

import csv
import json
import math
import random

import pytest

from shelfline import schemas
from shelfline.plans.imports import read_rejected
from shelfline.scaling.ordering import BLOCK_COL
from shelfline.sources import delimited, json_files, quoted_text
from shelfline.sources.json_arrays import read_array_files
from shelfline.sources.quoted_text import Dialect, read_records
from tests.building import get_records_read, settings, get_shuffle_bytes_written
from tests.comparing import assert_same_rows, collect_sorted_tuples

PRICE_SCHEMA = schemas.struct(
    name=schemas.STRING, price=schemas.LONG, share=schemas.DOUBLE
)


@pytest.fixture(autouse=True)
def small_blocks(spark):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


def generate_special_char_text(rng: random.Random) -> str:
    return "".join(
        rng.choices(
            ['"', '"', "\n", "\r\n", ",", "\t", "\\", "{", "]", "đ", " "],
            k=rng.randint(1, 6),
        )
    )


def get_next_csv_state(line: str, state: str) -> str:
    """Run the CSV state machine over one line and return the resulting state."""
    transitions = {
        "start": {'"': "quoted", ",": "start", "": "plain"},
        "plain": {",": "start", "": "plain"},
        "quoted": {'"': "shut", "": "quoted"},
        "shut": {'"': "quoted", ",": "start", "": "broken"},
        "broken": {"": "broken"},
    }
    for character in line:
        state = transitions[state].get(character, transitions[state][""])
    return state


def parse_reference_records(content: str) -> list[tuple]:
    """Parse CSV sequentially and return each record's starting line number, text and whether it is well-formed."""
    records, pending = [], None
    for line_no, line in enumerate(content.removesuffix("\n").split("\n"), 1):
        if pending and get_next_csv_state(line, "quoted") == "broken":
            records.append((*pending, False))
            pending = None
        state = get_next_csv_state(line, "quoted" if pending else "start")
        pending = (pending[0], f"{pending[1]}\n{line}") if pending else (line_no, line)
        if state != "quoted":
            records.append((*pending, state != "broken"))
            pending = None
    return [record for record in records if record[1]] + (
        [(*pending, False)] if pending else []
    )


def test_read_records_matches_sequential_parser_on_random_text(
    at_scale, spark, tmp_path, out
):
    rng, expected = random.Random(1), []
    (tmp_path / "in").mkdir()
    for file_no, size in enumerate([20_000, 40, 9, 1]):
        content = "".join(rng.choices('",\nab', [3, 3, 2, 1, 1], k=size))
        (tmp_path / "in" / f"{file_no}").write_text(content)
        for line_no, text, is_valid in parse_reference_records(content):
            expected.append(
                (
                    f"{file_no}",
                    line_no,
                    text,
                    len(next(csv.reader([text]))) if is_valid else None,
                )
            )
    records = read_records(spark, [f"{tmp_path}/in"], Dialect(), out)
    actual = collect_sorted_tuples(
        records.selectExpr(
            "right(file, 1)", "line_no", "text", "array_size(fields)", BLOCK_COL
        )
    )
    assert [row[:-1] for row in actual] == expected and len(
        {row[-1] for row in actual}
    ) > 6


def test_large_csv_with_quoted_newlines_round_trips(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (generate_special_char_text(rng), price, rng.random()) for price in range(500)
    ]
    with open(tmp_path / "large.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows(
            [
                ("Share", "note", "name", "price"),
                *((share, name, name, f"{price}.0") for name, price, share in rows),
            ]
        )
    assert collect_sorted_tuples(
        delimited.read_catalog_csv(spark, str(tmp_path), PRICE_SCHEMA)
    ) == sorted(rows)


def test_numbers_are_parsed_exactly_or_rejected(spark, tmp_path, out):
    expected_prices = {
        "10.0": 10,
        " +7 ": 7,
        "1.2E7": 12_000_000,
        f"{2**63 - 1}.0": 2**63 - 1,
        "-0.": 0,
        "": None,
        '""': None,
    }
    invalid_lines = [
        "c,ask,",
        "c,10.5,",
        f"c,{2**63},",
        "c,nan,",
        "c,1e999,",
        'c,"1,000",',
        "c,1,12d",
        "c,1,0x1p3",
    ]
    lines = [
        *(f"a,{text}," for text in expected_prices),
        "b,,NaN",
        "b,,-inf",
        "b,,Infinity",
        *invalid_lines,
    ]
    (tmp_path / "numbers.csv").write_text("\n".join(["name,price,share", *lines]))
    df = delimited.read_catalog_csv(
        spark, f"{tmp_path}/numbers.csv", PRICE_SCHEMA, rejects=out
    )
    non_finite_rows = [("b", None, share) for share in (math.nan, -math.inf, math.inf)]
    assert_same_rows(
        collect_sorted_tuples(df),
        [("a", price, None) for price in expected_prices.values()] + non_finite_rows,
    )
    assert collect_sorted_tuples(read_rejected(spark, out), "text", "reason") == sorted(
        (t, "bad_number") for t in invalid_lines
    )


@pytest.mark.parametrize(
    "read",
    [
        delimited.read_export_csv,
        lambda *args: delimited.read_catalog_csv(*args, PRICE_SCHEMA),
    ],
)
def test_unclosed_quote_raises_with_file_and_line_number(spark, tmp_path, read):
    (tmp_path / "giá+1.csv").write_text(
        'name,price,share\na,1,\n"b,2,\nc,3,\nd,4,\ne,5,\n'
    )
    with pytest.raises(
        ValueError, match=r"giá\+1.csv has an unbalanced quote in line 3"
    ):
        read(spark, str(tmp_path))


def test_long_unterminated_record_is_reported_in_chunks(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(quoted_text, "SWALLOWED_LINES_PER_ROW", 1000)
    unterminated = "\n".join(['"open', *(f"line {i}" for i in range(2500))])
    (tmp_path / "torn.csv").write_text(f'{unterminated}\n"read again",1\n')
    records = read_records(spark, [f"{tmp_path}/torn.csv"], Dialect(), out)
    *chunks, last = collect_sorted_tuples(records, "line_no", "text", "fields")
    assert [(line_no, fields) for line_no, _, fields in chunks] == [
        (1, None),
        (1001, None),
        (2001, None),
    ]
    assert "\n".join(text for _, text, _ in chunks) == unterminated and last[2] == [
        '"read again"',
        "1",
    ]


def test_read_array_files_handles_any_layout_and_flags_malformed_files(spark, tmp_path):
    rng = random.Random(3)
    items = [
        {
            "n": n,
            "text": generate_special_char_text(rng),
            "parts": [{"tags": [[], {}]}] * (n % 3),
        }
        for n in range(60)
    ]
    indented = json.dumps(items, indent=2, ensure_ascii=False)
    short = json.dumps(items[:3], indent=2)
    valid = {
        "indented": f"\N{BYTE ORDER MARK}{indented}\n\n".replace("\n", "\r\n"),
        "unindented": json.dumps(items, indent=0),
        "by_line": "[" + ",\n".join(map(json.dumps, items)) + "]",
        "one_line": json.dumps(items),
    }
    malformed = {
        "after_an_element": short[:-1],
        "in_a_string": short[: short.rindex("tags")],
        "without_its_start": short[1:],
        "without_a_comma": short.replace("},\n  {", "}\n  {", 1),
        "with_a_bad_value": short.replace('"n": 1', '"n": ?'),
        "twice": f"{short}\n{short}",
        "an_object": "{}",
    }
    for name, content in (valid | malformed | {"empty": "[]"}).items():
        (tmp_path / name).write_bytes(content.encode())

    elements, files = read_array_files(spark, [str(tmp_path)])
    name = "substring_index(file, '/', -1)"
    malformed_flags = dict(collect_sorted_tuples(files.selectExpr(name, "torn")))
    assert malformed_flags == dict.fromkeys([*valid, "empty"], False) | dict.fromkeys(
        malformed, True
    )
    actual = [
        row
        for row in collect_sorted_tuples(elements.selectExpr(name, "pos", "text"))
        if row[0] in valid
    ]
    assert [(pos, json.loads(text)) for _, pos, text in actual] == list(
        enumerate(items)
    ) * len(valid)


def test_only_elements_at_block_boundaries_are_shuffled(at_scale, spark, tmp_path):
    rng = random.Random(5)
    items = [
        {"n": n, "parts": [{"code": rng.randbytes(20).hex()} for _ in range(5)]}
        for n in range(4000)
    ]
    file_size = (tmp_path / "large.json").write_text(json.dumps(items, indent=2))
    shuffle_bytes_before = get_shuffle_bytes_written(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500k"}):
        actual = collect_sorted_tuples(
            read_array_files(spark, [str(tmp_path)]).elements, "pos", "text"
        )
    assert [(pos, json.loads(text)) for pos, text in actual] == list(enumerate(items))
    assert get_shuffle_bytes_written(spark) - shuffle_bytes_before < file_size / 50


def test_indented_array_is_scanned_once(spark, tmp_path):
    items = [{"n": n, "parts": [{"k": k} for k in range(30)]} for n in range(300)]
    text = json.dumps(items, indent=2)
    (tmp_path / "large.json").write_text(text)
    records_before = get_records_read(spark)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        actual = collect_sorted_tuples(
            read_array_files(spark, [str(tmp_path)]).elements, "pos", "text"
        )
    assert [(pos, json.loads(text)) for pos, text in actual] == list(enumerate(items))
    assert get_records_read(spark) - records_before < 1.5 * text.count("\n")


def test_mixed_type_and_duplicate_elements_keep_positions_across_part_files(
    spark, tmp_path
):
    nested = {"n": None, "parts": [{"parts": [{"k": "}"}, {}]}, None, {"k": ""}] * 3}
    items = [nested, nested, None, {}, [{"n": 1}, {"n": 2}], 5] * 8
    (tmp_path / "odd.json").write_text(json.dumps(items, indent=2))
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "3"}):
        elements, files = read_array_files(spark, [str(tmp_path)])
    actual = [
        (pos, text and json.loads(text))
        for pos, text in collect_sorted_tuples(elements, "pos", "text")
    ]
    assert actual == list(enumerate(items)) and collect_sorted_tuples(
        files, "torn", "elements"
    ) == [(False, len(items))]


def test_element_can_span_multiple_blocks_and_arrow_batches(spark, tmp_path):
    items = [
        {"n": n, "parts": [{"k": k} for k in range(400 * (n % 5 == 0))]}
        for n in range(11)
    ]
    items.insert(3, None)
    (tmp_path / "long.json").write_text(json.dumps(items, indent=2))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        elements, files = read_array_files(spark, [str(tmp_path)])
    actual = [
        (pos, text and json.loads(text))
        for pos, text in collect_sorted_tuples(elements, "pos", "text")
    ]
    assert actual == list(enumerate(items)) and collect_sorted_tuples(
        files, "torn", "elements"
    ) == [(False, 12)]


def test_large_indented_envelope_allows_fields_before_and_after_records(
    spark, tmp_path
):
    rng = random.Random(4)
    bodies = [generate_special_char_text(rng) for _ in range(200)]
    records = [{"responseBody": body, "status": 200} for body in bodies]
    envelope = {
        "source": "tab 1",
        "hosts": ["a", "b"],
        "records": records,
        "about": {"v": [{}]},
        "total": 200,
    }
    (tmp_path / "capture.json").write_text(json.dumps(envelope, indent=2))
    exchanges = json_files.read_capture_exports(spark, str(tmp_path))
    expected = [(pos, "tab 1", 200, body) for pos, body in enumerate(bodies)]
    assert (
        collect_sorted_tuples(exchanges, "pos", "export_name", "total", "response_body")
        == expected
    )
