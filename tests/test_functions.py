import math
import random
from collections.abc import Callable
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, parse_json

from shelfline.functions import documents, numbers, pricing, text, times, urls
from tests import odd_tables
from tests import plain_python as plain
from tests.comparing import collect_dicts

LARGEST, SMALLEST = 2**63 - 1, -(2**63)


@pytest.fixture
def evaluate(make) -> Callable[..., dict]:
    """Return a function that maps each input (a value or a tuple of arguments) to a column expression's result."""

    def evaluate_expression(
        expression: Callable[..., Column], inputs, data_type: str = "string"
    ) -> dict:
        arguments = [
            value if isinstance(value, tuple) else (value,) for value in inputs
        ]
        columns = [f"argument{n}" for n in range(len(arguments[0]))]
        df = make(", ".join(f"{name} {data_type}" for name in columns), *arguments)
        results = collect_dicts(
            df.select(expression(*map(col, columns)).alias("result"))
        )
        return {
            value: row["result"] for value, row in zip(inputs, results, strict=True)
        }

    return evaluate_expression


def generate_random_texts(
    tokens: list[str], max_tokens: int, count: int = 3000
) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_whitespace_handling_matches_unicode_definition(evaluate):
    separators = set(map(chr, range(0x1C, 0x20)))
    assert (
        set(text.WHITE_SPACE)
        == {char for char in map(chr, range(0x4000)) if char.isspace()} - separators
    )
    texts = generate_random_texts([*text.WHITE_SPACE, "a", "ữ", "🌿", chr(0x200B)], 6)
    assert evaluate(text.squeeze, texts) == {
        value: plain.normalize_whitespace(value) for value in texts
    }
    assert evaluate(text.strip, texts) == {value: plain.strip(value) for value in texts}


def test_accent_folding_handles_all_unicode_scripts(evaluate):
    texts = [
        *filter(None, odd_tables.TEXTS),
        "Đồ Gốm!",
        "İSTANBUL",
        "ΟΔΌΣ",
        "Йод",
        "설화수",
        "ガーゼ",
        "Straße Ø ﬁ",
        "कोई",
    ]
    assert evaluate(text.fold, texts) == {
        value: plain.fold_accents(value) for value in texts
    }
    expected = {
        "Đồ Gốm!": "do-gom",
        " --Trang  Điểm 2-- ": "trang-diem-2",
        "🌿": "",
        None: "",
    }
    assert evaluate(lambda value: text.slug(text.fold(value)), expected) == expected


def test_truncate_text_counts_code_points_after_normalizing_whitespace(evaluate):
    expected = {
        None: None,
        " \t": None,
        " a  b ": "a b",
        "🌿🌿🌿": "🌿🌿🌿",
        "🌿🌿🌿🌿": "🌿🌿🌿…",
        "ab cd": "ab…",
    }
    assert evaluate(lambda value: text.truncate_text(value, 3), expected) == expected


def test_parses_amounts_from_exported_text(evaluate):
    expected = {
        "1,234.9": 1234,
        "3.000": 3,
        "45e3": 45_000,
        "-5": -5,
        "-5.9": -5,
        "3.000 ₫": 3000,
        "1.250.000": 1_250_000,
        "1,2k": 12,
        "12d": 12,
        "0." + "9" * 30: 0,
        "0e999999999999": 0,
        "1e-999999999999": 0,
        "0." + "0" * 40 + "7e41": 7,
        str(LARGEST): LARGEST,
        f"{LARGEST}.9": LARGEST,
        str(SMALLEST): SMALLEST,
        str(LARGEST + 1): None,
        **dict.fromkeys(
            ["nan", "inf", "-", "1-2", "", ".", "١٢", "1e19", "1e" + "9" * 400, None]
        ),
    }
    assert evaluate(numbers.parse_amount, expected) == expected
    texts = generate_random_texts([*"0019..,,-+eE k\n", "99999999", "₫"], 6)
    texts = [value for value in texts if len(value.lower().partition("e")[2]) < 12]
    assert evaluate(numbers.parse_amount, texts) == {
        value: plain.parse_amount(value) for value in texts
    }


def test_parses_amounts_from_json_responses(evaluate):
    expected = {
        "2.5": 2,
        "3.5": 4,
        "-2.5": -2,
        "3000.0": 3000,
        "1e3": 1000,
        str(LARGEST): LARGEST,
        '"3.000 ₫"': 3000,
        '"3000.0"': 30_000,
        '"-5"': 5,
        **dict.fromkeys(
            ["true", "null", '""', '"hỏi"', "[1]", '{"a": 1}', "1e30", f'"{"9" * 22}"']
        ),
    }
    assert (
        evaluate(lambda value: documents.amount(parse_json(value)), expected)
        == expected
    )


def test_parse_json_strict_requires_entire_input_to_be_valid_json(evaluate):
    texts = generate_random_texts(
        [*'[]{},:"\\ \n1', '"a"', '"a":', "null", "{}", "[1]", "'a'", "01", "\t"],
        5,
        count=8000,
    )
    is_valid = evaluate(
        lambda value: isnotnull(documents.parse_json_strict(value)), [None, *texts]
    )
    assert is_valid == {
        value: plain.parse_json(value) is not plain.INVALID_JSON for value in is_valid
    }


def test_timestamp_parsing_matches_reference(evaluate):
    rng = random.Random(5)
    parts = (
        (
            "2026-03-08",
            "2024-02-29",
            "2026-02-29",
            "2026-13-01",
            "1582-10-10",
            "0000-01-01",
            "26-03-08",
        ),
        ("T", "T", " ", "t", ""),
        ("02:30", "23:59", "00:00", "10:60", "2", ""),
        ("", "", ":59", ":00.1", ":00.123456", ":00.1234567", ":60", ".5"),
        (
            "",
            "",
            "Z",
            "z",
            "+07:00",
            "-00:30",
            "+23:59",
            "+24:00",
            "+07:60",
            "+0700",
            "+07",
        ),
    )
    texts = {
        plain.normalize_whitespace("".join(map(rng.choice, parts)))
        for _ in range(30_000)
    }
    assert evaluate(times.parse_instant, texts) == {
        value: plain.instant(value) for value in texts
    }


def test_timestamps_are_formatted_and_truncated_in_utc(evaluate):
    early = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)
    late = datetime(2026, 3, 8, 5, 45, 1, 2500, tzinfo=UTC)
    formatted = {
        early: "1969-12-31T23:59:00+00:00",
        late: "2026-03-08T05:45:01.0025+00:00",
    }
    assert evaluate(times.format_instant, formatted, "timestamp") == formatted
    hours = {early: datetime(1969, 12, 31, 23), late: datetime(2026, 3, 8, 5)}
    assert evaluate(times.utc_hour, hours, "timestamp") == hours


@pytest.mark.parametrize("places", [0, 2])
def test_percentages_round_half_even_exactly(evaluate, places):
    rng = random.Random(11)
    pairs = [
        (rng.randint(-999, 999), rng.choice([-800, -7, 8, 200, 800, 4000, 999]))
        for _ in range(2000)
    ]
    pairs += [(LARGEST, 3), (SMALLEST, 1), (1, SMALLEST), (107, 4000)]
    pairs += [(10**15 + 1, 8 * 10**17), (10**15 - 1, 2 * 10**17)]
    expected = {pair: float(round(Fraction(*pair) * 100, places)) for pair in pairs} | {
        (1, 0): None,
        (None, 1): None,
    }
    assert (
        evaluate(
            lambda part, total: numbers.percent(part, total, places), expected, "long"
        )
        == expected
    )


def test_means_are_exact_when_sum_exceeds_64_bits(make):
    groups = [
        [-2, -3],
        [2, 3],
        [107] + [0] * 39,
        [1, 0, 0, None],
        [LARGEST, LARGEST, LARGEST - 1],
        [SMALLEST] * 2,
    ]
    df = make(
        "grp int, n long",
        *((group, n) for group, values in enumerate([*groups, [None]]) for n in values),
    )
    means_df = df.groupBy("grp").agg(
        numbers.mean_half_up(col("n")), numbers.mean_half_even(col("n"))
    )
    exact_means = [
        Fraction(sum(filter(None, values)), len(values) - values.count(None))
        for values in groups
    ]
    expected = [
        (math.floor(mean + Fraction(1, 2)), float(round(mean, 2)))
        for mean in exact_means
    ]
    assert [row[1:] for row in sorted(means_df.collect())] == [*expected, (None, None)]


def test_computes_discount_percent_and_voucher_flag(evaluate):
    cases = {
        (490_000, 369_000): (25, True),
        (200, 175): (12, True),
        (200, 173): (14, True),
        (100, 120): (0, False),
        (0, 5): (None, False),
        (5, 0): (None, False),
        (5, -1): (None, False),
        (-5, -1): (0, False),
        (LARGEST, SMALLEST): (None, False),
        (LARGEST, 1): (100, True),
        (None, 0): (None, None),
    }
    assert evaluate(pricing.whole_discount, cases, "long") == {
        prices: pair[0] for prices, pair in cases.items()
    }
    assert evaluate(pricing.has_voucher, cases, "long") == {
        prices: pair[1] for prices, pair in cases.items()
    }


def test_price_and_discount_band_boundaries(evaluate):
    prices = {
        -1: "<100k",
        99_999: "<100k",
        100_000: "100k-300k",
        300_000: "100k-300k",
        1_000_000: "500k-1M",
    }
    discounts = {
        -1.0: "00-10%",
        10.0: "00-10%",
        10.01: "11-20%",
        50.0: "31-50%",
        math.nan: "tren-50%",
        None: None,
    }
    price_bands = pricing.PRICE_BANDS
    discount_bands = pricing.DISCOUNT_BANDS
    assert (
        evaluate(
            lambda price: price_bands.label(price_bands.number(price)), prices, "long"
        )
        == prices
    )
    assert (
        evaluate(
            lambda discount: discount_bands.label(discount_bands.number(discount)),
            discounts,
            "double",
        )
        == discounts
    )


def test_extracts_host_endpoint_and_category_id_from_urls(evaluate):
    hosts = {
        "HTTPS://a:b@c@Shop.Example:8/x@y": "shop.example",
        "//[::1]:80": "[::1]",
        "///x": "",
        "/a//b": None,
    }
    assert evaluate(urls.host, hosts) == hosts
    endpoints = {
        "https://1:80/2/3/v4/5/?6": "1:80/{id}/{id}/v4/{id}/",
        "7/a b#/8": "{id}/a b",
        "?x=//y": "",
        None: "",
    }
    assert evaluate(urls.endpoint, endpoints) == endpoints
    ids = {
        "/danh-muc/a-c1-c20.html": 20,
        "/danh-muc/A-c1.html/danh-muc/b-c2.html": 2,
        "/danh-muc/a.html": None,
    }
    assert evaluate(lambda url: urls.category_id(urls.category_key(url)), ids) == ids
