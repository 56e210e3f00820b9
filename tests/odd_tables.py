"""Generate small random tables of edge-case values, skewed so that one key holds a third of the rows.

All data here, including the corrupted JSON and the user names, is synthetic.
"""

import json
import random
import unicodedata
from collections.abc import Callable
from datetime import timedelta

from shelfline import schemas
from tests.building import BASE_TIMESTAMP, CATEGORY_RULES

NO_BREAK_SPACE, WIDE_SPACE, LINE_SEPARATOR = map(chr, (0xA0, 0x3000, 0x2028))

TEXTS = (
    None,
    "",
    " ",
    NO_BREAK_SPACE,
    "Unknown",
    "No Brand",
    "Khác",
    "null",
    "#1",
    "Acme, Ltd",
    "50% (5ML)",
    "🌿 lá",
    "Sữa Dưỡng",
    "SỮA  DƯỠNG",
    unicodedata.normalize("NFD", "Sữa Dưỡng"),
    f" Sữa{WIDE_SPACE}Dưỡng{NO_BREAK_SPACE}",
    'say "hi"',
    '"',
    "back\\slash\\",
    "tab\there",
    "two\nlines",
    "cr\r\nlf",
    f"a{LINE_SEPARATOR}b",
    "ｚ",
    "dài " * 130,
)
NAME_WORDS = "son kem lụa đỏ hồng mịn 5ml 30g thơm nhẹ dừa".split()
SHOPS = (
    "shop_a",
    "shop_a",
    "shop_a",
    "shop_b",
    "shop_b",
    "shop_b",
    "shop_c",
    " Shop_A ",
    "",
    None,
)
PRICES = (
    None,
    -5,
    0,
    1,
    2,
    3,
    175,
    200,
    99_999,
    100_000,
    300_000,
    500_001,
    1_000_000,
    1_000_001,
    12_345_678_901,
)
COUNTS = (None, -2, -3, 0, 0, 1, 5, 40, 99_999_998, 99_999_999, 4_000_000_000)
DISCOUNTS = (
    None,
    -1.0,
    0.0,
    10.0,
    10.01,
    20.0,
    33.33,
    50.0,
    50.01,
    float("nan"),
    float("inf"),
)
AMOUNT_TEXTS = (
    None,
    "",
    "0",
    "1",
    "7",
    "175",
    "200",
    "800",
    "3000",
    "-5",
    "+7",
    "99999999",
    f" 12{NO_BREAK_SPACE}",
    "007",
    "1,234.9",
    "3.000",
    "3.000 ₫",
    "1.250.000",
    "45e3",
    "25E-1",
    ".5",
    "5.",
    "1,2k",
    "12d",
    "nan",
    "-",
    "1-2",
    "9" * 22,
)
TIMES = (
    None,
    "",
    "hôm qua",
    "2026-02-30",
    "2026-03-01T24:00",
    "2026-3-1",
    "2026-03-01T10",
    "2026-03-01Z",
    "2026-03-01",
    "2026-03-01T10:00:00+07:00",
    "2026-03-01T03:00Z",
    "2026-02-28 23:30-03:30",
    " 2026-03-01\t03:00:00.5 ",
    "2026-03-08T02:30:00",
    "2026-03-02T00:10:00.000001-00:30",
    "2026-03-03T00:00+23:59",
    "1969-12-31T23:59:59.25",
)
PAYLOAD_AMOUNTS = (
    None,
    0,
    1,
    175,
    200,
    800,
    -40,
    2.5,
    3.5,
    3000.0,
    "3000.0",
    "3.000 ₫",
    "-5",
    "",
    "hỏi",
    True,
    [1],
    {},
)
VARIANT_AMOUNT_FIELDS = ("price", "compare_at_price", "inventory_quantity")
IMAGES = (None, "", " ", "//img.example/a.jpg", " https://img.example/b.jpg ")
URLS = (
    None,
    "",
    "/cart.js",
    "12/34?x=1",
    "//eu.tracker.example/p",
    "https://ADS.example:8443/x",
    "//shop.example",
    "https://me@tracker.example#f",
    "https://mytracker.example/1",
    "https://ads.example.shop.example/a b/7/",
    "https://shop.example/?next=//ads.example",
    "https://shop.example/v2/main/products?page=2",
    "https://10/20/3a",
)


class RandomDataGenerator(random.Random):
    def one(self, *values):
        return self.choice(values)

    def some(self, element_factory: Callable, max_size: int = 3) -> list | None:
        return (
            None
            if self.random() < 0.1
            else [element_factory() for _ in range(self.randint(0, max_size))]
        )

    def key(self, max_key: int) -> int:
        """Return a skewed key: 1 a third of the time, otherwise uniform from 2 to `max_key`."""
        return 1 if self.random() < 1 / 3 else self.randint(2, max_key)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def text(self) -> str | None:
        return self.choice(TEXTS)

    def name(self) -> str | None:
        return self.one(
            "son kem lụa đỏ",
            self.text(),
            " ".join(self.sample(NAME_WORDS, self.randint(1, 10))),
        )

    def members(self, **fields) -> dict:
        """Return a JSON object with some of the given fields randomly omitted."""
        return {name: value for name, value in fields.items() if self.random() > 0.1}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows

    def as_body(self, content) -> str | None:
        text = (
            content
            if isinstance(content, str)
            else json.dumps(content, ensure_ascii=self.random() < 0.5)
        )
        malformed = self.one(
            None,
            "",
            "<html>502</html>",
            text[:-3],
            text + "}",
            '{"data": null}',
            '{"data": []}',
            "7",
        )
        return malformed if self.random() < 0.15 else text


def generate_tables(seed: int) -> dict[str, list[dict]]:
    draw = RandomDataGenerator(seed)
    dimensions = {
        dim.table: [{"id": n, dim.name: draw.choice(names)} for n in range(1, size)]
        for dim, names, size in zip(
            schemas.DIMENSIONS, (SHOPS, TEXTS, TEXTS), (8, 9, 60)
        )
    }
    return dimensions | {
        "category_rules": CATEGORY_RULES,
        "payloads": draw.with_copies([_generate_payload(draw, n) for n in range(320)]),
        "sightings": [
            _generate_sighting(draw, seq) for seq in draw.sample(range(-5, 900), 300)
        ],
        "raw_catalog": [_generate_raw_row(draw, n) for n in range(600)],
        "staging_products": draw.with_copies(
            [_generate_catalog_row(draw) for _ in range(150)]
        ),
        "products": [
            {"id": n} | _generate_fact_row(draw)
            for n in [*draw.sample(range(-3, 170), 140), 10**12]
        ],
        "flat_products": draw.with_copies(
            [_generate_flat_row(draw, n) for n in range(400)]
        ),
        "row_edits": draw.with_copies(
            [_generate_edit(draw, n) for n in range(-5, 400)]
        ),
        "capture_log": [
            _generate_http_exchange(draw, n) for n in draw.sample(range(500), 200)
        ],
    }


def _generate_measures(draw: RandomDataGenerator) -> dict:
    return {
        **{name: draw.choice(PRICES) for name in schemas.MONEY_COLUMNS},
        **{name: draw.choice(COUNTS) for name in ("sold_count", "stock_quantity")},
        "num_images": draw.maybe(draw.randint(0, 3)),
        "discount_percent": draw.choice(DISCOUNTS),
        "has_discount": draw.one(None, 0, 1),
        "scraped_at": draw.one(*TIMES, "late " * 11),
    }


def _generate_fact_row(draw: RandomDataGenerator) -> dict:
    foreign_keys = {
        dim.key: draw.maybe(draw.key(size))
        for dim, size in zip(schemas.DIMENSIONS, (8, 9, 62))
    }
    return foreign_keys | {"name": draw.name()} | _generate_measures(draw)


def _generate_catalog_row(draw: RandomDataGenerator) -> dict:
    text_fields = {
        "source": draw.choice(SHOPS),
        "name": draw.name(),
        "brand": draw.text(),
    }
    return (
        text_fields
        | {"category": draw.one(draw.text(), "Dịch Vụ", "Tóc")}
        | _generate_measures(draw)
    )


def _generate_flat_row(draw: RandomDataGenerator, row_id: int) -> dict:
    keys = {
        "id": row_id,
        "source_id": 1,
        "brand_id": draw.key(60),
        "category_id": draw.key(12),
        "name": draw.name(),
    }
    names = {
        "source_name": draw.choice(SHOPS),
        "category_name": draw.one("Tóc", draw.text()),
    }
    return keys | names | {"brand_name": draw.text()} | _generate_measures(draw)


def _generate_edit(draw: RandomDataGenerator, edit_id: int) -> dict:
    table = draw.one(
        "products",
        "products",
        "products",
        "brands",
        draw.one("sources", "categories", "orders"),
    )
    return _generate_fact_row(draw) | {
        "edit_id": edit_id,
        "edited_at": BASE_TIMESTAMP,
        "target_table": table,
        "edit_kind": (
            draw.one("insert", "update", "update", "delete")
            if table == "products"
            else "delete"
        ),
        "record_id": draw.maybe(draw.key(180)),
        "set_columns": draw.some(
            lambda: draw.one(
                *schemas.EDITABLE_FIELDS, *schemas.EDITABLE_FIELDS, "colour", "id"
            ),
            4,
        ),
    }


def _generate_raw_row(draw: RandomDataGenerator, row_no: int) -> dict:
    amount_columns = (
        "price",
        "market_price",
        "stock_quantity",
        "sold_count",
        "num_images",
    )
    return {name: draw.choice(AMOUNT_TEXTS) for name in amount_columns} | {
        "row_no": row_no,
        "source": draw.choice(SHOPS),
        "product_id": draw.maybe(str(draw.key(70))),
        "name": draw.name(),
        "brand": draw.text(),
        "category_path": draw.one(
            " Mặt  Xinh / Kem", "Spa/Gói", "Đồ Trang Điểm!", "/ con", draw.text()
        ),
        "product_type": draw.one(
            "Nước hoa", "NƯỚC HOA  HỒNG", "Restock", "Khác", "khác biệt", draw.text()
        ),
        "crawl_category_name": draw.one("đồ trang điểm", draw.text()),
        "scraped_at": draw.choice(TIMES),
    }


def _generate_sighting(draw: RandomDataGenerator, seq: int) -> dict:
    source = draw.one("shop_a", "shop_a", "shop_b", "shop_c")
    return {
        "seq": seq,
        "dataset": source
        + draw.one("_full", "_full", "_listing", "_tháng 3=[1]%20*", "xfull"),
        "source": source,
        "product_id": draw.one(None, "") if draw.random() < 0.1 else str(draw.key(60)),
        "name": draw.one(draw.text(), f"name {draw.randint(1, 400)}", None),
        **{
            name: draw.text()
            for name in ("brand", "image", "crawl_category_name", "crawl_category_key")
        },
        **{
            name: draw.choice(COUNTS)
            for name in ("sold_count", "stock_quantity", "comment_count")
        },
        "price": draw.one(None, 0, 175, 175, 200),
        "market_price": draw.choice(PRICES),
        "discount_percent": draw.one(None, 0, 49, 50, 90),
        "rating_average": draw.one(None, 0.0, 4.5),
        "has_voucher": draw.one(None, True, False),
        "scraped_at": draw.choice(TIMES),
        "images": draw.some(draw.text),
        "category_breadcrumb": draw.some(
            lambda: draw.maybe({"url": draw.one(*IMAGES, "//a/danh-muc/b-c2.html")})
        ),
        "tags": draw.some(draw.text),
        "star_breakdown": draw.some(
            lambda: draw.maybe(
                {"star": draw.one(None, 4, 5), "count": draw.one(None, 12)}
            )
        ),
        "comments": draw.some(lambda: draw.maybe({"content": draw.text()})),
        "reviews": draw.some(lambda: draw.maybe({"content": draw.text()})),
        "variants": draw.some(
            lambda: draw.maybe(
                {name: draw.choice(PRICES) for name in VARIANT_AMOUNT_FIELDS}
            )
        ),
    }


def _generate_http_exchange(draw: RandomDataGenerator, record_id: int) -> dict:
    content = draw.one(
        _listing(draw),
        _generate_reviews(draw),
        [[[[[[[1]]]]]], 2],
        '{"a.b": 1, "a": {"b": 5.0}, "": "é", "twice": 1, "twice": [null], "odd \\"key\\"": 1e3}',
    )
    return {
        "record_id": record_id,
        "export_name": draw.one("hot", "hot", "", 'a "b"/c', "d", "e"),
        "call_type": draw.one(None, "", "xhr"),
        "method": draw.one(None, "", "post", "GET"),
        "url": draw.one(draw.choice(URLS), draw.choice(URLS), "/main/products"),
        "status": draw.one(None, 200, 502),
        "content_type": draw.one(
            None, "", " ", "Application/JSON", "image/svg+xml", "Image/PNG"
        ),
        "request_body": "🌿" * 200_001 if draw.random() < 0.02 else draw.text(),
        "response_body": draw.as_body(content),
        "page_url": draw.choice(URLS),
        "ts": draw.one(None, -1, 1_772_366_400_123),
    }


def _generate_payload(draw: RandomDataGenerator, payload_id: int) -> dict:
    body_generators = {
        "listing": _listing,
        "detail": _generate_product_detail,
        "reviews": _generate_reviews,
        "comments": _generate_comments,
        "category_tree": _generate_category_tree,
        "collection_products": _generate_collection_page,
        "collections": _generate_collections,
        "sitemap": _generate_sitemap,
        "product_page": _generate_product_page,
    }
    kind = draw.choice(list(body_generators))
    return {
        "payload_id": payload_id,
        "source": draw.one("shop_a", "shop_a", "shop_b"),
        "kind": kind,
        "product_id": draw.maybe(str(draw.key(25))),
        "category_key": draw.one(
            None, "", "no-number", "a-c1", "a-c1", "a-c1", "b-c007"
        ),
        "category_name": draw.one("Đồ Trang Điểm", draw.text()),
        "page": draw.one(None, 0, 1, 1, 2, 4),
        "fetched_at": BASE_TIMESTAMP
        + timedelta(minutes=25 * draw.randint(0, 9), microseconds=draw.one(0, 1)),
        "body": draw.as_body(body_generators[kind](draw)),
    }


def _generate_rating(draw: RandomDataGenerator) -> dict | list | None:
    return draw.one(
        None,
        [],
        draw.members(average=draw.one(None, 0, 4.5), total=draw.one(None, 0, 12)),
    )


def _listing(draw: RandomDataGenerator) -> dict:
    def make_product() -> dict | None:
        product_id = draw.key(40)
        fields = draw.members(
            id=draw.one(product_id, str(product_id)),
            name=draw.name(),
            brand=draw.one(None, "loose", {"name": draw.text()}, {"name": draw.text()}),
            image=draw.choice(IMAGES),
            discount_percent=draw.one(None, None, 0, 7),
            rating=_generate_rating(draw),
            bought_count=draw.choice(COUNTS),
            category_name_level=draw.one("Mặt Xinh / Kem", "Spa", draw.text()),
            **{
                name: draw.choice(PAYLOAD_AMOUNTS)
                for name in ("price", "market_price", "quantity")
            },
        )
        return draw.maybe(fields)

    total = draw.one(None, -1, 0, 40, 41, 200)
    return {
        "data": draw.members(
            meta_data={"products_total": total}, products=draw.some(make_product, 14)
        )
    }


def _generate_product_detail(draw: RandomDataGenerator) -> dict:
    def make_block() -> dict:
        common_data = draw.members(
            gallery=draw.some(lambda: draw.maybe({"image": draw.choice(IMAGES)})),
            comment={"total": draw.one(None, 3)},
            rating=_generate_rating(draw),
            price_detail={
                "coupons": draw.text(),
                "final_price": draw.choice(PAYLOAD_AMOUNTS),
            },
            category_list=draw.some(lambda: {"name": draw.text()}),
            announce={"number": draw.text()},
            quantity=draw.choice(PAYLOAD_AMOUNTS),
        )
        return {
            "type": draw.one("CommonInfo", "CommonInfo", "Related", None),
            "common_data": draw.maybe(common_data),
        }

    return {"data": draw.members(blocks=draw.some(make_block))}


def _generate_reviews(draw: RandomDataGenerator) -> dict:
    def make_review() -> dict | None:
        content = draw.one(draw.text(), "🌿" * 500, "x" * 499 + " y")
        return draw.maybe(
            draw.members(
                content=content,
                rating={"star": draw.one(None, 5)},
                answer_rating=draw.text(),
            )
        )

    stars = draw.some(
        lambda: draw.members(
            star=draw.one(None, 1, 5, 10), count=draw.one(None, 0, 7, 8)
        ),
        5,
    )
    filters = draw.some(
        lambda: {
            "key": draw.one("filter_all", "filter_has_image"),
            "count": draw.one(None, 1, 2),
        },
        5,
    )
    rating = draw.members(stars=stars, filter=filters)
    return {
        "data": draw.members(
            total=draw.one(None, 9), rating=rating, reviews=draw.some(make_review, 7)
        )
    }


def _generate_comments(draw: RandomDataGenerator) -> dict:
    def make_comment() -> dict | None:
        replies = draw.some(lambda: draw.maybe({"content": draw.text()}))
        return draw.maybe(
            draw.members(
                content=draw.text(),
                user={"fullname": draw.text()},
                sub_comments=replies,
            )
        )

    return {
        "data": draw.members(
            meta_data={"comments_total": draw.one(None, 4)},
            comments=draw.some(make_comment, 7),
        )
    }


def _generate_category_tree(draw: RandomDataGenerator) -> dict:
    def make_node() -> dict:
        def make_link() -> str | None:
            return draw.one(
                None,
                "/danh-muc/Bad-c1.html",
                *[f"/danh-muc/a-c{draw.key(40)}.html?x"] * 3,
            )

        return draw.members(name=draw.text(), url=make_link(), path=make_link())

    return {
        "data": {
            "categoryLeft": {
                "subCate": draw.some(
                    lambda: make_node() | {"subCateItem": draw.some(make_node)}
                )
            }
        }
    }


def _generate_collection_page(draw: RandomDataGenerator) -> dict:
    def make_variant() -> dict | None:
        amounts = {name: draw.choice(PAYLOAD_AMOUNTS) for name in VARIANT_AMOUNT_FIELDS}
        return draw.maybe(
            draw.members(
                id=draw.key(9), sku=draw.text(), available=True, grams=37.5, **amounts
            )
        )

    def make_product() -> dict | None:
        fields = draw.members(
            id=draw.key(60),
            title=draw.name(),
            vendor=draw.text(),
            product_type=draw.one("Nước hoa", draw.text()),
            tags=draw.one(None, "", f" a,,b{NO_BREAK_SPACE}, ", draw.some(draw.text)),
            image=draw.one(None, {"src": draw.choice(IMAGES)}),
            images=draw.some(
                lambda: draw.one(draw.choice(IMAGES), {"src": draw.choice(IMAGES)})
            ),
            sole_quantity=draw.choice(PAYLOAD_AMOUNTS),
            variants=draw.some(make_variant, 4),
        )
        return draw.maybe(fields)

    return {"products": draw.some(make_product, 8)}


def _generate_handle(draw: RandomDataGenerator) -> str:
    return draw.one(
        "all", "test", "test-2", "", "Sale", f"set-{draw.key(9)}", f"set-{draw.key(9)}"
    )


def _generate_collections(draw: RandomDataGenerator) -> dict:
    return {
        "collections": draw.some(
            lambda: draw.members(
                id=draw.key(99), handle=_generate_handle(draw), title=draw.text()
            )
        )
    }


def _generate_sitemap(draw: RandomDataGenerator) -> str:
    def make_link() -> str:
        path = draw.one(
            "/collections/", "/products/", "/collections/x/products/"
        ) + _generate_handle(draw)
        return f"<loc>{draw.one('', ' ', '<loc>')}{path}{draw.one('', '?a&amp;b', chr(10))}</loc>"

    return "".join(draw.some(make_link, 6) or [])


def _generate_product_page(draw: RandomDataGenerator) -> str:
    price = draw.one(None, 199, 250_000)
    product = draw.members(
        title=draw.text(), price=price, compare_at_price=300, variants=[{}, 1]
    )
    meta_json = json.dumps(
        {"page": {"note": draw.one("}", '{"', "C:\\")}, "product": draw.maybe(product)}
    )
    script_prefix = draw.one(
        "var meta = ",
        "var meta=",
        "var meta =\n ",
        "var metaTheme = {}; var meta = ",
        "let x = ",
    )
    script_value = draw.one(
        meta_json,
        meta_json,
        meta_json,
        meta_json[:-1],
        "{}",
        "{page: 1}",
        '{"open": "}',
        "{\\}}",
    )
    markers = ("Đã bán 1.2k", f"Đã bán{NO_BREAK_SPACE}7,", "ĐÃ BÁN 3", "Đã bán nhiều")
    markers += ("aggregateRating", "STARstar", "Đánh Giá")
    return f"<p>🌿 {' '.join(draw.choices(markers, k=3))}</p><script>{script_prefix}{script_value};</script>"
