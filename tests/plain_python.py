"""Pure-Python reference implementations of the text, number and time rules, used to verify the Spark expressions."""

import json
import re
import unicodedata
from datetime import UTC, datetime
from decimal import Decimal

from shelfline.functions.text import WHITE_SPACE

INVALID_JSON = object()


def strip(text: str) -> str:
    return text.strip(WHITE_SPACE)


def normalize_whitespace(text: str | None) -> str:
    return strip(re.sub(f"[{WHITE_SPACE}]+", " ", text or ""))


def fold_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text.lower())
    return "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    ).replace("đ", "d")


def parse_amount(text: str | None) -> int | None:
    cleaned = strip(text or "").replace(",", "")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        cleaned = re.sub("[^0-9-]", "", cleaned)
        if not re.fullmatch("-?[0-9]+", cleaned):
            return None
    number = Decimal(cleaned)
    return int(number) if -(2**63) - 1 < number < 2**63 else None


def instant(text: str | None) -> datetime | None:
    pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?(Z|[+-]\d\d:[0-5]\d)?)?"
    if not re.fullmatch(pattern, normalize_whitespace(text), re.ASCII):
        return None
    try:
        timestamp = datetime.fromisoformat(normalize_whitespace(text))
    except ValueError:
        return None
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def parse_json(text: str | None) -> object:
    try:
        return json.loads(text or "")
    except ValueError:
        return INVALID_JSON


def deduplicate_by(rows: list[dict], key: str) -> list[dict]:
    return list({row[key]: row for row in rows}.values())


def components(edges: list[tuple]) -> dict:
    """Map each node in the edge list to the set of nodes in its connected component."""
    by_node: dict = {}
    for src, dst in edges:
        smaller, larger = sorted(
            (by_node.setdefault(src, {src}), by_node.setdefault(dst, {dst})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            by_node.update(dict.fromkeys(smaller, larger))
    return by_node
