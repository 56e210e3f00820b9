"""Analyze captured browser traffic to discover a shop's endpoints and profile their responses."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    count_if,
    create_map,
    endswith,
    equal_null,
    exists,
    flatten,
    get,
    inline,
    isnotnull,
    length,
    lit,
    map_keys,
    map_values,
    min_by,
    octet_length,
    schema_of_variant,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from shelfline.functions import urls
from shelfline.functions.arrays import evaluate_once, null_to_empty_array
from shelfline.functions.documents import member
from shelfline.functions.numbers import integer_divide
from shelfline.functions.text import empty_to_null, null_to_empty
from shelfline.operators.responses import parse_json_document

# Content types containing any of these are text. Bodies over the length limits are truncated and get the marker.
TEXT_CONTENT_TYPES = (
    "json",
    "text",
    "xml",
    "javascript",
    "csv",
    "html",
    "x-www-form-urlencoded",
    "graphql",
    "plain",
)
MAX_REQUEST_CHARS = 200_000
MAX_RESPONSE_CHARS = 2_000_000
TRUNCATION_MARKER = "...[truncated]"

SAMPLE_CHARS = 60


def filter_capture_log(log: DataFrame, blocked_hosts: Sequence[str]) -> DataFrame:
    """Drop requests to blocked hosts and their subdomains, and truncate oversized bodies.

    Binary responses are replaced with a placeholder. Relative URLs resolve to the host of their page.
    """
    dotted_host = concat(
        lit("."), coalesce(urls.host(col("url")), urls.host(col("page_url")), lit(""))
    )
    suffixes = lit([f".{host.lower()}" for host in blocked_hosts])
    is_blocked = evaluate_once(
        dotted_host,
        lambda host: exists(suffixes, lambda suffix: endswith(host, suffix)),
    )
    is_text = null_to_empty("content_type").rlike(
        r"(?i)^\z|" + "|".join(TEXT_CONTENT_TYPES)
    )
    placeholder = concat(lit("[skipped "), "content_type", lit("]"))
    return log.filter((col("url") != "") & ~is_blocked).withColumns(
        {
            "method": coalesce(upper(empty_to_null("method")), lit("GET")),
            "request_body": _truncate_body("request_body", MAX_REQUEST_CHARS),
            "response_body": when(
                is_text, _truncate_body("response_body", MAX_RESPONSE_CHARS)
            ).otherwise(placeholder),
        }
    )


def endpoint_profile(log: DataFrame) -> DataFrame:
    """Return each endpoint's call count, mean response length, and first call's method, status and content type."""
    endpoints = log.groupBy(urls.endpoint("url").alias("endpoint")).agg(
        count("*").alias("calls"),
        integer_divide(F.sum(zeroifnull(length("response_body"))), count("*")).alias(
            "avg_body_chars"
        ),
        min_by(struct("method", "status", "content_type"), "record_id").alias("first"),
    )
    return endpoints.select("endpoint", "calls", "avg_body_chars", "first.*")


def extract_json_paths(
    log: DataFrame,
    url_substring: str,
    paths: Mapping[str, tuple[str, str]],
    preview_chars: int = 2000,
) -> DataFrame:
    """Extract JSON values and a body preview from each response whose URL contains `url_substring`.

    `paths` maps each output column to a JSON path, such as 'data.products[0].id', and its SQL type.
    """
    responses = parse_json_document(
        log.filter(col("url").contains(url_substring)), "response_body"
    )
    value_columns = (
        member(
            "document", f"${path}" if path.startswith("[") else f"$.{path}", data_type
        ).alias(name)
        for name, (path, data_type) in paths.items()
    )
    return responses.select(
        "record_id",
        *value_columns,
        substring("response_body", 1, preview_chars).alias("body_start"),
    )


def profile_json(log: DataFrame, max_depth: int = 5) -> DataFrame:
    """Profile the JSON responses by path and value type: number of bodies, maximum size and a sample value.

    Only the first element of each array is visited. Each body is traversed breadth-first within its own row, so the
    only shuffle is the final aggregation.
    """
    documents = parse_json_document(
        log.filter(col("response_body").rlike(r"^\s*[\[{]")), "response_body"
    )
    traversal = documents.dropna(subset="document").select(
        array(_build_json_node(lit("$"), col("document"))).alias("level")
    )
    traversal = traversal.withColumn("findings", col("level.finding"))
    for _ in range(max_depth):
        traversal = traversal.withColumn("level", _expand_child_nodes(col("level")))
        traversal = traversal.withColumn(
            "findings", concat("findings", "level.finding")
        )

    def flag_first_occurrence(finding: Column, index: Column) -> Column:
        """Flag first occurrences so a body counts once, even if key 'a.b' and key 'b' under 'a' share a path."""
        return finding.withField(
            "is_first", ~equal_null(finding["at"], get("findings", index - 1)["at"])
        )

    sorted_findings = traversal.select(sort_array("findings").alias("findings"))
    findings = sorted_findings.select(
        inline(transform("findings", flag_first_occurrence))
    )
    return findings.groupBy("at.path", "at.kind").agg(
        count_if("is_first").alias("bodies"),
        F.max("size").cast("long").alias("max_size"),
        F.max("sample").alias("sample"),
    )


def _truncate_body(column: str, max_chars: int) -> Column:
    """Truncate to `max_chars`. The byte length is checked first because counting characters scans the whole body."""
    truncated = concat(substring(column, 1, max_chars), lit(TRUNCATION_MARKER))
    return when(
        (octet_length(column) > max_chars) & (length(column) > max_chars), truncated
    ).otherwise(col(column))


def _expand_child_nodes(nodes: Column) -> Column:
    def qualify_child_paths(node: Column) -> Column:
        path = node["finding"]["at"]["path"]
        return transform(
            node["children"],
            lambda child: child.withField("key", concat(path, child["key"])),
        )

    return transform(
        flatten(transform(nodes, qualify_child_paths)),
        lambda child: _build_json_node(child["key"], child["value"]),
    )


def _build_json_node(path: Column, value: Column) -> Column:
    """Build a struct with a JSON value's profile (`finding`) and its `children` as (relative path, value) pairs."""

    def make_node(
        kind: Column | str,
        size: Column | None,
        sample: Column | None,
        children: Column | None,
    ) -> Column:
        group_key = struct(path.alias("path"), lit(kind).alias("kind"))
        finding = struct(
            group_key.alias("at"),
            lit(size).alias("size"),
            lit(sample).cast("string").alias("sample"),
        )
        child_entries = lit(children).cast("array<struct<key: string, value: variant>>")
        return struct(
            finding.alias("finding"),
            null_to_empty_array(child_entries).alias("children"),
        )

    def make_object_node(members: Column) -> Column:
        relative_paths = transform(map_keys(members), lambda key: concat(lit("."), key))
        children = arrays_zip(relative_paths, map_values(members))
        return when(
            isnotnull(members), make_node("object", F.size(members), None, children)
        )

    def make_array_node(elements: Column) -> Column:
        children = transform(
            F.slice(elements, 1, 1), lambda first: struct(lit("[0]"), first)
        )
        return when(
            isnotnull(elements), make_node("array", F.size(elements), None, children)
        )

    def make_scalar_node(sql_type: Column) -> Column:
        kind_by_sql_type = create_map(
            *map(lit, ("STRING", "string", "BOOLEAN", "boolean", "VOID", "null"))
        )
        text = member(value, "$", "string")
        # The parser stores 5.0 as a low-precision decimal, which would otherwise be formatted as 5.
        formatted = concat(
            text,
            when(sql_type.rlike(r"^DECIMAL\((1[0-8]|[1-9]),0\)"), ".0").otherwise(""),
        )
        kind = coalesce(try_element_at(kind_by_sql_type, sql_type), lit("number"))
        return make_node(
            kind,
            when(sql_type == "STRING", length(text)),
            substring(formatted, 1, SAMPLE_CHARS),
            None,
        )

    return coalesce(
        evaluate_once(member(value, "$", "map<string, variant>"), make_object_node),
        evaluate_once(member(value, "$", "array<variant>"), make_array_node),
        evaluate_once(schema_of_variant(value), make_scalar_node),
    )
