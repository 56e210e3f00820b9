"""Allow or block pages by matching their URLs against glob rules.

All rules are compiled into one Shift-And automaton (Baeza-Yates and Gonnet, 1992) with one bit per glob position.
A single pass over a URL evaluates every rule, at a few operations per byte per 64 positions. No shuffle is required.
"""

import functools
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat

from shelfline import filesystem
from shelfline.llm import tasks
from shelfline.llm.documents import with_struct_fields
from shelfline.llm.texts import Texts
from shelfline.llm.url_forms import UrlNormalizer, normalized
from shelfline.scaling.executors import reach
from shelfline.scaling.workspace import new_temp_path

Verdict = Literal["allow", "block"]

# An automaton with this many states uses 64 MB per worker.
MAX_STATES = 1 << 20

_GLOB_SCHEMA = pa.schema(
    {"glob": pa.string(), "rule": pa.string(), "verdict": pa.string()}
)
_BYTE_VALUES = np.arange(256)
_NON_SLASH_MASK = _BYTE_VALUES != ord("/")
_UTF8_CONTINUATION_MASK = _BYTE_VALUES >> 6 == 2
# URLs are matched in vectorized batches, each with this many 64-bit words of automaton state in total.
_STATE_WORDS = 1 << 17


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose concatenated host and path fully match any of the globs.

    `?` matches one character and `*` any sequence of characters, both excluding `/`. `**` matches any sequence.
    `\\` escapes the next character.
    """

    name: str
    verdict: Verdict
    globs: tuple[str, ...]


def build_site_rules(*rules: tuple[Verdict, str]) -> list[UrlRule]:
    """Build rules for a host, its subdomains and a path prefix (e.g. `example.org/news/`), ordered longest first."""

    def build_rule(verdict: Verdict, site: str) -> UrlRule:
        escaped = re.sub(r"[*?\\]", r"\\\g<0>", site)
        suffixes = ("**",) if "/" in site else ("", "/**")
        return UrlRule(
            site,
            verdict,
            tuple(
                prefix + escaped + suffix
                for prefix in ("", "*.")
                for suffix in suffixes
            ),
        )

    return sorted(
        (build_rule(*rule) for rule in rules), key=lambda rule: -len(rule.name)
    )


def build_host_word_rule(name: str, verdict: Verdict, *words: str) -> UrlRule:
    """Build a rule for hosts with any of the words delimited by dots or hyphens: `bets` won't match `alphabets.org`."""
    hosts = (
        prefix + word + suffix
        for word in words
        for prefix in ("", "*.", "*-")
        for suffix in (".", "-")
    )
    return UrlRule(name, verdict, tuple(f"{host}**" for host in hosts))


# Site categories commonly excluded from training corpora, identified by keywords in the host name.
BLOCKED_HOST_RULES = (
    build_host_word_rule("gambling", "block", "casino", "bets", "poker"),
    build_host_word_rule("adult", "block", "adult", "porn", "xxx"),
    build_host_word_rule("spam", "block", "spam", "pills", "warez"),
    build_host_word_rule("advertising", "block", "ads", "adserver"),
)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: Verdict = "allow",
    form: UrlNormalizer = normalized,
    max_states: int = MAX_STATES,
) -> DataFrame:
    """Classify each row's `url` by the first matching rule, adding `host`, `path`, `rule` and `verdict`.

    `form` returns the canonical host and path. Both are empty for a null URL or one without `://`. If no rule matches,
    `rule` is null and the verdict is `default`. URLs are never truncated, and each row's verdict depends only on its
    URL.

    The automaton needs one 64-byte state per glob byte and is broadcast if it has at most `max_states` states. Larger
    rule sets are stored in shards of that size, which tasks compile one at a time and apply to the unmatched URLs.
    """
    spark = pages.sparkSession
    load_shards = _distribute_rules(spark, rules, max_states)
    verdict_udf = tasks.make_chunked_udf(
        spark,
        lambda urls: _evaluate_rules(urls, load_shards(), default),
        "rule string, verdict string",
    )
    host, path = form(col("url"))
    return with_struct_fields(
        pages.withColumns({"host": host, "path": path}),
        verdict_udf(concat("host", "path")),
    )


class _RuleShard:
    """A contiguous range of globs compiled into an automaton, with each glob's rule name and verdict."""

    def __init__(self, globs: pa.Table):
        self.automaton = GlobAutomaton(globs["glob"].to_pylist())
        self.outcomes = globs.drop_columns("glob")


def _distribute_rules(
    spark: SparkSession, rules: Sequence[UrlRule], max_states: int
) -> Callable[[], Iterable[_RuleShard]]:
    """Broadcast or store the rules, and return a function that tasks call to load the shards in rule order."""
    records = [
        {"glob": glob, "rule": rule.name, "verdict": rule.verdict}
        for rule in rules
        for glob in rule.globs
    ]
    globs = pa.Table.from_pylist(records, _GLOB_SCHEMA)
    state_counts = tasks.byte_lengths(globs["glob"]) + 1
    if state_counts.sum() <= max_states:
        broadcast_shards = spark.sparkContext.broadcast([_RuleShard(globs)])
        return lambda: broadcast_shards.value
    shard_dir = new_temp_path(spark, "url_rules")
    files = []
    for shard_slice in tasks.slice_by_size(state_counts, max_states):
        buffer = pa.BufferOutputStream()
        path = f"{shard_dir}/{shard_slice.start}.parquet"
        pq.write_table(globs[shard_slice], buffer)
        filesystem.write_bytes(spark, path, buffer.getvalue().to_pybytes())
        files.append(filesystem.get_qualified_uri(spark, path))
    return functools.partial(_read_rule_shards, files)


def _read_rule_shards(files: Sequence[str]) -> Iterator[_RuleShard]:
    for fs, path in map(reach, files):
        with pq.ParquetFile(path, filesystem=fs) as parquet_file:
            globs = parquet_file.read(use_threads=False)
        yield _RuleShard(globs)


def _evaluate_rules(
    urls: pa.Array, shards: Iterable[_RuleShard], default: Verdict
) -> tasks.Columns:
    outcomes = {
        "rule": np.full(len(urls), None),
        "verdict": np.full(len(urls), default, object),
    }
    unmatched = np.arange(len(urls))
    for shard in shards:
        matches = shard.automaton.first_matches(Texts.of(urls.take(unmatched)))
        is_matched = matches < len(shard.outcomes)
        for name, values in outcomes.items():
            values[unmatched[is_matched]] = (
                shard.outcomes[name].take(matches[is_matched]).to_numpy()
            )
        if not len(unmatched := unmatched[~is_matched]):
            break
    return {name: pa.array(values, pa.string()) for name, values in outcomes.items()}


class GlobAutomaton:
    """Shift-And matcher. Each glob has a start state and one state per literal byte or `?`; a star adds a self-loop."""

    def __init__(self, globs: Sequence[str]):
        num_states = sum(len(glob.encode()) + 1 for glob in globs)
        if num_states > MAX_STATES:
            raise ValueError(
                f"an automaton of {num_states} states is too large to send to every executor"
            )
        self._enters, self._stays = np.zeros((2, 256, num_states // 64 + 1), np.uint64)
        self._initial = np.zeros(num_states // 64 + 1, np.uint64)
        final_states, state = [], -1
        for glob in globs:
            state = self._add(glob, state + 1)
            final_states.append(state)
        self._final = np.array(final_states, np.uint64)

    def _add(self, glob: str, state: int) -> int:
        def add_transition(masks: np.ndarray, accepted_bytes: np.ndarray | int) -> None:
            masks[accepted_bytes, state // 64] |= np.uint64(1 << state % 64)

        self._initial[state // 64] |= np.uint64(1 << state % 64)
        for token in re.findall(r"\\.|\*\*|.", glob, re.DOTALL):
            if token in ("*", "**"):
                add_transition(
                    self._stays, _NON_SLASH_MASK if token == "*" else _BYTE_VALUES
                )
            elif token == "?":
                state += 1
                add_transition(self._enters, _NON_SLASH_MASK & ~_UTF8_CONTINUATION_MASK)
                add_transition(self._stays, _UTF8_CONTINUATION_MASK)
            else:
                for byte in token[-1].encode():
                    state += 1
                    add_transition(self._enters, byte)
        return state

    def first_matches(self, texts: Texts) -> np.ndarray:
        """Return the index of the first matching glob for each text, or the number of globs if none matches."""
        lengths = np.diff(texts.offsets)
        longest_first = np.argsort(-lengths)
        matches = np.empty(len(texts), np.int64)
        for chunk in tasks.slice_by_size(
            np.full(len(texts), len(self._initial)), _STATE_WORDS
        ):
            rows = longest_first[chunk]
            states = self._run(texts.data, texts.offsets[rows], lengths[rows])
            accepted = (
                (states[:, self._final // 64] >> (self._final % 64)) & 1
            ).astype(bool)
            matches[rows] = np.column_stack(
                (accepted, np.ones(len(rows), bool))
            ).argmax(axis=1)
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, descending_lengths: np.ndarray
    ) -> np.ndarray:
        states = np.tile(self._initial, (len(starts), 1))
        for step, num_active in enumerate(
            np.searchsorted(-descending_lengths, -np.arange(descending_lengths[0]))
        ):
            byte = data[starts[:num_active] + step]
            state = states[:num_active]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            states[:num_active] = (shifted & self._enters[byte]) | (
                state & self._stays[byte]
            )
        return states
