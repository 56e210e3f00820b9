"""Brute-force reference implementations of the corpus operators. A corpus is a dict of texts keyed by document ID."""

import math
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

Corpus = dict[int, str | None]
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
START, END = ("start",), ("end",)


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items: list, size: int) -> list[tuple]:
    """Return all sliding windows of `size` items. A shorter, non-empty list yields a single window."""
    return [
        tuple(items[start : start + size])
        for start in range(max(len(items) - size + 1, min(len(items), 1)))
    ]


def find_benchmark_overlaps(
    texts: Corpus, items: list[tuple], size: int = 10
) -> dict[int, tuple[int, int, list[str]]]:
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        for window in windows(tokenize(text), size):
            item_ids_by_window[window].add(item_id)
    lengths = {len(window) for window in item_ids_by_window}
    results = {}
    for doc_id, text in texts.items():
        tokens, matched_positions, matched_ids = tokenize(text), set(), set()
        for length in lengths:
            for start in range(len(tokens) - length + 1):
                if (
                    window := tuple(tokens[start : start + length])
                ) in item_ids_by_window:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        results[doc_id] = (
            len(tokens),
            len(matched_positions),
            sorted(str(item_id) for item_id in matched_ids - {None}),
        )
    return results


def find_near_duplicate_groups(
    texts: Corpus, percent: int = 75
) -> dict[int, tuple[int, int]]:
    shingle_sets = {
        doc_id: set(windows(words(lower(text)), 5)) for doc_id, text in texts.items()
    }
    doc_ids_by_shingle = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            doc_ids_by_shingle[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for (left, right), overlap in Counter(
        pair for ids in doc_ids_by_shingle.values() for pair in combinations(ids, 2)
    ).items():
        if right not in groups[left] and 100 * overlap >= percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(groups[doc_id])) for doc_id in texts
    }


def find_repeated_substrings(
    texts: Corpus, length: int
) -> dict[int, tuple[int, int, int, bytes]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        raw[start : start + length]
        for raw in encoded.values()
        for start in range(len(raw) - length + 1)
    )
    results = {}
    for doc_id, raw in encoded.items():
        removal_mask = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            if counts[raw[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\x01" * length
        clean_bytes = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        results[doc_id] = (
            len(raw),
            sum(removal_mask),
            len(re.findall(b"\x01+", removal_mask)),
            clean_bytes,
        )
    return results


def compute_text_statistics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(trigrams := windows(tokens, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def evaluate_quality_rules(
    pages: dict[int, tuple[str | None, str]], rules
) -> list[tuple[int, str, bool]]:
    """Return (ID, text without boilerplate, passes the rules) for each page, given (host, text) pairs keyed by ID."""

    def line_key(host: str | None, line: str) -> tuple:
        return host, *words(re.sub("[0-9]", "0", lower(line)))

    docs_by_line, results = defaultdict(dict), []
    for doc_id, (host, text) in pages.items():
        for line in filter(words, text.split("\n")):
            docs_by_line[line_key(host, line)][doc_id] = text
    for doc_id, (host, text) in sorted(pages.items()):
        lines, (word_count, *_, repeated_count) = text.split(
            "\n"
        ), compute_text_statistics(text)
        frequent_lines = [
            line
            for line in lines
            if len({*docs_by_line[line_key(host, line)].values()})
            > rules.max_line_documents
        ]
        original_lines = [
            line
            for line in frequent_lines
            if min(docs_by_line[line_key(host, line)]) == doc_id
        ]
        if (
            100 * len(words(" ".join(original_lines)))
            < (rules.original_percent or math.inf) * word_count
        ):
            original_lines = []
        clean_text = "\n".join(
            line
            for line in lines
            if line in original_lines or line not in frequent_lines
        )
        is_valid = (
            word_count >= rules.min_words
            and 100 * repeated_count <= rules.max_repeat_percent * word_count
        )
        results.append(
            (
                doc_id,
                clean_text,
                is_valid
                and 100 * len(words(clean_text)) >= rules.min_left_percent * word_count,
            )
        )
    return results


def match_url_rule(
    url: str | None, sites: dict[str, str]
) -> tuple[str, str, str | None]:
    """Return the URL's host, its path and the longest matching site rule."""
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    labels = lower(host).split(".")
    candidates = [".".join(labels[start:]) + path for start in range(len(labels))]
    matches = [
        site
        for site in sites
        if any(candidate.startswith(site) for candidate in candidates)
    ]
    return lower(host), path, max(matches, key=len, default=None)


def deduplicate_lines(
    texts: Corpus, min_lines: int = 3, min_chars: int = 200, max_copies: int = 5
) -> dict[int, tuple]:
    """Remove previously seen maximal runs and frequent lines, returning their (first, last) ranges and the clean text."""
    line_counts = Counter(
        line.strip(" \t\r\v\f")
        for text in texts.values()
        for line in (text or "").split("\n")
    )
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = (text or "").split("\n")
        line_numbers = [number for number, line in enumerate(lines) if words(line)]
        non_blank_lines = tuple(
            lines[number].strip(" \t\r\v\f") for number in line_numbers
        )
        runs, deleted, frequent, previous_end = [], set(), set(), 0
        for start in range(len(non_blank_lines)):
            candidates = [
                non_blank_lines[start:end]
                for end in range(start + 1, len(non_blank_lines) + 1)
            ]
            run = max((run for run in candidates if run in seen), key=len, default=())
            seen.update(candidates)
            end = start + len(run)
            if (
                run
                and end > previous_end
                and (len(run) >= min_lines or sum(map(len, run)) >= min_chars)
            ):
                runs.append((line_numbers[start], line_numbers[end - 1]))
                deleted.update(line_numbers[start:end])
            if run and line_counts[non_blank_lines[start]] > max_copies:
                frequent.add(line_numbers[start])
            previous_end = end
        runs = sorted(runs + [(number, number) for number in frequent - deleted])
        deleted |= frequent
        clean_text = "\n".join(
            line for number, line in enumerate(lines) if number not in deleted
        )
        results[doc_id] = (runs, None if text is None else clean_text)
    return results


def compute_mixing_targets(sizes: dict, weights: dict, max_copies: int = 3) -> dict:
    capped = set()
    while True:
        remaining = sum(sizes.values()) - sum(
            max_copies * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            s: (
                max_copies * sizes[s]
                if s in capped
                else remaining * weights[s] / uncapped_weight
            )
            for s in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_copies * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


class KneserNey:
    """Reference Kneser-Ney language model, using the textbook recursion over dicts keyed by n-gram tuples."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.counts = {
            order: Counter(gram for text in texts for gram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(gram[1:] for gram in self.counts[length + 1])
        self.discounts = {
            length: self._estimate(Counter(counts.values()))
            for length, counts in self.counts.items()
        }
        self.totals, self.set_aside = Counter(), Counter()
        for length, counts in self.counts.items():
            for gram, count in counts.items():
                self.totals[gram[:-1]] += count
                self.set_aside[gram[:-1]] += self.discounts[length][min(count, 3)]

    @staticmethod
    def _estimate(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(estimates) > 0:
                return [0, *estimates]
        return [0, 0.5, 1, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        return windows(
            [START] * (self.order - 1) + words(lower(text)) + [END], self.order
        )

    def probability(self, gram: tuple) -> float:
        if not gram:
            return 1 / (len(self.counts[1]) + 1)
        lower_order_prob = self.probability(gram[1:])
        count = self.counts[len(gram)][gram]
        context = gram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        discounted_count = count - self.discounts[len(gram)][min(count, 3)]
        return (
            discounted_count + self.set_aside[context] * lower_order_prob
        ) / self.totals[context]

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(gram)) for gram in self.grams(text))


def count_phrases(
    docs: list[tuple[str | None, str | None]], max_words: int = 3
) -> Counter:
    """Count each (lang, phrase) in rows of (lang, text). The empty phrase is counted once per word."""
    counts = Counter()
    for lang, text in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(tokens)):
                for end in range(start, min(start + max_words, len(tokens)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(tokens[start:end])
                    ] += 1
    return counts


def rank_collocations(
    docs: list[tuple], min_count: int = 10, max_words: int = 3, limit: int = 2000
) -> list[tuple]:
    """Return rows of (lang, rank, phrase, count, left count, right count, language word count, score)."""
    counts = count_phrases(docs, max_words)
    rows_by_lang = defaultdict(list)
    nested = set()
    candidates = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    for (lang, phrase), count in candidates.items():
        subphrases = (
            window
            for size in range(2, len(phrase))
            for window in windows(list(phrase), size)
        )
        nested.update(
            (lang, window) for window in subphrases if 2 * count >= counts[lang, window]
        )
    for lang, phrase in candidates.keys() - nested:
        count = counts[lang, phrase]
        split_counts = [
            (counts[lang, phrase[:split]], counts[lang, phrase[split:]])
            for split in range(1, len(phrase))
        ]
        scores = [10**6 * count**2 // (left * right) for left, right in split_counts]
        rows_by_lang[lang].append(
            (
                " ".join(phrase),
                count,
                *split_counts[scores.index(min(scores))],
                counts[lang, ()],
                min(scores),
            )
        )
    ranked = {
        lang: sorted(rows, key=lambda row: (-row[-1], -row[1], row[0].encode()))
        for lang, rows in rows_by_lang.items()
    }
    return sorted(
        (lang, rank, *row)
        for lang, rows in ranked.items()
        for rank, row in enumerate(rows[:limit], 1)
    )
