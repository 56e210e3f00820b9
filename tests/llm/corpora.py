"""Small test corpora. All words and texts are synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "x",
    "ÉCOLE École école",
    "no\N{NO-BREAK SPACE}break and\x00nul",
    "😀 😀😀 漢字 " * 40,
    "a" * 3000,
    "ab" * 700,
    "echo " * 900,
    "same line\n" * 70,
    "\n\nblank\r\n\n\nlines\n",
    "### $$$ <b>|</b> 100% *&",
    "12 345",
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne pu ra si tö vé zu"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def assign_random_ids(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Key the texts by unique random IDs, which are unordered and may be negative."""
    return dict(
        zip(
            random.Random(seed).sample(range(-len(texts), 9 * len(texts)), len(texts)),
            texts,
        )
    )
