"""Small test corpora and reference implementations of the operators. All text is synthetic."""

import itertools
import random
import re
from collections.abc import Callable, Sequence

import pyarrow as pa

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "a",
    "  two  spaces  ",
    "one\r\ntwo\rthree\n\nfour\n",
    "ÉÎ İ ſ K жёлтый 한국어 👍 é nul\0byte",
    "no\xa0break line\x85next\x1cfile",
    "<s> </s> <unk> <0x41>",
    "x" * 30_000,
    "again " * 20_000,
]
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "id",
    "count",
    "counts",
    "size",
    "lines",
    "removed",
    "slot",
    "offset",
    "content",
    "a.b",
    "c`d",
]

_SYLLABLES = "ka lo mi ne su ra te vi do pu an el is or um ba ge fi ho ju".split()
WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in itertools.product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(
    itertools.accumulate(1 / (rank + 8) for rank in range(len(WORDS)))
)


def make_sentence(rng: random.Random, words: int) -> str:
    return (
        " ".join(
            rng.choices(WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=words)
        ).capitalize()
        + "."
    )


def prose(rng: random.Random, lines: int = 4, words: int = 25) -> str:
    return "\n".join(
        make_sentence(rng, rng.randint(words - 5, words + 5)) for _ in range(lines)
    )


def make_corrupted_text(rng: random.Random, variant: int) -> str:
    """Generate low-quality text: all caps, symbol-heavy, or pipe-separated like a navigation menu."""
    words = prose(rng).split()
    return [
        " ".join(f"{word.upper()}!!" for word in words),
        "### ".join(words),
        " | ".join(words),
    ][variant % 3]


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` words replaced at random."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(WORDS)
    return " ".join(words)


def make_rows(texts: Sequence[str | None], **overrides) -> list[dict]:
    return [
        {
            "doc_id": i,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": len(text or ""),
            **overrides,
        }
        for i, text in enumerate(texts)
    ]


def make_edge_case_rows() -> list[dict]:
    """Build rows covering the edge-case texts, a duplicate row, a duplicate id, and nulls in every column."""
    rng = random.Random(0)
    rows = make_rows([*EDGE_CASE_TEXTS, prose(rng), prose(rng)])
    null_row = dict.fromkeys(DOCUMENT.names)
    return [
        *rows,
        rows[-1],
        rows[-2] | {"text": prose(rng)},
        null_row,
        null_row | {"text": prose(rng)},
    ]


def make_df(spark, rows: list[dict], partitions: int = 3):
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT)).coalesce(
        partitions
    )


def add_conflicting_columns(docs):
    """Return ``docs`` with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    return docs.selectExpr(
        "*",
        *(f"'extra' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS),
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def classes(num_nodes: int, has_edge: Callable[[int, int], bool]) -> list[int]:
    """Label each node with the smallest index in its connected component by checking every pair."""
    labels = list(range(num_nodes))
    for a, b in itertools.combinations(range(num_nodes), 2):
        if labels[a] != labels[b] and has_edge(a, b):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels
