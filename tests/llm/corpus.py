"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import create_df

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row key count score gone document text_hash set_id ids n_tokens terms place line line_id
    lines_removed bucket root found _row _word toxic stays""".split()

_SYLLABLES = "ka lo mi ne su ra te vo bi du fa ge".split()


def generate_text(seed: int, num_words: int, words_per_line: int = 10**9) -> str:
    """Generate text from synthetic words, a few of them frequent and most of them rare."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def replace_words(text: str, step: int, start: int = 0) -> str:
    """Replace every ``step``-th word of the text, beginning at index ``start``."""
    words = text.split(" ")
    words[start::step] = [f"new{i}x{step}" for i in range(start, len(words), step)]
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n \n"),
    (4, "x"),
    (5, "12345 ... !!!"),
    (6, "It's  a  test \n\n  We'll see　 größe 😀😀 漢字かな\x00\x1c \x85 end  "),
    (7, generate_text(1, 40)),
    (7, generate_text(1, 40)),
    (8, generate_text(2, 40, 8)),
    (8, generate_text(3, 40, 8)),
    (None, generate_text(4, 40)),
    (None, None),
    (-(2**63), generate_text(5, 60, 7)),
    (2**63 - 1, generate_text(5, 60, 7)),
    (9, generate_text(6, 200_000, 2_000)),
    (10, "a" * 30_000 + " " + "ab" * 5_000),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with extra columns that collide with operator columns."""
    docs_df = create_df(spark, rows, "doc_id long, text string").coalesce(3)
    return docs_df.withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


def tokenize_lowercase(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def sort_rows(rows) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def brute_force_clusters(
    sets: list[set], threshold_pct: int
) -> tuple[list[int], list[int]]:
    """Cluster by all-pairs Jaccard; return each set's root (lowest cluster index) and degree."""
    roots, degrees = list(range(len(sets))), [0] * len(sets)
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return roots, degrees
