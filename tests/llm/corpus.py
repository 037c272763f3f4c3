"""Synthetic test documents and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SYLLABLES = {
    "north": ["sk", "yr", "hj", "ald", "vi", "ng", "ør", "tt"],
    "south": ["la", "mo", "ci", "ón", "que", "ra", "do", "za"],
    "east": ["ше", "ко", "ва", "ни", "ст", "ль", "ар", "мы"],
}


def generate_text(seed: int, n_words: int, language: str = "south") -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [20, 2, 2, 1])[0]
        for word in random_words
    ).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(seed)
    edited_words = words(text)
    for index in rng.sample(range(len(edited_words)), n_edits):
        edited_words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(edited_words)


def edge_case_documents() -> list[Document]:
    """Return documents with null, empty, blank, huge and periodic texts, and null, negative and duplicate ids."""
    shared_text = generate_text(1, 120)
    return [
        (-5, shared_text),
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "12345 !!! 678"),
        (
            5,
            "Émile's naïve café\u00a0— 東京 🙂 e\u0301 \x00 \x1c İ <|endoftext|>  two  spaces \n\n end ",
        ),
        (6, shared_text),
        (6, shared_text),
        (7, generate_text(2, 90)),
        (7, generate_text(3, 70) + " " + generate_text(2, 90)),
        (None, shared_text),
        (None, None),
        (8, generate_text(4, 40_000)),
        (9, "ab " * 3_000),
        (10, "x" * 5_000 + " " + "ab " * 80),
        (2**62, generate_text(3, 70)),
    ]


def table(
    spark: SparkSession, documents: Iterable[Document], **extra_columns: Sequence
) -> DataFrame:
    """Create a DataFrame from the documents and any ``extra_columns``."""
    documents = list(documents)
    ids = [doc_id for doc_id, _ in documents]
    texts = [text for _, text in documents]
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **extra_columns,
    }
    return spark.createDataFrame(pa.table(columns))


def sorted_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(tokens: Sequence, width: int) -> list:
    """Return every window of ``width`` consecutive tokens."""
    return [tokens[start : start + width] for start in range(len(tokens) - width + 1)]


def removal_masks(
    sequences: Sequence[tuple[int | None, Sequence]], width: int
) -> list[list[bool]]:
    """For each ``(doc_id, tokens)``, flag the tokens in windows that also occur in a document with a smaller id."""
    min_id_by_window: dict = {}
    for doc_id, tokens in sequences:
        for window in sliding_windows(tokens, width) if doc_id is not None else ():
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    masks = [[False] * len(tokens) for _, tokens in sequences]
    for (doc_id, tokens), mask in zip(sequences, masks):
        for start, window in enumerate(sliding_windows(tokens, width)):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                mask[start : start + width] = [True] * width
    return masks


def mask_to_spans(mask: Sequence[bool]) -> list[tuple[int, int]]:
    """Return the ``(start, length)`` of each maximal run of True values."""
    return [
        (match.start(), len(match[0])) for match in re.finditer(b"\x01+", bytes(mask))
    ]


def shingles(text: str | None) -> frozenset:
    """Return the text's distinct five-word shingles, lowercasing ASCII letters only."""
    lowercase_words = tuple(word.encode().lower() for word in words(text))
    return frozenset(
        sliding_windows(lowercase_words, min(5, len(lowercase_words)))
        if lowercase_words
        else ()
    )


def brute_force_components(documents: Sequence[Document]) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, linking pairs with Jaccard similarity >= 0.75."""
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in documents if doc_id is not None
    ]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        n_common = len(left & right)
        if (
            n_common
            and 100 * n_common >= 75 * (len(left) + len(right) - n_common)
            and components[left_id] != components[right_id]
        ):
            low, high = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return components


def expected_byte_dedup(documents: Sequence[Document], width: int) -> list[tuple]:
    """Return each document's id, byte count, removed byte count, removed spans and remaining bytes."""
    sequences = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    return [
        (
            doc_id,
            len(raw),
            sum(mask),
            mask_to_spans(mask),
            bytes(b for b, removed in zip(raw, mask) if not removed),
        )
        for (doc_id, raw), mask in zip(sequences, removal_masks(sequences, width))
    ]


def expected_word_dedup(documents: Sequence[Document], width: int) -> list[tuple]:
    """Return the word-level equivalent of ``expected_byte_dedup``."""
    sequences = [(doc_id, tuple(words(text))) for doc_id, text in documents]
    return [
        (
            doc_id,
            len(tokens),
            sum(mask),
            mask_to_spans(mask),
            " ".join(w for w, removed in zip(tokens, mask) if not removed),
        )
        for (doc_id, tokens), mask in zip(sequences, removal_masks(sequences, width))
    ]
