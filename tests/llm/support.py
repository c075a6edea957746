"""Small synthetic test corpora and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter
from hashlib import sha256

import xxhash
from pyspark.sql.functions import expr

from tillhouse.sources.tables import create_local_dataframe

WORD_PATTERN = re.compile(rb"[^\x20\x09-\x0D]+")
# Names that collide with the operators' internal columns or need special handling in SQL.
CONFLICTING_COLUMNS = (
    "block row rank key source lane bounds found lang statistics _salt _carried0 a.b a`b twice TWICE"
).split()


def generate_text(rng, num_words, vocab_size=400):
    """Generate text from synthetic words, with lower-numbered words occurring more often."""
    return " ".join(f"wö{int(vocab_size ** rng.random())}" for _ in range(num_words))


def generate_edge_case_corpus(seed=0):
    """Generate (id, text) rows with shared passages, duplicates, periodic text, nulls and repeated IDs."""
    rng = random.Random(seed)
    passages = [
        generate_text(rng, num_words) for num_words in (5, 12, 13, 14, 30, 45, 60, 200)
    ]
    texts = []
    for _ in range(60):
        parts = [generate_text(rng, rng.randrange(40)) for _ in range(3)] + rng.sample(
            passages, 2
        )
        parts.append(rng.choice(passages)[: rng.randrange(400)])
        texts.append(
            rng.choice([" ", "\n", " \t "]).join(rng.sample(parts, len(parts)))
        )
    texts += [
        None,
        "",
        " \r\n",
        "one",
        "a" * 3000,
        "ab " * 700,
        "é" * 150,
        "語" * 67,
        texts[0],
        texts[0].upper(),
    ]
    texts += [
        texts[1].replace(" ", "\x0b"),
        generate_text(rng, 30_000, 10**6) + " " + passages[-1],
        "x\x00y\xa0z",
    ]
    rows = list(zip(rng.sample(range(-20, 500), len(texts)), texts))
    unrelated_text = generate_text(rng, 80)
    return rows + [
        rows[5],
        (rows[6][0], texts[7]),
        (None, texts[8]),
        (None, None),
        (2**62, unrelated_text),
        (2**62, unrelated_text),
    ]


def create_documents_df(spark, rows, num_partitions=3):
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(num_partitions)


def with_conflicting_columns(df):
    """Append columns of various types, using the names in ``CONFLICTING_COLUMNS``."""
    expressions = [
        "map('k', 1)",
        "timestamp'2024-03-10 02:30'",
        "named_struct('a', array(1.5))",
        "NULL",
        "'kept'",
        "7",
    ]
    extra_columns = [
        expr(expressions[i % len(expressions)]) for i in range(len(CONFLICTING_COLUMNS))
    ]
    return df.select("*", *extra_columns).toDF(*df.columns, *CONFLICTING_COLUMNS)


def assert_conflicting_columns_preserved(result):
    def collect_conflicting_columns(df):
        positional_df = df.toDF(*map(str, range(len(df.columns))))
        positions = [
            str(i) for i, name in enumerate(df.columns) if name in CONFLICTING_COLUMNS
        ]
        return positional_df.select(*positions).collect()

    (expected,) = collect_conflicting_columns(
        with_conflicting_columns(result.sparkSession.range(1))
    )
    assert [
        name for name in result.columns if name in CONFLICTING_COLUMNS
    ] == CONFLICTING_COLUMNS
    assert {str(tuple(row)) for row in collect_conflicting_columns(result)} == {
        str(tuple(expected))
    }


def collect_row_counts(df, *columns):
    """Collect the rows as a multiset for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def sha256_hex(data):
    return sha256(data).hexdigest()


def split_on_whitespace(text):
    return WORD_PATTERN.findall((text or "").encode())


def reference_window_dedup(rows, window_size):
    """Yield (ID, word count, removed word count, remaining words joined by spaces) for each row."""

    def rank(doc_id):
        return float("inf") if doc_id is None else doc_id

    def iter_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    min_rank_by_window = {}
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        for _, window in iter_windows(split_on_whitespace(text)):
            min_rank_by_window.setdefault(window, rank(doc_id))
    for doc_id, text in rows:
        words = split_on_whitespace(text)
        removed_indices = {
            start + offset
            for start, window in iter_windows(words)
            if min_rank_by_window[window] < rank(doc_id)
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed_indices), b" ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )


def reference_byte_dedup(rows, min_bytes):
    """Yield (ID, byte count, removed byte count, removed span count, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(text[start : start + min_bytes])
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if hash_counts[hash(text[start : start + min_bytes])] > 1:
                removed_mask[start : start + min_bytes] = b"\1" * min_bytes
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        yield doc_id, len(text), sum(removed_mask), len(
            re.findall(b"\1+", removed_mask)
        ), remaining_bytes


def reference_simhash(text, shingle_words=3):
    words = [word.lower() for word in split_on_whitespace(text)]
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    return sum(
        2**bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(fingerprints, max_distance):
    """Return the connected components of fingerprints linked within Hamming distance ``max_distance``."""
    components = []
    for fingerprint in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any(
                (fingerprint ^ other).bit_count() <= max_distance for other in component
            )
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{fingerprint}.union(*adjacent)]
    return components


def reference_simhash_groups(rows, shingle_words=3, max_distance=3):
    """Yield (ID, unsigned fingerprint, smallest ID in the group) for each row."""
    doc_fingerprints = [
        (doc_id, reference_simhash(text, shingle_words)) for doc_id, text in rows
    ]
    for component in reference_connected_components(
        [fingerprint for _, fingerprint in doc_fingerprints], max_distance
    ):
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in component
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((*member, min_doc_id) for member in members)
