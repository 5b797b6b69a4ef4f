"""Test groups, links and counts against encoding whole texts and intersecting token boundaries."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyhouse.llm import diagonal, jobs
from tallyhouse.llm.alignment import align, count_linked_pairs, with_link_counts
from tallyhouse.llm.corpus import vocabulary_file
from tallyhouse.llm.ragged import Ragged
from tallyhouse.llm.token_pairs import TokenizerPair
from tallyhouse.plans.checkpoints import materialize
from tests.llm import brute_force
from tests.llm.samples import documents, generate_text
from tests.support import collect_multiset


@pytest.fixture(scope="module")
def files():
    return vocabulary_file(jobs.BYTE_TOKENIZER), vocabulary_file(jobs.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def groups_of(files):
    tokenizer_a = Tokenizer.from_file(str(files[0]))
    tokenizer_b = SentencePieceProcessor(model_file=str(files[1]))
    tokenizer_a.encode_special_tokens = True
    printable = [n for n in range(256) if chr(n).isprintable() and n != 32]
    char_to_byte = {chr(n): n for n in printable}
    char_to_byte |= {
        chr(256 + i): n for i, n in enumerate(sorted({*range(256)} - {*printable}))
    }

    def piece_bytes(token):
        piece = tokenizer_b.id_to_piece(token).replace("▁", " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token)
            else piece.encode()
        )

    def compute_groups(text):
        encoded = tokenizer_a.encode(f" {text or ''}", add_special_tokens=False)
        token_bytes = (bytes(map(char_to_byte.get, token)) for token in encoded.tokens)
        sides = [*zip(encoded.ids, token_bytes, strict=True)], [
            (token, piece_bytes(token)) for token in tokenizer_b.encode(text or "")
        ]
        is_lossless = all(
            b"".join(s for _, s in side) == f" {text}".encode() for side in sides
        )
        return brute_force.align_tokens(*sides) if text and is_lossless else []

    return compute_groups


def assert_equals_brute_force(spark, files, groups_of, docs, **options):
    groups = [groups_of(text) for _, text in docs]
    links = [Counter() for _ in docs]
    for doc_groups, doc_links in zip(groups, links, strict=True):
        for a, b in doc_groups:
            for (a_id, m), (b_id, n) in product(Counter(a).items(), Counter(b).items()):
                doc_links[a_id, b_id] += m * n
    counts = Counter(pair for doc_links in links for pair in doc_links)
    max_counts = Counter()
    expected = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), doc_groups, doc_links in zip(docs, groups, links, strict=True):
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in doc_groups
        )
        sizes = [sum(len(group[side]) for group in doc_groups) for side in (0, 1)]
        n_best = sum(
            freq
            for pair, freq in doc_links.items()
            if counts[pair] == max_counts[pair[0]]
        )
        count_sum = sum(freq * counts[pair] for pair, freq in doc_links.items())
        expected.append(
            (
                doc_id,
                *sizes,
                len(doc_groups),
                doc_links.total(),
                n_best,
                count_sum,
                serialized,
            )
        )

    clashing_columns = dict.fromkeys(
        ["groups", "links", "n_best", "a_id", "uses"], lit("extra")
    )
    aligned = materialize(
        align(documents(spark, docs).withColumns(clashing_columns), *files)
    )
    pairs = materialize(count_linked_pairs(aligned))
    assert collect_multiset(pairs) == collect_multiset(
        [(*pair, n, n == max_counts[pair[0]]) for pair, n in counts.items()]
    )
    columns = "doc_id n_a n_b n_groups n_links n_best count_sum groups".split()
    assert collect_multiset(
        with_link_counts(aligned, pairs, **options).select(*columns)
    ) == collect_multiset(expected)
    return expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "b", "ab", "ab", "ab"]), max_size=70), max_size=5
    )
)
def test_group_offsets_match_shared_token_boundaries(sequences):
    sequences = [[*sequence, "ab"] for sequence in sequences]
    boundaries = Ragged.of(
        np.arange(1, sum(map(len, sequences)) + 1),
        np.array([*map(len, sequences)], int),
    )
    boundary_sides = [sides for sequence in sequences for sides in sequence]
    a, b = (
        boundaries.where(np.array([side in sides for sides in boundary_sides], bool))
        for side in "ab"
    )
    shared_ends = np.intersect1d(a.values, b.values).tolist()
    for ends, offsets in zip((a, b), diagonal.group_offsets(a, b), strict=True):
        assert offsets[0] == 0 and ends.values[offsets[1:] - 1].tolist() == shared_ends


def test_find_first_match_uses_logarithmic_number_of_probes():
    widths = []

    def is_at_least_one_million(_, tokens):
        widths.append(len(tokens))
        return tokens >= 1_000_000

    actual = diagonal._find_first_match(
        is_at_least_one_million, np.array([0]), np.array([5_000_000])
    )
    assert actual.tolist() == [1_000_000] and widths == [2 << n for n in range(19)]


@pytest.mark.parametrize("broadcast", [2_000_000, 50, 0])
def test_handles_whitespace_and_special_tokens(
    spark, as_if_huge, files, groups_of, broadcast
):
    rng = random.Random(1)
    parts = [
        *"   \n\r\t\0\x1c\x85\xa0 　'é😀漢—¿1.",
        "the",
        "'s",
        "<s>",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(1_500)]
    texts += [
        generate_text(n, 120, language)
        for language in ("en", "de", "ru")
        for n in range(5)
    ]
    docs = list(enumerate([*texts, "<0x41> <unk>", " ", "a ", "a  b"]))
    assert_equals_brute_force(
        spark, files, groups_of, docs, max_broadcast_pairs=broadcast
    )


def test_lossy_tokenization_yields_no_tokens(spark, files, groups_of):
    texts = [
        generate_text(1),
        f"{generate_text(1)} a▁b {generate_text(2)}",
        "▁",
        generate_text(2),
    ]
    results = assert_equals_brute_force(spark, files, groups_of, list(enumerate(texts)))
    assert [row[1:] for row in results[1:3]] == [(0, 0, 0, 0, 0, 0, "")] * 2


def test_counts_billions_of_links_without_materializing_them(spark, files, groups_of):
    # The tokenizers pair these letters differently, so they share no boundary within a run.
    runs = ["er" * 50_000, f"{'rn' * 90} rn {'bn' * 40} {'rn' * 30}", "a" * 5_000]
    results = assert_equals_brute_force(spark, files, groups_of, list(enumerate(runs)))
    assert max(row[4] for row in results) > 1_000_000_000


def test_handles_edge_case_rows(spark, files, groups_of, odd_rows):
    assert_equals_brute_force(spark, files, groups_of, odd_rows)


def test_rejects_non_byte_level_tokenizer(files):
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            vocabulary_file(jobs.WORD_VOCABULARY).read_bytes(), files[1].read_bytes()
        )
