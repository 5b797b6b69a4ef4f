"""Test that speculative BPE matches the tokenizers library on token IDs and decoded text."""

import json
import random

import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tallyhouse.llm.corpus import vocabulary_file
from tallyhouse.llm.merges import Merges
from tallyhouse.llm.ragged import Ragged
from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import collect_multiset, create_df, rows

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"


def apply_merges_stepwise(symbols, rules):
    ranks = {
        (left, right): (rank, merged)
        for rank, (left, right, merged) in enumerate(rules)
    }
    tokens = list(symbols)
    while candidates := [
        (*ranks[pair], pos)
        for pos, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in ranks
    ]:
        _, merged, pos = min(candidates)
        tokens[pos : pos + 2] = [merged]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_verify_accepts_exactly_the_correct_proposals(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 25:
        vocabulary = range(3 + len(pairs))
        pair = tuple(min(rng.choices(vocabulary, k=3)) for _ in range(2))
        pairs.setdefault(pair, len(vocabulary))
    rules = [(*pair, merged) for pair, merged in pairs.items()]
    words = [
        rng.choices(range(3), k=rng.choice([1, 2, 4, 6, 9, 80])) for _ in range(300)
    ]
    expected = [apply_merges_stepwise(word, rules) for word in words]

    merges = Merges(rules, 28)
    symbols = Ragged.from_lists(words)
    proposed = merges.propose(symbols)
    is_correct = [
        tokens.tolist() == reference
        for tokens, reference in zip(proposed, expected, strict=True)
    ]
    assert merges.verify(proposed).tolist() == is_correct and set(is_correct) == {
        True,
        False,
    }
    assert [tokens.tolist() for tokens in merges.encode(symbols)] == expected


@pytest.mark.parametrize("name", [WORD_LEVEL, BYTE_LEVEL])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(2)
    path = vocabulary_file(name)
    parts = [
        *" \n\t\x1f\xa0　́aeİΣß漢😀1²!'",
        "'s",
        "'LL",
        "the",
        "</w>",
        "<|endoftext|>",
    ]
    docs = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(parts, k=25))) for n in range(100, 600)),
    ]
    tokenizer = Tokenizer.from_file(str(path))
    expected = []
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append(
            (
                doc_id,
                len(ids),
                tuple(ids),
                tokenizer.decode(ids, skip_special_tokens=False),
            )
        )
    result = bpe.decode(bpe.encode(documents(spark, docs), path), path).collect()
    actual = [
        (row.doc_id, row.n_tokens, tuple(row.token_ids), row.decoded) for row in result
    ]
    assert collect_multiset(actual) == collect_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert rows(bpe.round_trip(documents(spark, []), vocabulary_file(WORD_LEVEL))) == []


def test_null_and_unknown_ids_are_skipped(spark):
    token_ids_df = create_df(
        spark, "token_ids array<int>", (None,), ([],), ([0, None, -5, 10**6, 1],)
    )
    decoded = bpe.decode(token_ids_df, vocabulary_file(WORD_LEVEL)).select(
        col("decoded")
    )
    assert rows(decoded) == [("",), ("",), ('! "',)]


def test_rejects_tokenizer_with_dropout(spark, tmp_path):
    config = json.loads(vocabulary_file(WORD_LEVEL).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), tmp_path / "tokenizer.json")
