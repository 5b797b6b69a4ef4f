"""Tests for secret scanning. All keys, passwords and digests are synthetic."""

import math
import random
import string
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import avg, col, count, lit

from tallyhouse.llm import secret_scan
from tallyhouse.llm.corpus import vocabulary_file
from tallyhouse.llm.jobs import WORD_VOCABULARY
from tallyhouse.llm.secret_patterns import find_candidate_spans
from tests.llm.samples import documents, generate_text
from tests.support import collect_multiset, create_df, rows

SECRET_KEY = "q7Zp2Lm9Xc4Vb8Nw1Rt6Ky3H"


def findings(spark, seed):
    """Build labelled secrets and false positives differing only in context, path, words or length."""
    rng, docs = random.Random(seed), []
    for doc_id in range(600):
        length = rng.randint(18, 40)
        key = (
            "".join(rng.choices(string.ascii_letters + string.digits, k=length)) + "a1"
        )
        placeholder = "".join(
            rng.choices(["Example", "Replace", "Your", "Value", "Here"], k=5)
        )
        line, path = [
            (f"token = {key}", "src/settings.py"),
            (f"api_key: {key}", "deploy/prod.yaml"),
            (f"checksum {key}", "src/settings.py"),
            (f"token = {key}", "tests/fixtures.py"),
            (f"token = {placeholder}", "src/settings.py"),
            (f"token = {key[:7]}", "src/settings.py"),
        ][doc_id % 6]
        docs.append(
            (
                doc_id,
                f"{generate_text(seed + doc_id, 6)} {line} {generate_text(seed - doc_id, 6)}",
                path,
            )
        )
    candidates = secret_scan.find_candidates(
        create_df(spark, "doc_id long, text string, source string", *docs)
    )
    return candidates.withColumn("is_secret", col("doc_id") % 6 < 2)


@pytest.fixture(scope="module")
def dictionary():
    return secret_scan.read_dictionary(vocabulary_file(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def model(spark, dictionary):
    return secret_scan.train(
        findings(spark, 1_000), dictionary, max_findings=500, trees=20
    )


def test_random_forest_works_in_session_with_observed_metrics(spark, model):
    spark.range(1).observe(Observation(), count("*")).collect()
    candidates = findings(spark, 9_000)
    predictions = secret_scan.classify(candidates, model)
    assert (
        predictions.where(col("probability").between(0, 1)).count()
        == candidates.count()
        > 0
    )


def test_distinguishes_secrets_from_false_positives_on_held_out_data(spark, model):
    predictions = secret_scan.classify(findings(spark, 9_000), model)
    is_correct = ((col("probability") >= 0.5) == col("is_secret")).cast("int")
    accuracy_by_case = rows(predictions.groupBy(col("doc_id") % 6).agg(avg(is_correct)))
    assert (
        len(accuracy_by_case) == 6
        and min(accuracy for _, accuracy in accuracy_by_case) > 0.9
    )


def test_candidate_spans_exclude_variable_names(spark):
    text = f'😀 {SECRET_KEY} SERVICE_API_KEY={SECRET_KEY} "pwd": "hunter22" db://me:pa55@host internationalization'
    candidates = secret_scan.find_candidates(documents(spark, [(1, text)])).collect()
    expected = [
        ("opaque", SECRET_KEY),
        ("assigned", SECRET_KEY),
        ("assigned", "hunter22"),
        ("url", "pa55"),
    ]
    assert [(row.kind, text[row.start : row.end]) for row in candidates] == expected


@pytest.mark.parametrize(
    ("line", "value"),
    [
        ('password    = "{}"', "Tr0ub4dor&3"),
        ('password := "{}"', "Tr0ub4dor&3"),
        ("'password' => '{}',", "Tr0ub4dor&3"),
        ('password = "{}"', "ab,cd;Tr0ub4dor"),
        (f"db://{'u' * 65}:{{}}@host/x", "p@ss"),
        ('password = "{}"', "correct horse battery"),
        ('config["SECRET_KEY_BASE"] =\n  "{}"', 'say \\"hi\\"'),
        ("pwd <- '{}'", "it''s"),
        ('api_key: str = "{}"', "abc"),
        ('token = """{}"""', 'two\n"lines" here'),
        ('password = "{}\nnext line', "never closed"),
        ("Server=x;Password={};Pooling=no", "ab,cd"),
        (
            "-----BEGIN EC PRIVATE KEY-----\n{}-----END EC PRIVATE KEY-----",
            "made\nup\n",
        ),
    ],
)
def test_detects_and_redacts_entire_value(spark, line, value):
    docs = documents(spark, [(1, f"é {line.format(value)} 😀")])
    assert rows(secret_scan.find_candidates(docs).select("value")) == [(value,)]
    if " " in value:
        scanned = secret_scan.scan(docs, secret_scan.SecretModel(None, frozenset()))
        assert scanned.first().redacted_text == f"é {line.format('[SECRET]')} 😀"


def test_detects_candidates_across_assignment_syntaxes():
    rng, text, expected_spans = random.Random(1), "", set()
    names = ["password", '"apiKey"', "DB_PASSWD_2", "x.client-secret", "env['TOKEN']"]
    paddings = ["", " ", "\t" * 2, " " * 300]
    quotes = ["", '"', "'", "`", "'''"]
    operators = ["=", ":", ":=", "=>", "=="]
    for name, operator, padding, quote in product(names, operators, paddings, quotes):
        characters = (
            string.ascii_letters + string.digits + "&#!/é" + (" ,;:=" if quote else "")
        )
        value = "".join(rng.choices(characters, k=rng.choice([1, 5, 40, 900])))
        text += (
            f"{generate_text(len(text), 3)} {name}{padding}{operator}{padding}{quote}"
        )
        expected_spans.add((len(text), len(text) + len(value), "assigned"))
        text += f"{value}{quote}{rng.choice([' ', ', ', ';\n'])}"
    assert {
        span for span in find_candidate_spans(text) if span[2] == "assigned"
    } == expected_spans


def test_detects_secrets_nested_in_a_benign_value():
    text = f'token_url = "https://me:pa55@host/?id={SECRET_KEY}" tokenizer = fast'
    candidates = [
        (kind, text[start:end]) for start, end, kind in find_candidate_spans(text)
    ]
    assert (
        candidates[1:] == [("url", "pa55"), ("opaque", SECRET_KEY)]
        and candidates[0][0] == "assigned"
    )


@pytest.mark.parametrize(
    "unit",
    [
        "key",
        "key ",
        'key="',
        "key=\\",
        "key=a,",
        "key=\n",
        "://a:",
        "://a:b@c",
        " ",
        "a1/",
    ],
)
def test_megabytes_of_near_matches_are_scanned_in_linear_time(unit):
    text = f"PRIVATE KEY----- key: {unit * (2_000_000 // len(unit))}"
    assert all(
        0 <= start < end <= len(text) for start, end, _ in find_candidate_spans(text)
    )


def test_features_match_reference(spark):
    def classify_byte(byte):
        return next(
            (
                n
                for n, predicate in enumerate(predicates, 1)
                if predicate(bytes([byte]))
            ),
            0,
        )

    def hash_words(words, n_buckets):
        return [
            any(crc32(w.encode()) % n_buckets == bucket for w in words)
            for bucket in range(n_buckets)
        ]

    predicates = (bytes.islower, bytes.isupper, bytes.isdigit)
    value = "myPassWord7é7-x"
    data = value.encode()
    entropy = sum(
        n / len(data) * math.log2(len(data) / n) for n in Counter(data).values()
    )
    transition_counts = Counter(pairwise(map(classify_byte, data)))
    transition_rates = [
        transition_counts[pair] / len(data) for pair in product(range(4), repeat=2)
    ]
    context_features = (
        hash_words(["src", "app", "py"], 32)
        + hash_words(["db", "key"], 96)
        + hash_words(["then", "it"], 32)
    )
    schema = "path string, before string, value string, after string"
    finding = create_df(
        spark, schema, ("src/App.py", "set the DBKey = ", value, " then IT ends")
    )
    actual = secret_scan._with_features(
        finding, frozenset(["pass", "sword", "other"])
    ).first()
    dictionary_coverage = [
        len("PassWord") / size for size in (len(value), len("myPassWordéx"))
    ]
    expected = [
        len(data),
        entropy,
        *transition_rates,
        *dictionary_coverage,
        len("sword"),
        *map(int, context_features),
    ]
    assert actual.features.toArray().tolist() == pytest.approx(expected)


def test_model_generalizes_to_held_out_groups_in_cross_validation(spark, dictionary):
    rng, labelled = random.Random(2), []
    alphabets = [
        string.ascii_letters + string.digits + extra
        for extra in ("", "+/", "-_", "!#$")
    ]
    phrases = [
        "Your Example Value",
        "replace this text",
        "INSERT TOKEN HERE",
        "Some Sample Name",
    ]
    for _, name, group in product(
        range(25), ["token", "password", "api_key"], range(4)
    ):
        key = "".join(rng.choices(alphabets[group], k=rng.randint(12, 40)))
        placeholder = "_-."[group % 3].join(rng.choices(phrases[group].split(), k=4))
        labelled += [
            (f"key {group}", name, key, True),
            (f"text {group}", name, placeholder, False),
        ]
    labelled_df = create_df(
        spark, "sort string, before string, value string, is_secret boolean", *labelled
    )
    findings_df = labelled_df.withColumns(dict.fromkeys(["path", "after"], lit("")))
    metrics = secret_scan.evaluate(findings_df, dictionary, "sort", folds=4)
    n_secrets, n_flagged, true_positives = (
        metrics.groupBy().sum("secrets", "flagged", "caught").first()
    )
    assert (
        n_secrets == 300
        and true_positives / n_secrets > 0.95
        and true_positives / n_flagged > 0.9
    )


def test_redacts_only_the_secret_in_each_duplicate_row(spark, model):
    row = (1, f"😀 new token = {SECRET_KEY} and then checksum {SECRET_KEY} ends")
    docs = documents(spark, [row, row]).withColumn("source", lit("src/settings.py"))
    scanned = secret_scan.scan(docs, model).select("n_candidates", "redacted_text")
    assert (
        rows(scanned)
        == [(2, f"😀 new token = [SECRET] and then checksum {SECRET_KEY} ends")] * 2
    )


def test_edge_case_rows_are_not_redacted(spark, model, odd_rows):
    scanned = secret_scan.scan(documents(spark, odd_rows), model)
    assert collect_multiset(
        scanned.select("doc_id", "redacted_text")
    ) == collect_multiset(odd_rows)


@pytest.mark.parametrize(("label", "secrets"), [(None, 2), (False, 0)])
def test_flags_all_candidates_without_labels_and_none_with_only_negatives(
    spark, label, secrets
):
    docs = documents(spark, [(1, f"{SECRET_KEY} {'key1' * 200_000}")])
    labelled = secret_scan.find_candidates(docs).withColumn("is_secret", lit(label))
    scanned = secret_scan.scan(docs, secret_scan.train(labelled, frozenset(), trees=2))
    assert len(scanned.first().secrets) == secrets
