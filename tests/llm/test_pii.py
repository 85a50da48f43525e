"""Tests for PII detection: seed rules against reference regexes, and context bootstrapping."""

from __future__ import annotations

import random

from duebook.llm import pii
from tests.llm import brute_force
from tests.support import to_multiset

# All addresses, numbers, credentials and identifiers in this file are synthetic test data.
FRAGMENTS = (
    *("a@b.co", "x.y+z@mail.example.org", "10.0.0.255", "1.2.3.256", "001.2.3.0004"),
    *("4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+49.30"),
    *"@._-+ \n09aé😀",
)


def collect_spans(docs, known=None, **settings) -> list[tuple]:
    rows = pii.find_personal_data(
        docs, pii.BootstrapConfig(**settings), known
    ).collect()
    return [(doc_id, [span[:3] for span in spans]) for doc_id, spans in rows]


def collect_discovered_identifiers(corpus, texts: list[str], **settings) -> list[str]:
    rows = collect_spans(corpus(enumerate(texts)), **settings)
    return sorted(
        texts[n][start:end]
        for n, spans in rows
        for kind, start, end in spans
        if kind == "identifier"
    )


def test_seed_spans_match_reference_regexes(corpus):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 9))) for _ in range(1500)]
    rows = [
        *enumerate([*texts, "a@b.c_d@e.f", None, ""]),
        (0, texts[0]),
        (None, "a@b.co"),
    ]
    actual = collect_spans(corpus(rows), min_confidence=2.0)
    assert to_multiset(actual) == to_multiset(
        (doc_id, brute_force.find_seed_spans(text)) for doc_id, text in rows
    )


def test_long_runs_are_matched_in_linear_time(corpus):
    text = f"{'a' * 1_000_000} {'1 ' * 200_000}x{'7' * 500_000} b@c{'.d' * 100_000} 1.2.3.4"
    [(_, spans)] = collect_spans(corpus([(1, text)]))
    email_start = text.index("b@c")
    assert spans == [
        ("email", email_start, len(text) - 8),
        ("ip", len(text) - 7, len(text)),
    ]


def test_confidence_propagates_from_seeds_through_discovered_identifiers(corpus):
    handles = [f"user{n}#77" for n in range(8)]
    texts = [
        *(f"please reach me at person{n}@example.org" for n in range(40)),
        *(f"reach me at {handle}" for handle in handles),
        *(f"my handle: {handle}" for handle in [*handles, "other-42x"]),
        *(f"order number {100_000 + n}" for n in range(10)),
        "reach me at 1.2.3.999",
        "reach me at home",
    ]
    assert collect_discovered_identifiers(corpus, texts, iterations=1) == sorted(
        handles * 2
    )
    assert collect_discovered_identifiers(corpus, texts) == sorted(
        [*handles * 2, "other-42x"]
    )
    patterns = {
        row.pattern
        for row in pii.learn_trusted_patterns(corpus(enumerate(texts))).collect()
    }
    assert patterns == {"at <>", "me at <>", "handle: <>", "my handle: <>"}


def test_affixes_form_patterns_without_masking_context_patterns(corpus):
    seeds = [
        f"{prefix}p{n}@example.org"
        for n in range(9)
        for prefix in ("write to ", "contact=")
    ]
    texts = [*seeds, 'write to "box-2041"', "contact=desk77x", "version=10b-rc2"]
    assert collect_discovered_identifiers(corpus, texts) == ["box-2041", "desk77x"]


def test_known_identifiers_bootstrap_detection_of_unseen_identifiers(spark, corpus):
    member_ids = [str(700_100 + n) for n in range(10)]
    texts = [
        *(f"welcome back, member {member_id}" for member_id in member_ids),
        "invoice 990017 is due",
    ]
    known_rows = [(int(member_id),) for member_id in member_ids[:8] * 2] + [
        (None,),
        (123_456,),
    ]
    assert collect_discovered_identifiers(corpus, texts) == []
    assert (
        collect_discovered_identifiers(
            corpus, texts, known=spark.createDataFrame(known_rows, "id long")
        )
        == member_ids
    )


def test_field_names_and_key_formats_seed_bootstrapping(corpus):
    passwords = [f"hunter{n}x" for n in range(6)]
    access_key = "AKIA" + "EXAMPLE0" * 2
    texts = [
        *(f'{{"db_password": "{value}"}}' for value in passwords),
        *(f"log in with {value}" for value in [*passwords, "unseen42"]),
        f"rotate {access_key} today",
        "bypassword=build-17 tokens: 1200000 the token 4400123",
    ]
    assert collect_discovered_identifiers(corpus, texts) == sorted(
        [*passwords * 2, "unseen42", access_key]
    )


def test_field_values_and_keys_do_not_require_digits_or_minimum_length(corpus):
    # Synthetic credentials.
    access_key = "AKIA" + "EXAMPLEX" * 2
    expected_by_text = {
        "password=correcthorse": ["correcthorse"],
        "😀 username: jsmith, then more": ["jsmith"],
        "?user_id=al&token=pa$$word12!&page=two": ["al", "pa$$word12!"],
        '{"passphrase": "blue whale", "secret": ""}': ["blue whale"],
        "password:\nusername: bo.": ["bo"],
        f"rotate {access_key} today, api_key={access_key}": [access_key, access_key],
        "username: a@example.org, and the token is plain": [],
    }
    assert collect_discovered_identifiers(corpus, list(expected_by_text)) == sorted(
        sum(expected_by_text.values(), [])
    )


def test_known_values_are_detected_regardless_of_format(spark, corpus):
    # Synthetic names.
    names = ["jsmith", "42", "Zoë O'Hara"]
    known_df = spark.createDataFrame(
        [(name,) for name in [*names, "", " "]], "name string"
    )
    texts = [
        "jsmith met 😀 Zoë O'Hara.",
        "seat 42, not 420",
        "jsmithson, Zoë",
        "username=jsmith",
    ]
    assert collect_discovered_identifiers(corpus, texts, known=known_df) == sorted(
        [*names, "jsmith"]
    )


def test_bootstrapping_matches_reference_graph_propagation(corpus):
    rng = random.Random(3)
    seeds = [f"p{n}@example.org" for n in range(25)]
    candidates = [f"code{n}x" for n in range(40)]
    graph = {f"w{'o' * n}rd": rng.sample(seeds + candidates, 9) for n in range(40)}
    scores = dict.fromkeys(seeds, 1.0)
    for _ in range(3):
        previous_scores, scores = scores, dict.fromkeys(seeds, 1.0)
        for values in graph.values():
            confidence = round(
                sum(previous_scores.get(value, 0) for value in values) / 10, 6
            )
            if confidence >= 0.5:
                scores |= {
                    value: max(confidence, scores.get(value, 0)) for value in values
                }
    texts = [f"{word} {value}" for word, values in graph.items() for value in values]
    spans_df = pii.find_personal_data(
        corpus(enumerate(texts)), pii.BootstrapConfig(min_confidence=0.5)
    )
    actual = {
        texts[n][s.start : s.end]: s.confidence
        for n, spans in spans_df.collect()
        for s in spans
    }
    assert actual == {
        v: scores[v] for values in graph.values() for v in values if v in scores
    }
    assert set() < actual.keys() & candidates < set(candidates)


def test_duplicates_of_one_seed_do_not_create_pattern(corpus):
    assert (
        collect_discovered_identifiers(
            corpus, ["see a@example.org"] * 50 + ["see figure-12"]
        )
        == []
    )


def test_empty_table(corpus):
    assert collect_spans(corpus([])) == []
