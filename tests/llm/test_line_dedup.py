"""Tests for the suffix array and line-run deduplication against brute-force suffix comparison."""

from __future__ import annotations

import random
from itertools import pairwise

from duebook.llm import line_dedup
from duebook.llm.suffix_array import find_longest_previous_matches, build_suffix_array
from duebook.plans.lineage import materialize
from tests.llm import brute_force
from tests.support import to_multiset, by_key

LONG_LINE = "A line that is long enough to count as a run by itself."


def generate_repetitive_sequences() -> dict[int, list[int]]:
    rng = random.Random(3)
    sequences = [[0] * 21, [0, 1] * 8, [], *([2, 1] for _ in range(30))]
    for _ in range(40):
        base_sequence = rng.choice(sequences)
        sequences.append(
            base_sequence[rng.randint(0, 3) :]
            + rng.choices(range(3), k=rng.randint(0, 6))
        )
    rng.shuffle(sequences)
    return dict(enumerate(sequences, -5))


def to_dataframe(spark, sequences):
    return spark.createDataFrame(sequences.items(), "sequence long, symbols array<int>")


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    sequences = generate_repetitive_sequences()
    suffix_df, n_suffixes = build_suffix_array(
        to_dataframe(spark, sequences), materialize
    )
    rows = suffix_df.orderBy("position").collect()
    suffixes = [sequences[row.sequence][row.offset :] for row in rows]
    assert [row.position for row in rows] == list(range(n_suffixes))
    assert suffixes == sorted(
        symbols[n:] for symbols in sequences.values() for n in range(len(symbols))
    )
    expected_lcp = [
        brute_force.common_prefix_length(*pair) for pair in pairwise([[], *suffixes])
    ]
    assert [row.lcp for row in rows] == expected_lcp


def test_finds_previous_matches_across_blocks(spark):
    sequences = generate_repetitive_sequences() | {900: [0, 0, 7, 0, 1, 0, 8], 901: [9]}
    rows = find_longest_previous_matches(
        to_dataframe(spark, sequences), materialize, block_suffixes=6
    ).collect()
    expected = brute_force.find_earlier_matches(sequences)
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*location, n) for location, n in expected.items()
    )
    for sequence, offset, length, source in rows:
        run, source_symbols = (
            sequences[sequence][offset : offset + length],
            sequences[source],
        )
        starts = (
            n
            for n in range(len(source_symbols))
            if source_symbols[n : n + length] == run
        )
        assert (source, next(starts)) < (sequence, offset)


def test_maximal_runs_report_line_range_and_source(corpus):
    docs = corpus(
        [
            (1, "a\nb\nc\nd"),
            (2, "c\nd\ne"),
            (3, "new\na\n\n b\r\nc\nd\ne\nend"),
            (4, "a\nb"),
        ]
    )
    assert to_multiset(line_dedup.find_repeated_runs(docs)) == to_multiset(
        [(3, 1, 5, 4, 1), (3, 4, 6, 3, 2)]
    )


def test_deduplicates_short_lines_only_when_frequent(corpus):
    texts = {n: f"own {n}\nShare this\nend {n}" for n in range(6)}
    texts |= {
        6: "ok\nShare this",
        7: "ok\nShare this",
        8: "Share this\nno",
        9: "Share this\nno",
    }
    rare_texts = dict.fromkeys(range(10, 19), "Thanks")
    cleaned = line_dedup.remove_repeated_runs(corpus((texts | rare_texts).items()))
    expected = {0: texts[0], 6: "ok", 7: "ok", 8: "no", 9: "no"}
    expected |= {n: f"own {n}\nend {n}" for n in range(1, 6)}
    assert by_key(cleaned, "doc_id", "text") == expected | rare_texts


def test_handles_edge_case_rows(corpus):
    huge_line = "x" * 3_000_000
    texts = {
        1: f"{LONG_LINE}\nok\n\n{huge_line}\n",
        2: f"first\n{LONG_LINE}\nok\nlast",
        3: "ok\nalone",
        4: LONG_LINE,
        5: None,
        6: "",
        7: "\n \n",
        8: "\n".join(["echo"] * 9),
        9: f"before\n\n{huge_line}\n\nafter",
    }
    docs = corpus([*texts.items(), (2, texts[2]), (None, LONG_LINE)])
    cleaned = line_dedup.remove_repeated_runs(docs)
    assert cleaned.columns == [*docs.columns, "lines_removed"]
    changed = {
        2: ("first\nlast", 2),
        4: ("", 1),
        8: ("echo", 8),
        9: ("before\n\n\nafter", 1),
    }
    expected = [(n, *changed.get(n, (text, 0)), "extra") for n, text in texts.items()]
    expected += [expected[1], (None, LONG_LINE, 0, "extra")]
    assert to_multiset(
        cleaned, "doc_id", "text", "lines_removed", "lines"
    ) == to_multiset(expected)


def test_tables_without_duplicates_are_unchanged(corpus):
    assert line_dedup.remove_repeated_runs(corpus([])).collect() == []
    assert by_key(
        line_dedup.remove_repeated_runs(corpus([(1, "a\nb")])), "doc_id", "text"
    ) == {1: "a\nb"}
